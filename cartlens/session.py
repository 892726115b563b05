"""Spark session defaults and shared working folders.

Intermediate tables and report files go below the folder that the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster), so
that a lost executor never loses a written stage.  A folder of our own is only
created when the setting is missing, which happens in local test sessions.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartlens import __version__

OUTPUT_CONF = "cartlens.output.dir"


def build_session(master: str = "local[*]", app_name: str = "cartlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs are designed for (AQE, UTC, Arrow)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set one only when unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cartlens-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for report files and warehouse tables written by the jobs."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/cartlens-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def input_key(spark: SparkSession, folder: str) -> str:
    """Short key of an input folder's present files and the library version, naming resumable state.

    Completion records, saved models and stage records are kept per key, so a
    file that is added, replaced or changed makes a new one and is loaded.
    Only names, sizes and change times are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{__version__}|{folder.rstrip('/')}|{tuple(state)}".encode()).hexdigest()[:12]


def strip_scheme(path: str) -> str:
    """Local path of a ``file:`` URI, for helpers that touch the file system."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
