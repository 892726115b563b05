"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept, is written as
Parquet and read again, so a stopped run loses one stage at most and a lost
executor repeats only its own tasks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import benchmark_overlap, near_duplicates, packing, quality, repeated_passages
from cartlens.llm.tables import stored
from cartlens.session import checkpoint_root


def carrying(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all else in one column, so that no name can clash with what a stage adds."""
    others = [c for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("carried"))


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns again, with the text as the stage left it."""
    return docs.select([F.col("text") if c == "text" else F.col("carried")[c].alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; a null or empty text is scored like any other."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    accepted = quality.score(carrying(docs), model).where(F.col("score") >= quality.ACCEPT)
    return restored(accepted, docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; a row without an id comes last.

    Rows are told apart by a key of their own, so different texts may share an
    id or have none.  Of texts without words only repeated rows go.
    """
    rows = stored(carrying(docs).select("*", F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("content")), compression="zstd")
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row"), "component_id", (F.col("n_shingles") == 0).alias("wordless"))
    kept = (
        rows.select("row", "doc_id", "content")
        .join(groups, "row")
        .groupBy("wordless", F.when(F.col("wordless"), F.col("content")).otherwise(F.col("component_id")))
        .agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    )
    return restored(rows.join(kept, "row", "left_semi"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that a document with a smaller id has too; ``n_chars`` follows the text."""
    cut = restored(repeated_passages.remove_repeated_passages(carrying(docs)), docs.columns)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = benchmark_overlap.benchmark_passages(carrying(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return restored(found.where(F.size("item_ids") == 0), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of the documents' tokens in training sequences."""
    return packing.pack(docs, packing.read_tokenizer(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result is the last stage's."""
    root = f"{checkpoint_root(spark)}/corpus-run-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{root}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs
