"""Intermediate tables and column names shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cartlens.session import checkpoint_root


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """The rows written as a table to the shared checkpoint folder and read again.

    Later steps read the table, so neither another pass nor a lost executor
    repeats the work before it.  Texts take far less room with ``zstd``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where the table already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
