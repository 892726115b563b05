"""Writing reports and tables below the session's output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.session import output_path


def write_csv(df: DataFrame, name: str, single_file: bool = True) -> str:
    """Write a report as a header CSV folder; small summaries go to one file."""
    path = output_path(df.sparkSession, "reports", name)
    nested = (T.ArrayType, T.MapType, T.StructType)
    flat = df.select(
        *[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name) for f in df.schema.fields]
    )
    out = flat.coalesce(1) if single_file else flat
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return path


def write_table(df: DataFrame, name: str) -> str:
    """Write a derived table as Parquet below the output folder."""
    path = output_path(df.sparkSession, "tables", name)
    df.write.mode("overwrite").parquet(path)
    return path
