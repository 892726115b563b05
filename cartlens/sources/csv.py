"""Header CSV exports: reading with a declared schema, and whole folders.

Quoted fields may hold commas, doubled quotes and line breaks (including
carriage returns); such a field never ends a record.  Fields whose whole
text is a missing-value token become NULL; any other text is kept exactly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that mean "missing" in exported files, as common CSV readers treat them.
NA_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def _reader(spark: SparkSession, multiline: bool = True):
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read a header CSV with a declared schema; NA tokens become NULL.

    Columns are read as text first so that tokens such as 'NA' in a number
    column are recognised, then cast to the declared types.  ``multiline``
    keeps quoted line breaks inside a record; it makes a file one split, so
    large exports should come as many files.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = _reader(spark, multiline).schema(text_schema).csv(path)
    cleaned = []
    for f in schema.fields:
        c = F.when(F.col(f.name).isin(*NA_TOKENS), F.lit(None)).otherwise(F.col(f.name))
        if not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        cleaned.append(c.alias(f.name))
    return raw.select(*cleaned)


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly in a folder, in name order.

    A large table may come as a folder ``<table>.csv`` of part files, which counts as one file.
    """
    try:
        files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.csv").select("path")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    # Part files are listed below the folder that stands for their table.
    table = F.regexp_replace("path", r"(\.csv)/[^/]+$", "$1").alias("path")
    return sorted(r["path"] for r in files.select(table).distinct().collect())


def read_directory(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every CSV file of a folder as its own all-text table, keyed by file name."""
    tables = {}
    for path in csv_files(spark, folder):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        tables[name] = _reader(spark).option("inferSchema", False).csv(path)
    return tables


def directory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file: record count, column count and header names in order."""
    rows = []
    for name, df in read_directory(spark, folder).items():
        rows.append((name, df.count(), len(df.columns), list(df.columns)))
    return spark.createDataFrame(
        rows, "file_name string, table_rows bigint, column_count int, column_names array<string>"
    ).orderBy("file_name")
