"""The nine raw marketplace tables, one Parquet file per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "customers",
    "products",
    "sellers",
    "category_translation",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "geolocation",
)

# Columns whose equal values mark exact re-sent copies of a row.
COPY_KEYS = {
    "customers": ["customer_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["order_id", "review_id"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table as stored, copies included."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_distinct(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table with re-sent copies collapsed to one row."""
    return distinct_rows(read_table(spark, folder, name), name)


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Collapse re-sent copies of a (projected, filtered) raw table.

    Rows that share a table's copy key (``COPY_KEYS``) are whole copies of
    each other, so collapsing equal rows is the same as keeping one row per
    key.  Equal rows collapse in a hash aggregation with a map-side partial
    step: a large group of copies shrinks before the shuffle, and no
    sort-based ``first()`` per key is needed.  Project and filter before
    calling this: filtering copies first is safe and lets the filter reach
    the Parquet scan.
    """
    return df.dropDuplicates()
