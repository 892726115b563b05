"""Keyed merge of order batches into warehouse tables.

A table is a log of rows with the number of their batch.  Merging adds rows
and never rewrites or deletes any, so a failed merge loses nothing.  The
current table is resolved on reading: for each key the row of the highest
batch number wins, whatever the order in which batches were merged or rerun.
Items are kept whether or not their order has arrived yet; the current items
are those whose order exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_KEY = ("order_id",)
ITEM_KEY = ("order_id", "order_item_id")
BATCH_COL = "batch_seq"


def merge_order_batches(target_dir: str, orders: DataFrame, items: DataFrame) -> None:
    """Add batches of orders and items; ``batch_seq`` has the number of each row's batch."""
    for name, rows in (("orders", orders), ("order_items", items)):
        rows.dropDuplicates().write.mode("append").parquet(f"{target_dir}/{name}")


def _current(spark: SparkSession, table_dir: str, key: tuple[str, ...]) -> DataFrame:
    """One row per key: that of its highest batch."""
    log = spark.read.parquet(table_dir)
    latest = log.groupBy(*key).agg(F.max(BATCH_COL).alias("latest"))
    return log.join(latest, list(key)).where(F.col(BATCH_COL) == F.col("latest")).drop(BATCH_COL, "latest").dropDuplicates(list(key))


def current_orders(spark: SparkSession, target_dir: str) -> DataFrame:
    return _current(spark, f"{target_dir}/orders", ORDER_KEY)


def current_items(spark: SparkSession, target_dir: str) -> DataFrame:
    """Items whose order is among the current orders."""
    items = _current(spark, f"{target_dir}/order_items", ITEM_KEY)
    return items.join(current_orders(spark, target_dir).select(*ORDER_KEY), list(ORDER_KEY), "left_semi")


def compact(spark: SparkSession, target_dir: str, compacted_dir: str) -> None:
    """Write the current rows, each under its batch number, as a new log that replaces a long one."""
    for name, key in (("orders", ORDER_KEY), ("order_items", ITEM_KEY)):
        log = spark.read.parquet(f"{target_dir}/{name}")
        latest = log.groupBy(*key).agg(F.max(BATCH_COL).alias(BATCH_COL))
        log.join(latest, [*key, BATCH_COL]).dropDuplicates(list(key)).select(log.columns).write.parquet(f"{compacted_dir}/{name}")
