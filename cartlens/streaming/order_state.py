"""Orders and items that stream in, in any order, brought together once both have arrived.

Re-sent orders and items are dropped by streaming deduplication.  A
stream-stream join then keeps whatever still waits for its counterpart, and
emits change rows ``(order_id, customer_id, period, d_orders, d_items,
d_revenue)``: one per item, and one that counts the order itself.  The latter
comes from a marker that every item brings along and deduplication lets pass
once per order, so it appears together with the order's first item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTPUT_SCHEMA = "order_id string, customer_id string, period date, d_orders bigint, d_items bigint, d_revenue decimal(38,2)"


def order_changes(orders: DataFrame, ok: Column, period: Column, items: DataFrame, admissible: Column) -> DataFrame:
    """Changes by the ``admissible`` items of ``ok`` orders; revenue is price + freight (NULL adds nothing)."""
    first = orders.dropDuplicates(["order_id"]).where(ok).select("order_id", "customer_id", period.alias("period"))
    revenue = F.coalesce((F.col("price") + F.col("freight_value")).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    arrived = (
        items.where(admissible)
        .select(F.col("order_id").alias("item_order"), "order_item_id", revenue.alias("revenue"), F.explode(F.array(F.lit(0), F.lit(1))).alias("marker"))
        .withColumn("order_item_id", F.when(F.col("marker") == 0, F.col("order_item_id")))
        .dropDuplicates(["item_order", "order_item_id", "marker"])
    )
    return first.join(arrived, F.col("order_id").eqNullSafe(F.col("item_order"))).select(
        "order_id",
        "customer_id",
        "period",
        F.col("marker").cast("bigint").alias("d_orders"),
        (1 - F.col("marker")).cast("bigint").alias("d_items"),
        F.when(F.col("marker") == 0, F.col("revenue")).otherwise(0).cast("decimal(38,2)").alias("d_revenue"),
    )
