"""Monthly revenue kept up to date as orders and items stream in.

Same rules as the batch report: status neither canceled nor unavailable,
purchase time parses, copies once, months with items only.  An item may
arrive before its order; it waits in the join's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.parsing import parse_time
from cartlens.functions.rounding import money
from cartlens.operators.sales import EXCLUDED_FROM_MONTHLY
from cartlens.streaming.order_state import order_changes
from cartlens.streaming.sinks import delta_writer, read_deltas, run_to_end

DELTA_SCHEMA = "month date, total_orders bigint, items_sold bigint, revenue decimal(38,2)"


def start(orders: DataFrame, items: DataFrame, sink_dir: str, checkpoint: str) -> None:
    purchased = parse_time("order_purchase_timestamp")
    ok = ~F.col("order_status").isin(*EXCLUDED_FROM_MONTHLY) & purchased.isNotNull()
    changes = order_changes(orders, ok, F.trunc(F.to_date(purchased), "month"), items, F.lit(True))

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.col("period").alias("month")).agg(
            F.sum("d_orders").alias("total_orders"),
            F.sum("d_items").alias("items_sold"),
            F.sum("d_revenue").alias("revenue"),
        )

    run_to_end(changes.writeStream.foreachBatch(delta_writer(sink_dir, reduce)), checkpoint)


def current(spark: SparkSession, sink_dir: str) -> DataFrame:
    deltas = read_deltas(spark, sink_dir, DELTA_SCHEMA)
    per_month = deltas.groupBy("month").agg(
        F.sum("total_orders").alias("total_orders"), F.sum("items_sold").alias("items_sold"), F.sum("revenue").alias("r")
    )
    return per_month.select(
        "month",
        F.col("total_orders").cast("bigint"),
        F.col("total_orders").cast("bigint").alias("revenue_orders"),
        F.col("items_sold").cast("bigint"),
        money(F.col("r")).alias("revenue"),
    ).orderBy("month")
