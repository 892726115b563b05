"""The per-person RFM table maintained from streams of orders, customers and items.

Orders and items are joined (``order_state``) into qualifying
order changes: an order qualifies once its row (status neither canceled nor
unavailable, purchase time parsing) and an admissible item (price and
freight present and not negative) have both arrived.  Customer records
stream into a deduplicated record table.  Both sinks are exactly-once; the
RFM table is their join reduced per person, with as_of from all qualifying
purchases, so it equals the batch table once all three streams have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.parsing import parse_time
from cartlens.operators.sales import EXCLUDED_FROM_MONTHLY
from cartlens.streaming.order_state import OUTPUT_SCHEMA, order_changes
from cartlens.streaming.sinks import delta_writer, read_deltas, run_to_end

CUSTOMER_SCHEMA = "customer_id string, customer_unique_id string"


def start_orders(orders: DataFrame, items: DataFrame, sink_dir: str, checkpoint: str) -> None:
    purchased = parse_time("order_purchase_timestamp")
    ok = ~F.col("order_status").isin(*EXCLUDED_FROM_MONTHLY) & purchased.isNotNull()
    admissible = (F.col("price") >= 0) & (F.col("freight_value") >= 0)
    changes = order_changes(orders, ok, F.to_date(purchased), items, admissible)
    run_to_end(changes.writeStream.foreachBatch(delta_writer(sink_dir, lambda b: b)), checkpoint)


def start_customers(customers: DataFrame, sink_dir: str, checkpoint: str) -> None:
    records = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    run_to_end(records.writeStream.foreachBatch(delta_writer(sink_dir, lambda b: b)), checkpoint)


def refresh_table(spark: SparkSession, order_sink: str, customer_sink: str, target: str) -> DataFrame:
    """Write the current RFM table (after a micro-batch run) and return it read back."""
    current(spark, order_sink, customer_sink).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def current(spark: SparkSession, order_sink: str, customer_sink: str) -> DataFrame:
    changes = read_deltas(spark, order_sink, OUTPUT_SCHEMA)
    records = read_deltas(spark, customer_sink, CUSTOMER_SCHEMA).dropDuplicates(["customer_id"])
    per_order = changes.groupBy("order_id").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.first("period", ignorenulls=True).alias("purchase_date"),
        F.sum("d_orders").alias("qualifies"),
        F.sum("d_revenue").alias("revenue"),
    ).where(F.col("qualifies") > 0)
    per_person = per_order.join(records, "customer_id").groupBy("customer_unique_id").agg(
        F.max("purchase_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )
    as_of = per_person.agg(F.date_add(F.max("last_purchase"), 1).alias("as_of"))
    return per_person.crossJoin(F.broadcast(as_of)).select(
        "customer_unique_id",
        F.datediff("as_of", "last_purchase").cast("int").alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("decimal(38,2)"),
    )
