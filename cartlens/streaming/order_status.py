"""Live distinct-order counts per status from a stream of order rows.

Re-sent copies are dropped by order id with streaming deduplication (state
in the checkpoint, no watermark, so nothing is dropped for lateness); each
micro-batch then adds its new orders per status as a delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.streaming.sinks import delta_writer, read_deltas, run_to_end

DELTA_SCHEMA = "order_status string, orders bigint"


def start(orders: DataFrame, sink_dir: str, checkpoint: str) -> None:
    """Run the counting stream over everything available (restartable)."""
    first_seen = orders.select("order_id", "order_status").dropDuplicates(["order_id"])

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))

    run_to_end(first_seen.writeStream.foreachBatch(delta_writer(sink_dir, reduce)), checkpoint)


def current(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Counts so far: the sum of the per-batch deltas."""
    deltas = read_deltas(spark, sink_dir, DELTA_SCHEMA)
    return deltas.groupBy("order_status").agg(F.sum("orders").cast("bigint").alias("orders")).orderBy(F.desc("orders"))
