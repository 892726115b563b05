"""Idempotent per-batch delta sink shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def delta_writer(sink_dir: str, reduce):
    """foreachBatch function: write ``reduce(batch)`` under ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    return write


def read_deltas(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(sink_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
