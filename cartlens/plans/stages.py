"""Run every stage in order, resuming after a failed stage.

Stages: load (quarantine mode), audits, sales reports, RFM table,
segmentation, strategy and visual summary.  Each finished stage is recorded
below the output folder (per input folder), so a rerun skips finished stages
and starts at the one that failed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import clustering, load, quality, rfm, sales, timeline
from cartlens.session import input_key, output_path
from cartlens.sources.markers import read_record, write_record
from cartlens.sources.writers import write_csv


def _audits(spark: SparkSession, folder: str) -> None:
    write_csv(quality.profile_raw_tables(spark, folder), "profile_raw_tables")
    write_csv(quality.row_constraint_violations(spark, folder), "row_constraint_violations")
    write_csv(quality.audit_keys(spark, folder), "audit_keys")
    write_csv(quality.audit_relationships(spark, folder), "audit_relationships")
    write_csv(timeline.audit_order_dates(spark, folder), "audit_order_dates")
    timeline.investigate_order_anomalies(spark, folder)
    quality.investigate_review_duplicates(spark, folder).count()


def _sales(spark: SparkSession, folder: str) -> None:
    write_csv(sales.sales_kpis(spark, folder), "sales_kpis")
    write_csv(sales.monthly_revenue(spark, folder), "monthly_revenue")
    write_csv(sales.yearly_revenue(spark, folder), "yearly_revenue")
    write_csv(sales.category_revenue(spark, folder), "category_revenue")
    write_csv(sales.top_categories(spark, folder), "top_categories")
    write_csv(sales.order_status_counts(spark, folder), "order_status_counts")


def _segmentation_and_reports(spark: SparkSession, folder: str) -> None:
    clustering.end_to_end_segment_report(spark, folder).count()


STAGES = (
    ("load", lambda spark, folder: load.load_with_quarantine(spark, folder).count()),
    ("audits", _audits),
    ("sales_reports", _sales),
    ("customer_rfm", lambda spark, folder: rfm.build_customer_rfm(spark, folder).count()),
    ("segmentation_strategy_summary", _segmentation_and_reports),
)


class StageFailed(RuntimeError):
    """A stage failed; finished stages are recorded and skipped by the next run."""


def _state_dir(spark: SparkSession, folder: str) -> str:
    return output_path(spark, "stages", input_key(spark, folder))


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stages not yet finished for this input; one row per stage.

    status is 'done' (run now) or 'skipped' (finished earlier).  A failing
    stage ends the run with ``StageFailed``, and the next run starts there.
    """
    state = _state_dir(spark, folder)
    rows = []
    for name, stage in STAGES:
        marker = f"{state}/{name}"
        record = read_record(spark, marker)
        if record is not None:
            rows.append((name, "skipped", record["seconds"]))
            continue
        start = time.time()
        try:
            stage(spark, folder)
        except Exception as error:
            raise StageFailed(f"stage {name} failed after {time.time() - start:.0f} s: {error}") from error
        seconds = time.time() - start
        write_record(spark, marker, {"seconds": seconds})
        rows.append((name, "done", seconds))
    return spark.createDataFrame(rows, "stage string, status string, seconds double")
