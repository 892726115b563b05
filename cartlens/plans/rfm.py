"""RFM jobs: the per-person table, its guards and the clustering features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import rfm as ops
from cartlens.sources.tables import read_table
from cartlens.session import checkpoint_root
from cartlens.sources.writers import write_table


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM table built from copy-free orders, customers and items, written once.

    The rows are checkpointed, so the several passes of later stages read the
    written table instead of joining the raw tables again.
    """
    checkpoint_root(spark)
    activity = ops.person_activity(
        read_table(spark, folder, "shop_orders"),
        read_table(spark, folder, "customers"),
        read_table(spark, folder, "order_items"),
    ).checkpoint(eager=True)
    last = activity.agg(F.max("last_purchase")).first()[0]
    as_of = F.date_add(F.lit(last), 1) if last is not None else F.lit(None).cast("date")
    return ops.rfm_from_activity(activity, as_of)


def features(spark: SparkSession, folder: str) -> tuple[DataFrame, ops.ScalingModel]:
    """Checkpointed per-person features and the scaling model fitted on them."""
    rfm = customer_rfm(spark, folder)
    model = ops.fit_scaling(rfm)
    return ops.apply_scaling(rfm, model).checkpoint(eager=True), model


def build_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Per person recency, frequency and monetary value; writes ``customer_rfm``."""
    rfm = customer_rfm(spark, folder)
    write_table(rfm, "customer_rfm")
    return rfm


def validate_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Guards of the RFM table; the job fails at the first failing guard."""
    report = ops.validate_rfm(customer_rfm(spark, folder)).checkpoint(eager=True)
    ops.require_valid_rfm(report)
    return report


def frequency_cap_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 99th-percentile frequency cap and the people above it."""
    return ops.frequency_cap_report(customer_rfm(spark, folder))


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Capped, logged and scaled features; the scaling parameters are written."""
    feats, model = features(spark, folder)
    write_table(model.to_frame(spark), "rfm_scaling_parameters")
    return feats


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of raw and scaled features."""
    return ops.describe_features(features(spark, folder)[0])


def feature_skewness(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected skewness before and after the transforms."""
    return ops.feature_skewness(features(spark, folder)[0])


def qualifying_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Person, date and revenue of every order that counts for RFM."""
    return ops.qualifying_orders(
        read_table(spark, folder, "shop_orders"),
        read_table(spark, folder, "customers"),
        read_table(spark, folder, "order_items"),
    )


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Retention and lifetime value by month of first purchase."""
    checkpoint_root(spark)
    return ops.customer_lifetime_value(ops.cohort_spending(qualifying_orders(spark, folder)).checkpoint(eager=True))
