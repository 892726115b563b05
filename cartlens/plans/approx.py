"""Approximate jobs: bounded memory and time whatever the input size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import approx
from cartlens.plans.rfm import customer_rfm
from cartlens.plans.segments import labelled_people
from cartlens.sources.tables import read_table


def approx_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of the fixed-point labelling from a sample of at most 10,000 people."""
    return approx.sample_silhouette(labelled_people(spark, folder), "customer_unique_id")


def approx_cluster_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch medians of raw R, F, M per fixed-point cluster."""
    return approx.approx_medians(labelled_people(spark, folder), "cluster", ("recency", "frequency", "monetary"))


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders and people of the headline figures."""
    return approx.approx_distinct_counts(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "customers"))


def approx_frequency_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch 99th-percentile frequency cap and the people above it."""
    return approx.approx_frequency_cap(customer_rfm(spark, folder))
