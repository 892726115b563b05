"""Checks and reports of named segments, on made-up people."""

from __future__ import annotations

import math

import pytest

from cartlens.operators import segments

PROFILE = [
    (0, "At Risk", 5, 50.0, 400.0, 1.0, 90.0),
    (1, "High Value", 3, 30.0, 100.0, 1.0, 900.0),
    (2, "Loyal High Value", 1, 10.0, 50.0, 4.0, 900.0),
    (3, "Other", 1, 10.0, 5.0, 1.0, 10.0),
]
MEASURES = ("customers", "customer_percentage", "avg_recency", "avg_frequency", "avg_monetary")
REVENUE = {"At Risk": 450.0, "High Value": 2700.0, "Loyal High Value": 900.0, "Other": 10.0}


@pytest.fixture
def profile(spark):
    medians = [(*row, row[4], row[5], row[6]) for row in PROFILE]
    return spark.createDataFrame(
        medians,
        "cluster int, segment string, customers bigint, customer_percentage double, avg_recency double, avg_frequency double, "
        "avg_monetary double, median_recency double, median_frequency double, median_monetary double",
    )


@pytest.fixture
def revenue(spark):
    rows = [(s, v, v / 40.6, v) for s, v in REVENUE.items()]
    return spark.createDataFrame(rows, "segment string, total_revenue double, revenue_percentage double, average_customer_value double")


def people(spark, rows):
    return spark.createDataFrame(
        rows, "customer_unique_id string, cluster int, segment string, recency int, frequency bigint, monetary double, monetary_log double"
    )


def test_inputs_without_a_column_or_segment_fail(spark, profile):
    named = people(spark, [("a", 0, "At Risk", 1, 1, 1.0, 0.7), ("b", 1, None, 1, 1, 1.0, 0.7)])
    found = segments.validate_segment_inputs(named, profile).first()
    assert (found["null_customer_segments"], found["null_profile_segments"], found["passed"]) == (1, 0, False)
    found = segments.validate_segment_inputs(named.where("segment is not null").drop("recency"), profile).first()
    assert (found["missing_customer_columns"], found["missing_profile_columns"], found["passed"]) == (["recency"], [], False)
    assert segments.validate_segment_inputs(named.where("segment is not null"), profile).first()["passed"]


def test_profiles_that_do_not_line_up_fail(profile):
    matched = segments.reconcile_profiles(profile, profile)
    segments.require_reconciled(profile, matched)
    assert all(r["stored_customers"] == r["recomputed_customers"] for r in matched.collect())
    with pytest.raises(ValueError, match="At Risk"):
        segments.require_reconciled(profile, segments.reconcile_profiles(profile, profile.where("segment <> 'At Risk'")))
