"""Cluster scores, segment naming and K-Means on small hand-built people.

The twelve-person table has four obvious groups; the expected values were
computed with NumPy and pandas from the textbook definitions.
"""

from __future__ import annotations

import itertools
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlens.operators import clustering, rfm, segments

TWELVE = [
    (0, 20, 5, 900), (0, 30, 6, 1000), (0, 40, 9, 1100),
    (1, 100, 1, 1500), (1, 110, 1, 1600), (1, 120, 1, 2000),
    (2, 500, 1, 80), (2, 520, 1, 90), (2, 540, 1, 130),
    (3, 10, 1, 20), (3, 15, 1, 30), (3, 35, 1, 40),
]


@pytest.fixture(scope="module")
def twelve(spark):
    rows = [(f"p{i:02d}", r, f, Decimal(m), c) for i, (c, r, f, m) in enumerate(TWELVE)]
    base = spark.createDataFrame(rows, "customer_unique_id string, recency int, frequency bigint, monetary decimal(38,2), cluster int")
    model = rfm.fit_scaling(base.drop("cluster"))
    return model, rfm.people_features(base.drop("cluster"), model).join(base.select("customer_unique_id", "cluster"), "customer_unique_id")


def brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = np.zeros(n)
    for i in range(n):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == j].mean() for j in set(labels) if j != labels[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return s.mean()


def test_twelve_people_scores(spark, twelve):
    model, people = twelve
    assert model.frequency_cap == pytest.approx(8.67, abs=0.01)
    assert clustering.inertia(people).first()["inertia"] == pytest.approx(0.545896, abs=1e-6)
    assert clustering.silhouette(people, "customer_unique_id").first()[0] == pytest.approx(0.872861, abs=1e-6)
    assert clustering.calinski_harabasz(people).first()[0] == pytest.approx(173.191081, abs=1e-5)
    assert clustering.davies_bouldin(people).first()[0] == pytest.approx(0.152636, abs=1e-6)
    skew = {(r["stage"], r["feature"]): r["skewness"] for r in rfm.feature_skewness(people).collect()}
    assert skew[("raw", "recency")] == pytest.approx(1.217812, abs=1e-6)
    assert skew[("raw", "frequency")] == pytest.approx(1.766056, abs=1e-6)
    assert skew[("raw", "monetary")] == pytest.approx(0.519921, abs=1e-6)


def test_adjusted_rand_index(spark, twelve):
    _, people = twelve
    moved = people.withColumn("other", F.when(F.col("customer_unique_id") == "p02", 1).otherwise(F.col("cluster")))
    assert clustering.adjusted_rand_index(moved, "cluster", "other").first()[0] == pytest.approx(0.753363, abs=1e-6)
    renamed = people.withColumn("other", (F.col("cluster") + 1) % 4)
    assert clustering.adjusted_rand_index(renamed, "cluster", "other").first()[0] == pytest.approx(1.0)
    assert clustering.adjusted_rand_index(moved, "other", "cluster").first()[0] == pytest.approx(0.753363, abs=1e-6)


def test_segment_names_follow_the_greedy_rule(spark, twelve):
    _, people = twelve
    names = {r["cluster"]: r["segment"] for r in segments.label_segments(people).collect()}
    assert names == {0: "Loyal High Value", 1: "High Value", 2: "At Risk", 3: "Recent Low Value"}
    renumbered = people.withColumn("cluster", 3 - F.col("cluster"))
    names = {r["cluster"]: r["segment"] for r in segments.label_segments(renumbered).collect()}
    assert names == {3: "Loyal High Value", 2: "High Value", 1: "At Risk", 0: "Recent Low Value"}
    with pytest.raises(ValueError):
        segments.label_segments(people.where(F.col("cluster") != 3))


def test_segment_revenue_shares(spark, twelve):
    _, people = twelve
    named = people.join(segments.label_segments(people), "cluster")
    rev = {r["segment"]: r for r in segments.segment_revenue(named).collect()}
    assert rev["High Value"]["total_revenue"] == 5100.0
    assert rev["High Value"]["revenue_percentage"] == 60.07
    assert rev["Recent Low Value"]["revenue_percentage"] == 1.06
    report = segments.validate_segment_labels(named).first()
    assert report["passed"] and report["distinct_segments"] == 4


def test_scores_reject_a_single_cluster(spark, twelve):
    _, people = twelve
    with pytest.raises(ValueError):
        clustering.calinski_harabasz(people.withColumn("cluster", F.lit(0)))


def test_sampled_scores_equal_exact_when_the_sample_is_everyone(spark, twelve):
    _, people = twelve
    exact = clustering.score_labellings(people, "customer_unique_id", ["cluster"])["cluster"]
    sampled = clustering.score_labellings(people, "customer_unique_id", ["cluster"], silhouette_sample=100)["cluster"]
    assert sampled["silhouette_score"] == pytest.approx(exact["silhouette_score"], abs=1e-9)
    assert sampled["inertia"] == pytest.approx(exact["inertia"])
