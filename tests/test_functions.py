"""Parsing, rounding, skewness and exact quantiles on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlens.functions.parsing import coerce_count, parse_time
from cartlens.functions.quantiles import exact_quantiles
from cartlens.functions.rounding import round2_even
from cartlens.functions.stats import corrected_skewness


def test_parse_time_accepts_only_real_wall_clock_times(spark):
    texts = [
        ("2021-02-14 09:08:33", dt.datetime(2021, 2, 14, 9, 8, 33)),
        ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
        ("2021-02-30 00:00:00", None),
        ("2021-02-14 25:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("", None),
        (None, None),
        ("14/02/2021 09:08:33", None),
        ("2021-02-14", None),
        (" 2021-02-14 09:08:33", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [want for _, want in texts]


def test_coerce_count_rounds_half_to_even_and_rejects_junk(spark):
    cases = [("40", 40), ("40.0", 40), ("  40", 40), ("40.5", 40), ("41.5", 42), ("n/a", None), ("4O", None), ("12,5", None), ("-", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    assert [r[0] for r in df.select(coerce_count("s")).collect()] == [w for _, w in cases]


def test_round2_even_works_on_the_double_value(spark):
    values = [1.015, 0.125, 2.675, 0.285]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    want = [float(np.rint(v * 100) / 100) for v in values] + [None]
    assert [r[0] for r in df.select(round2_even(F.col("x"))).collect()] == want
    assert want[:2] == [1.01, 0.12]


def test_corrected_skewness(spark):
    one = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (9.0,)], "x double")
    assert one.select(corrected_skewness("x")).first()[0] == pytest.approx(1.9137, abs=1e-4)
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert two.select(corrected_skewness("x")).first()[0] is None
    flat = spark.createDataFrame([(3.0,)] * 5, "x double")
    assert flat.select(corrected_skewness("x")).first()[0] == 0.0


def test_exact_quantiles_match_numpy_interpolation(spark):
    rng = np.random.default_rng(7)
    groups = {"a": rng.integers(0, 20, 501).astype(float), "b": rng.normal(size=64), "c": np.array([5.0])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["prob"]): r["value"] for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    assert {g for g, _ in got} == {"a", "b", "c"}
    for g, vals in groups.items():
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_exact_quantiles_handle_heavy_ties(spark):
    values = [1.0] * 900 + [2.0] * 90 + [float(v) for v in range(3, 13)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    got = {r["prob"]: r["value"] for r in exact_quantiles(df, "v", [0.5, 0.9, 0.99, 0.995]).collect()}
    for p in (0.5, 0.9, 0.99, 0.995):
        assert got[p] == pytest.approx(float(np.quantile(values, p)), abs=1e-9)


def test_exact_quantiles_of_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_quantiles(df, "v", [0.5]).collect() == []


def test_exact_quantiles_of_many_distinct_values(spark):
    values = np.random.default_rng(3).lognormal(size=200_000)
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    probs = [0.001, 0.25, 0.5, 0.99]
    want = {p: pytest.approx(float(np.quantile(values, p)), rel=1e-12) for p in probs}
    assert {r["prob"]: r["value"] for r in exact_quantiles(df, "v", probs).collect()} == want


def test_exact_quantiles_widen_brackets_that_miss(spark):
    df = spark.range(100_001).selectExpr("cast(id as double) AS v")
    assert exact_quantiles(df, "v", [0.5], slack=1e-6).first()["value"] == 50_000.0
