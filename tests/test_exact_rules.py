"""Rounding once, strict times, and database slices that lose no row."""

from decimal import Decimal

from pyspark.sql import functions as F

from cartlens.functions.parsing import parse_time
from cartlens.functions.rounding import ratio_half_up
from cartlens.sources.jdbc import hash_slices


def test_ratios_are_rounded_once(spark):
    rows = [("12344999.99", 1000000, "12.34"), ("0.25", 10, "0.03"), ("-0.25", 10, "-0.03"), ("1.00", 3, "0.33"), ("5.00", 0, None), (None, 2, None)]
    df = spark.createDataFrame([(x and Decimal(x), n, y and Decimal(y)) for x, n, y in rows], "a decimal(30,2), n bigint, expected decimal(38,2)")
    assert df.where(~ratio_half_up(F.col("a"), F.col("n")).eqNullSafe(F.col("expected"))).count() == 0


def test_a_time_has_nothing_after_it(spark):
    df = spark.createDataFrame([("2021-02-14 09:08:33", True), ("2021-02-14 09:08:33\n", False)], "t string, good boolean")
    assert df.where(parse_time("t").isNotNull() != F.col("good")).count() == 0


def test_slices_cover_every_row_once(spark):
    df = spark.range(-500, 500).select(F.when(F.col("id") != 7, F.col("id")).alias("x"))
    assert sum(df.where(p).count() for p in hash_slices("x", 4)) == 1000
