"""Exact, linearly interpolated quantiles without funnelling a group into one task.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of all rows would have to fit
in one task.  Here the quantile is found by rank instead, in two passes:

1. a quantile sketch (``percentile_approx``, rank error at most n / accuracy)
   gives, per group and target, a value bracket that must contain the exact
   order statistic, together with the group size;
2. one aggregation counts the values below each bracket and the distinct
   values inside it, and running counts over those lead to the exact ranks.

Only the answers, one row per group and target, reach the driver.  Should a
bracket miss (it cannot when the sketch keeps its guarantee), the passes are
repeated with wider ones.

Quantile q of n sorted values is the linear interpolation between the values
at zero-based positions floor(q (n - 1)) and ceil(q (n - 1)).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_ACCURACY = 10_000
BRACKET_SLACK = 3.0  # bracket half-width in units of the sketch's rank error


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    slack: float = BRACKET_SLACK,
) -> DataFrame:
    """Rows (group columns..., prob, value) for each group with a non-NULL value.

    ``value`` is a double.  Groups without values are absent.  Meant for few
    groups (clusters, segments, features): each has a row on the driver.
    """
    spark = df.sparkSession
    g = list(group_cols)
    probs = [float(p) for p in probs]
    vals = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    eps = slack / SKETCH_ACCURACY
    edges = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-eps, eps)})
    sketch = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", edges, SKETCH_ACCURACY).alias("_edges"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    ).collect()
    key_fields = list(df.select(*g).schema.fields)
    out_schema = T.StructType(key_fields + [T.StructField("prob", T.DoubleType()), T.StructField("value", T.DoubleType())])

    targets = []
    for r in sketch:
        at = dict(zip(edges, r["_edges"] or ()))
        for p in probs if r["_n"] else ():
            lo = r["_min"] if p - eps <= 0 else at[p - eps]
            hi = r["_max"] if p + eps >= 1 else at[p + eps]
            position = p * (r["_n"] - 1)
            targets.append((*[r[c] for c in g], len(targets), lo, hi, math.floor(position), math.ceil(position), p, position % 1))
    if not targets:
        return spark.createDataFrame([], out_schema)

    found = {r["_t"]: r for r in _values_at_ranks(vals, g, key_fields, [t[: len(g) + 5] for t in targets]).collect()}
    out = []
    for *key, t, _lo, _hi, low_rank, _high_rank, p, part in targets:
        r = found[t]
        if r["_below"] > low_rank or r["_high"] is None:
            return exact_quantiles(df, value_col, probs, group_cols, slack * 10)
        out.append((*key, p, r["_low"] + part * (r["_high"] - r["_low"])))
    return spark.createDataFrame(out, out_schema)


def _values_at_ranks(vals: DataFrame, g: list[str], key_fields: list, targets: list[tuple]) -> DataFrame:
    """Per target ``_t``: values at its two zero-based ranks, and how many values lie below its bracket.

    ``targets`` are rows (group columns..., number, bracket's lowest and highest value, two ranks).
    """
    names = ("_t", "_lo", "_hi", "_low_rank", "_high_rank")
    if g:
        kinds = (T.LongType(), T.DoubleType(), T.DoubleType(), T.LongType(), T.LongType())
        schema = T.StructType(key_fields + [T.StructField(n, k) for n, k in zip(names, kinds)])
        table = vals.sparkSession.createDataFrame(targets, schema).alias("t")
        same_group = [F.col(f"v.{c}").eqNullSafe(F.col(f"t.{c}")) for c in g]
        matched = vals.alias("v").join(F.broadcast(table), same_group).select("_v", *names)
    else:
        matched = vals.select("_v", F.inline(F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(names, t)]) for t in targets])))
    # Values below a bracket are counted under NULL, which sorts first.
    counted = (
        matched.where("_v <= _hi")
        .groupBy("_t", "_low_rank", "_high_rank", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy("_t").orderBy(F.asc_nulls_first("_k")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        counted.withColumn("_end", F.sum("_c").over(running))
        .groupBy("_t")
        .agg(
            F.min(F.when(F.col("_end") > F.col("_low_rank"), F.col("_k"))).alias("_low"),
            F.min(F.when(F.col("_end") > F.col("_high_rank"), F.col("_k"))).alias("_high"),
            F.coalesce(F.max(F.when(F.col("_k").isNull(), F.col("_c"))), F.lit(0)).alias("_below"),
        )
    )


def quantile_row(df: DataFrame, value_col: str, probs: Sequence[float]) -> dict[float, float | None]:
    """Quantiles of one column as a small driver-side dict (probs to values)."""
    rows = exact_quantiles(df, value_col, probs).collect()
    found = {round(r["prob"], 12): r["value"] for r in rows}
    return {p: found.get(round(float(p), 12)) for p in probs}


def pivot_quantiles(
    quantiles: DataFrame, names: dict[float, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Turn (group, prob, value) rows into one column per named probability."""
    g = list(group_cols)
    cols = [F.max(F.when(F.col("prob") == F.lit(p), F.col("value"))).alias(name) for p, name in names.items()]
    if g:
        return quantiles.groupBy(*g).agg(*cols)
    return quantiles.agg(*cols)
