"""Cluster profiles, business segment names, and the checks around them.

Segments are named greedily from unrounded cluster means of raw recency,
frequency and monetary value, each step removing its cluster: the highest
mean frequency is ``Loyal High Value``; of the rest the highest mean monetary
value is ``High Value``; of the rest the highest mean recency (longest
inactivity) is ``At Risk``; the one left is ``Recent Low Value``.  Ties go to
the lowest cluster id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.quantiles import exact_quantiles
from cartlens.functions.rounding import round2_even

LOYAL_HIGH_VALUE = "Loyal High Value"
HIGH_VALUE = "High Value"
RECENT_LOW_VALUE = "Recent Low Value"
AT_RISK = "At Risk"
SEGMENT_NAMES = (LOYAL_HIGH_VALUE, HIGH_VALUE, AT_RISK, RECENT_LOW_VALUE)
# Display order of the segment charts and summaries.
DISPLAY_ORDER = (LOYAL_HIGH_VALUE, HIGH_VALUE, RECENT_LOW_VALUE, AT_RISK)
RAW = ("recency", "frequency", "monetary")


def display_rank(col: str = "segment") -> F.Column:
    """1..4 in display order; any other name NULL (sorted last)."""
    return F.nullif(F.array_position(F.array(*[F.lit(s) for s in DISPLAY_ORDER]), F.col(col)), F.lit(0)).cast("int")


def group_profile(people: DataFrame, key: str) -> DataFrame:
    """Per group: size, share, mean and median of raw R, F, M (unrounded)."""
    values = people.select(key, *[F.col(c).cast("double").alias(c) for c in RAW])
    moments = values.groupBy(key).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(c).alias(f"avg_{c}") for c in RAW],
    )
    long = values.select(key, F.inline(F.array(*[F.struct(F.lit(c).alias("_f"), F.col(c).alias("_v")) for c in RAW])))
    medians = exact_quantiles(long, "_v", [0.5], [key, "_f"])
    med = medians.groupBy(key).agg(
        *[F.max(F.when(F.col("_f") == c, F.col("value"))).alias(f"median_{c}") for c in RAW]
    )
    total = F.sum("customers").over(Window.partitionBy())
    return moments.join(med, key, "left").withColumn(
        "customer_percentage", F.col("customers") * 100.0 / total
    )


PROFILE_NUMBERS = (
    "customer_percentage",
    "avg_recency",
    "median_recency",
    "avg_frequency",
    "median_frequency",
    "avg_monetary",
    "median_monetary",
)


def rounded(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: round2_even(F.col(c)) for c in cols})


def cluster_profile(people: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Per cluster, by id: size, share, rounded means and medians, segment."""
    prof = rounded(group_profile(people, "cluster"), PROFILE_NUMBERS)
    if names is not None:
        prof = prof.join(F.broadcast(names), "cluster", "left")
    else:
        prof = prof.withColumn("segment", F.lit(None).cast("string"))
    return prof.select("cluster", "customers", *PROFILE_NUMBERS, "segment").orderBy("cluster")


def label_segments(people: DataFrame) -> DataFrame:
    """(cluster, segment) for exactly four non-empty clusters; error otherwise."""
    means = (
        people.groupBy("cluster")
        .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in RAW])
        .where(F.col("cluster").isNotNull())
        .collect()
    )
    if len(means) != 4:
        raise ValueError(f"segment naming needs exactly four non-empty clusters, found {len(means)}")
    left = sorted(means, key=lambda r: r["cluster"])
    names = {}
    for name, measure in ((LOYAL_HIGH_VALUE, "frequency"), (HIGH_VALUE, "monetary"), (AT_RISK, "recency")):
        best = max(left, key=lambda r: (r[measure], -r["cluster"]))
        names[best["cluster"]] = name
        left = [r for r in left if r["cluster"] != best["cluster"]]
    names[left[0]["cluster"]] = RECENT_LOW_VALUE
    return people.sparkSession.createDataFrame(sorted(names.items()), "cluster int, segment string")


def validate_segment_labels(people: DataFrame) -> DataFrame:
    """Names are exactly the four, none repeated, every person named."""
    expected = F.array_sort(F.array(*[F.lit(s) for s in SEGMENT_NAMES]))
    report = people.agg(
        F.count_distinct("segment").alias("distinct_segments"),
        F.array_sort(F.collect_set("segment")).alias("_names"),
        F.count_distinct("cluster").alias("_clusters"),
        F.count_if(F.col("segment").isNull()).alias("unlabelled_customers"),
    )
    return report.select(
        "distinct_segments",
        (F.col("_names") == expected).alias("names_ok"),
        (F.col("_clusters") - F.col("distinct_segments")).alias("repeated_names"),
        "unlabelled_customers",
    ).withColumn(
        "passed", F.col("names_ok") & (F.col("repeated_names") == 0) & (F.col("unlabelled_customers") == 0)
    )


def segment_clusters(people: DataFrame) -> DataFrame:
    """The clusters carrying each segment name."""
    return people.groupBy("segment").agg(F.array_sort(F.collect_set("cluster")).alias("clusters"))


def require(report: DataFrame, what: str) -> None:
    row = report.first()
    if not row["passed"]:
        raise ValueError(f"{what} failed: {row.asDict()}")


REQUIRED_PEOPLE = ("customer_unique_id", "cluster", "segment", "recency", "frequency", "monetary")
REQUIRED_PROFILE = ("segment", "customers", "customer_percentage", "avg_recency", "avg_frequency", "avg_monetary")


def validate_segment_inputs(people: DataFrame, profile: DataFrame) -> DataFrame:
    """Missing required columns and NULL segments of the two inputs."""
    missing_people = [c for c in REQUIRED_PEOPLE if c not in people.columns]
    missing_profile = [c for c in REQUIRED_PROFILE if c not in profile.columns]

    def nulls(df: DataFrame, alias: str) -> DataFrame:
        if "segment" in df.columns:
            return df.agg(F.count_if(F.col("segment").isNull()).alias(alias))
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias(alias))

    report = nulls(people, "null_customer_segments").crossJoin(nulls(profile, "null_profile_segments"))
    return report.select(
        F.array(*[F.lit(c) for c in missing_people]).cast("array<string>").alias("missing_customer_columns"),
        F.array(*[F.lit(c) for c in missing_profile]).cast("array<string>").alias("missing_profile_columns"),
        "null_customer_segments",
        "null_profile_segments",
    ).withColumn(
        "passed",
        F.lit(not missing_people and not missing_profile)
        & (F.col("null_customer_segments") == 0)
        & (F.col("null_profile_segments") == 0),
    )


def check_cluster_labels(people: DataFrame) -> DataFrame:
    """Per cluster: distinct segment names and whether there is at most one."""
    return (
        people.groupBy("cluster")
        .agg(F.count_distinct("segment").alias("segments"))
        .withColumn("consistent", F.col("segments") <= 1)
        .orderBy("cluster")
    )


def require_consistent(checks: DataFrame) -> None:
    bad = checks.where(~F.col("consistent")).limit(20).collect()
    if bad:
        raise ValueError(f"clusters with more than one segment: {[r['cluster'] for r in bad]}")


def segment_profile(people: DataFrame) -> DataFrame:
    """Per segment: size, share, rounded means and medians; by avg_monetary desc."""
    prof = rounded(group_profile(people, "segment"), PROFILE_NUMBERS)
    return prof.select("segment", "customers", *PROFILE_NUMBERS).orderBy(F.desc("avg_monetary"), "segment")


def reconcile_profiles(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored and recomputed values side by side per matched segment."""
    measures = ("customers", "avg_recency", "avg_frequency", "avg_monetary")
    s = stored.select("segment", *[F.col(m).alias(f"stored_{m}") for m in measures])
    r = recomputed.select("segment", *[F.col(m).alias(f"recomputed_{m}") for m in measures])
    cols = ["segment"]
    for m in measures:
        cols += [f"stored_{m}", f"recomputed_{m}"]
    return s.join(r, "segment").select(*cols)


def require_reconciled(stored: DataFrame, matched: DataFrame) -> None:
    """Fail when the matched rows do not cover the stored profile."""
    expected = stored.count()
    got = matched.count()
    if got != expected:
        missing = [r["segment"] for r in stored.join(matched, "segment", "left_anti").select("segment").collect()]
        raise ValueError(f"profiles do not line up: {got} of {expected} stored segments matched; missing {missing}")


def segment_revenue(people: DataFrame) -> DataFrame:
    """Per segment: people, total and average monetary value, share of revenue."""
    per = people.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("_total"),
    )
    overall = F.sum("_total").over(Window.partitionBy())
    return per.select(
        "segment",
        "customers",
        round2_even(F.col("_total")).alias("total_revenue"),
        round2_even(F.try_divide(F.col("_total").cast("double"), F.col("customers").cast("double"))).alias("average_customer_value"),
        round2_even(F.try_divide(F.col("_total").cast("double") * 100, overall.cast("double"))).alias("revenue_percentage"),
    )


def segment_kpis(people: DataFrame) -> DataFrame:
    """Dashboard cards: people, total revenue, revenue per person, people at risk."""
    return people.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("monetary").cast("decimal(38,2)").alias("total_revenue"),
        F.count_if(F.col("segment") == AT_RISK).alias("at_risk_customers"),
    ).select(
        "total_customers",
        "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_customers")).alias("revenue_per_customer"),
        "at_risk_customers",
    )


def segment_movement(snapshots: DataFrame) -> DataFrame:
    """People per month, previous segment and present one.

    ``snapshots`` has a row ``customer_unique_id, month, segment`` for each
    person and month since their first order; 'New' stands before the first.
    """
    before = F.lag("segment", 1, "New").over(Window.partitionBy("customer_unique_id").orderBy("month"))
    return (
        snapshots.select("month", before.alias("from_segment"), F.col("segment").alias("to_segment"))
        .groupBy("month", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
