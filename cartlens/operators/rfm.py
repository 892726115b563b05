"""Recency / frequency / monetary (RFM) features per person.

``build_customer_rfm`` derives the table the segmentation reads.  The feature
steps follow it: cap frequency at its 99th percentile, take ln(1 + x) of the
capped frequency and of monetary value, and z-score recency and the two logs
with the population standard deviation.  The cap, means and deviations are a
small parameter table (``ScalingModel``) so that new people can be scored
with the same transformation later.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.parsing import parse_time
from cartlens.functions.quantiles import exact_quantiles, pivot_quantiles, quantile_row
from cartlens.functions.stats import corrected_skewness
from cartlens.operators.sales import EXCLUDED_FROM_MONTHLY
from cartlens.sources.tables import distinct_rows

RFM_COLUMNS = ("customer_unique_id", "recency", "frequency", "monetary")
FREQUENCY_CAP_QUANTILE = 0.99
SCALED = ("recency_scaled", "frequency_scaled", "monetary_scaled")
SCALED_FROM = ("recency", "frequency_log", "monetary_log")


def qualifying_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """``customer_unique_id, purchase_date, revenue`` of each qualifying order.

    Copies count once.  Qualifying: status neither canceled nor unavailable,
    purchase time parses, customer record found, at least one admissible
    item (price and freight present and not negative).  Items are reduced
    to one row per order before the joins.
    """
    admissible = (
        distinct_rows(
            items.where((F.col("price") >= 0) & (F.col("freight_value") >= 0)).select(
                "order_id", "order_item_id", "price", "freight_value"
            ),
            "order_items",
        )
        .groupBy("order_id")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    )
    kept = (
        orders.where(~F.col("order_status").isin(*EXCLUDED_FROM_MONTHLY))
        .select("order_id", "customer_id", F.to_date(parse_time("order_purchase_timestamp")).alias("purchase_date"))
        .where(F.col("purchase_date").isNotNull())
    )
    records = distinct_rows(customers.select("customer_id", "customer_unique_id"), "customers")
    joined = distinct_rows(kept, "shop_orders").join(admissible, "order_id").join(records, "customer_id")
    return joined.select("customer_unique_id", "purchase_date", "revenue")


def person_activity(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per person with a qualifying order: last purchase date, orders, revenue."""
    return qualifying_orders(orders, customers, items).groupBy("customer_unique_id").agg(
        F.max("purchase_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )


def rfm_from_activity(activity: DataFrame, as_of: F.Column | None = None) -> DataFrame:
    """RFM rows; as_of defaults to the latest purchase plus one day (one-row broadcast)."""
    if as_of is None:
        frame = activity.crossJoin(F.broadcast(activity.agg(F.date_add(F.max("last_purchase"), 1).alias("as_of"))))
    else:
        frame = activity.withColumn("as_of", as_of)
    return frame.select(
        "customer_unique_id",
        F.datediff("as_of", "last_purchase").cast("int").alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("decimal(38,2)"),
    )


def build_customer_rfm(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """One row per person with a qualifying order; copies count once.

    recency counts calendar days from the last qualifying purchase to as_of,
    the latest qualifying purchase date plus one day.
    """
    return rfm_from_activity(person_activity(orders, customers, items))


def cohort_spending(purchases: DataFrame) -> DataFrame:
    """``cohort_month, month, active, spent`` for months in which a cohort bought.

    A cohort is the people whose first qualifying order falls in one month.
    Orders are first summed per person and month, so a person has few rows
    when their first month is looked up.
    """
    per_month = purchases.groupBy("customer_unique_id", F.trunc("purchase_date", "month").alias("month")).agg(
        F.sum("revenue").alias("spent")
    )
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    return per_month.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("spent").alias("spent")
    )


def customer_lifetime_value(spending: DataFrame) -> DataFrame:
    """Retention and lifetime value of each cohort for every month since its first.

    ``spending`` is ``cohort_spending``, one row per cohort and month.  Months
    without purchases are filled in up to the latest month of all cohorts.
    """
    latest = spending.agg(F.max("month")).first()[0]
    month_of = F.months_between("month", "cohort_month").cast("int").alias("month_number")
    bought = spending.select("cohort_month", month_of, "active", "spent")
    cohorts = bought.where("month_number = 0").select("cohort_month", F.col("active").alias("cohort_customers"))
    last_number = F.months_between(F.lit(latest), "cohort_month").cast("int")
    months = cohorts.select("*", F.explode(F.sequence(F.lit(0), last_number)).alias("month_number"))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0)
    filled = months.join(bought, ["cohort_month", "month_number"], "left").select(
        "cohort_month",
        "month_number",
        "cohort_customers",
        F.coalesce("active", zero).cast("bigint").alias("active_customers"),
        F.coalesce("spent", zero).cast("decimal(38,2)").alias("revenue"),
    )
    return filled.withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast("decimal(38,2)")).select(
        "*",
        (F.col("active_customers").cast("double") / F.col("cohort_customers")).alias("retention_rate"),
        (F.col("cumulative_revenue").cast("double") / F.col("cohort_customers")).alias("lifetime_value"),
    )


def monthly_rfm(purchases: DataFrame, latest: F.Column) -> DataFrame:
    """RFM rows of every person as of the end of every month from their first order to ``latest``.

    ``month`` is the first day of the month; recency counts to the first day
    of the next one.  Orders are summed per person and month, running totals
    taken over those few rows, and each carried on through the months until
    the person buys again.
    """
    per_month = purchases.groupBy("customer_unique_id", F.trunc("purchase_date", "month").alias("bought")).agg(
        F.max("purchase_date").alias("last_purchase"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("spent")
    )
    by_month = Window.partitionBy("customer_unique_id").orderBy("bought")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("bought").over(by_month), -1), latest)
    states = per_month.select(
        "customer_unique_id",
        "last_purchase",
        F.sum("orders").over(so_far).alias("frequency"),
        F.sum("spent").over(so_far).cast("decimal(38,2)").alias("monetary"),
        "bought",
        until.alias("until"),
    )
    months = F.explode(F.sequence("bought", "until", F.expr("interval 1 month"))).alias("month")
    return states.select("customer_unique_id", "last_purchase", "frequency", "monetary", months).select(
        "customer_unique_id",
        F.datediff(F.add_months("month", 1), "last_purchase").alias("recency"),
        "frequency",
        "monetary",
        "month",
    )


def validate_rfm(rfm: DataFrame) -> DataFrame:
    """One-row report of the guards checked before clustering."""
    def missing(c: str):
        dtype = rfm.schema[c].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return F.col(c).isNull() | F.isnan(c)
        return F.col(c).isNull()

    dup = rfm.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("duplicate_ids")
    )
    checks = rfm.agg(
        F.count(F.lit(1)).alias("rfm_rows"),
        F.count_if(missing("customer_unique_id") | missing("recency") | missing("frequency") | missing("monetary")).alias(
            "null_values"
        ),
        F.count_if(F.col("recency") < 0).alias("negative_recency"),
        F.count_if(F.col("frequency") <= 0).alias("nonpositive_frequency"),
        F.count_if(F.col("monetary") <= 0).alias("nonpositive_monetary"),
    )
    counts = ("duplicate_ids", "null_values", "negative_recency", "nonpositive_frequency", "nonpositive_monetary")
    report = checks.crossJoin(dup)
    passed = F.lit(True)
    for c in counts:
        passed = passed & (F.col(c) == 0)
    return report.select(
        "rfm_rows", *[F.col(c).cast("bigint").alias(c) for c in counts], passed.alias("passed")
    )


RFM_CHECK_ORDER = ("duplicate_ids", "null_values", "negative_recency", "nonpositive_frequency", "nonpositive_monetary")


def require_valid_rfm(report: DataFrame) -> None:
    """Raise ValueError at the first failing guard, in the listed order."""
    row = report.first()
    for c in RFM_CHECK_ORDER:
        if row[c]:
            raise ValueError(f"RFM input failed check {c}: {row[c]} rows")


@dataclass(frozen=True)
class ScalingModel:
    """Frequency cap and the means / population deviations of the scaled inputs."""

    frequency_cap: float
    recency_mean: float
    recency_std: float
    frequency_log_mean: float
    frequency_log_std: float
    monetary_log_mean: float
    monetary_log_std: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([asdict(self)])

    @staticmethod
    def from_frame(df: DataFrame) -> "ScalingModel":
        return ScalingModel(**df.first().asDict())


def frequency_cap(rfm: DataFrame, q: float = FREQUENCY_CAP_QUANTILE) -> float | None:
    return quantile_row(rfm, "frequency", [q])[q]


def frequency_cap_report(rfm: DataFrame, q: float = FREQUENCY_CAP_QUANTILE) -> DataFrame:
    """The interpolated cap and how many people lie strictly above it."""
    cap = pivot_quantiles(exact_quantiles(rfm, "frequency", [q]), {q: "frequency_cap"})
    return rfm.crossJoin(F.broadcast(cap)).agg(
        F.first("frequency_cap").alias("frequency_cap"),
        F.count_if(F.col("frequency") > F.col("frequency_cap")).alias("customers_above_cap"),
    ).select(F.col("frequency_cap").cast("double"), "customers_above_cap")


def transformed(rfm: DataFrame, cap: float | None) -> DataFrame:
    """Raw features as doubles plus the capped and logged columns."""
    freq = F.col("frequency").cast("double")
    capped = freq if cap is None else F.when(freq > F.lit(cap), F.lit(cap)).otherwise(freq)
    return rfm.select(
        "customer_unique_id",
        F.col("recency").cast("double").alias("recency"),
        freq.alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        capped.alias("frequency_capped"),
    ).withColumns(
        {
            "frequency_log": F.log1p("frequency_capped"),
            "monetary_log": F.log1p("monetary"),
        }
    )


def fit_scaling(rfm: DataFrame) -> ScalingModel:
    """Cap, means and population deviations; two small aggregates."""
    cap = frequency_cap(rfm)
    t = transformed(rfm, cap)
    row = t.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in SCALED_FROM],
        *[F.stddev_pop(c).alias(f"{c}_std") for c in SCALED_FROM],
    ).first()

    def std(c: str) -> float:
        s = row[f"{c}_std"]
        return 1.0 if s is None or s == 0 else float(s)

    def mean(c: str) -> float:
        m = row[f"{c}_mean"]
        return 0.0 if m is None else float(m)

    return ScalingModel(
        frequency_cap=cap,
        recency_mean=mean("recency"),
        recency_std=std("recency"),
        frequency_log_mean=mean("frequency_log"),
        frequency_log_std=std("frequency_log"),
        monetary_log_mean=mean("monetary_log"),
        monetary_log_std=std("monetary_log"),
    )


def apply_scaling(rfm: DataFrame, model: ScalingModel) -> DataFrame:
    """Per person features with z-scores from the given (saved or fitted) model."""
    t = transformed(rfm, model.frequency_cap)
    return t.withColumns(
        {
            "recency_scaled": (F.col("recency") - model.recency_mean) / model.recency_std,
            "frequency_scaled": (F.col("frequency_log") - model.frequency_log_mean) / model.frequency_log_std,
            "monetary_scaled": (F.col("monetary_log") - model.monetary_log_mean) / model.monetary_log_std,
        }
    )


def people_features(rfm: DataFrame, model: ScalingModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Like ``apply_scaling`` but keeping recency, frequency and monetary in
    their RFM types, so that revenue sums stay exact decimals, and the columns ``keep``."""
    freq = F.col("frequency").cast("double")
    cap = model.frequency_cap
    capped = freq if cap is None else F.when(freq > F.lit(cap), F.lit(cap)).otherwise(freq)
    return rfm.select(*RFM_COLUMNS, *keep).withColumn("frequency_capped", capped).withColumns(
        {
            "frequency_log": F.log1p("frequency_capped"),
            "monetary_log": F.log1p(F.col("monetary").cast("double")),
        }
    ).withColumns(
        {
            "recency_scaled": (F.col("recency").cast("double") - model.recency_mean) / model.recency_std,
            "frequency_scaled": (F.col("frequency_log") - model.frequency_log_mean) / model.frequency_log_std,
            "monetary_scaled": (F.col("monetary_log") - model.monetary_log_mean) / model.monetary_log_std,
        }
    )


def describe_features(features: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of raw and scaled features."""
    names = ("recency", "frequency", "monetary") + SCALED
    long = features.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names]))
    )
    moments = long.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = pivot_quantiles(
        exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["feature"]),
        {0.25: "p25", 0.5: "p50", 0.75: "p75"},
        ["feature"],
    )
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("feature"))
    return moments.join(quartiles, "feature", "left").orderBy(order).select(
        "feature", "n", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def feature_skewness(features: DataFrame) -> DataFrame:
    """Corrected skewness of the raw features and of the transformed ones."""
    entries = [
        ("raw", "recency"),
        ("raw", "frequency"),
        ("raw", "monetary"),
        ("transformed", "recency"),
        ("transformed", "frequency_log"),
        ("transformed", "monetary_log"),
    ]
    cols = sorted({f for _, f in entries})
    wide = features.agg(*[corrected_skewness(c).alias(c) for c in cols])
    return wide.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(s).alias("stage"), F.lit(f).alias("feature"), F.col(f).alias("skewness")) for s, f in entries]
            )
        )
    )
