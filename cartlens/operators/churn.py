"""Which people stop buying: a model of past purchases, and its probabilities.

Someone churns in a period if they bought before it and not in it.  A logistic
model learns this from one period and is applied to the next, so it never sees
what it predicts.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 180


def history(purchases: DataFrame, day: datetime.date) -> DataFrame:
    """RFM values as of ``day`` of everyone who bought before it; ``purchases`` are qualifying orders."""
    before = purchases.where(F.col("purchase_date") < F.lit(day)).groupBy("customer_unique_id")
    return before.agg(
        F.datediff(F.lit(day), F.max("purchase_date")).alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").cast("decimal(38,2)").alias("monetary"),
        F.datediff(F.lit(day), F.min("purchase_date")).alias("known_days"),
    )


def with_outcome(purchases: DataFrame, start: datetime.date, end: datetime.date) -> DataFrame:
    """``history`` as of ``start``, and whether each person ``churned`` from then until before ``end``."""
    later = purchases.where((F.col("purchase_date") >= F.lit(start)) & (F.col("purchase_date") < F.lit(end)))
    buyers = later.select("customer_unique_id", F.lit(False).alias("churned")).distinct()
    return history(purchases, start).join(buyers, "customer_unique_id", "left").withColumn("churned", F.coalesce("churned", F.lit(True)))


def _features(people: DataFrame) -> DataFrame:
    logs = {"since_last": "recency", "since_first": "known_days", "orders": "frequency", "spent": "monetary"}
    logged = people.select("*", *[F.log1p(F.col(c).cast("double")).alias(name) for name, c in logs.items()])
    return VectorAssembler(inputCols=list(logs), outputCol="features").transform(logged)


def fit(examples: DataFrame) -> LogisticRegressionModel | None:
    """A model of ``churned``; none if the examples do not hold both outcomes."""
    labelled = _features(examples).select("features", F.col("churned").cast("double").alias("label"))
    if labelled.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=1e-4).fit(labelled)


def probabilities(people: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """``people`` with their ``churn_probability``; without a model it rises with the days since the last order."""
    if model is None:
        return people.withColumn("churn_probability", F.col("recency") / (F.col("recency") + F.lit(float(PERIOD_DAYS))))
    # Rounded, as sums added up in another order differ in their last digits.
    scored = model.transform(_features(people)).withColumn("churn_probability", F.round(vector_to_array("probability")[1], 6))
    return scored.select(*people.columns, "churn_probability")
