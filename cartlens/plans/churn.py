"""Churn job: tested on the latest 180 days, then applied to the coming ones."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import churn
from cartlens.plans.rfm import qualifying_orders
from cartlens.session import checkpoint_root
from cartlens.sources.writers import write_table

COLUMNS = ("customer_unique_id", "recency", "frequency", "monetary")


def churn_test(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predictions for the latest period beside its outcome, and probabilities for the period to come.

    ``purchases`` (qualifying orders) is read several times and should be
    stored.  The tested model learns from the period before the latest one.
    """
    latest = purchases.agg(F.max("purchase_date")).first()[0]
    if latest is None:
        none = purchases.select("customer_unique_id", *[F.lit(None).cast(t).alias(c) for c, t in zip(COLUMNS[1:], ("int", "bigint", "decimal(38,2)"))])
        none = none.withColumn("churn_probability", F.lit(None).cast("double"))
        return none.select(*COLUMNS, F.lit(None).cast("boolean").alias("churned"), "churn_probability"), none
    as_of = latest + timedelta(days=1)
    cut_off = as_of - timedelta(days=churn.PERIOD_DAYS)
    earlier = churn.fit(churn.with_outcome(purchases, cut_off - timedelta(days=churn.PERIOD_DAYS), cut_off))
    seen = churn.with_outcome(purchases, cut_off, as_of)
    tested = churn.probabilities(seen, earlier).select(*COLUMNS, "churned", "churn_probability")
    coming = churn.probabilities(churn.history(purchases, as_of), churn.fit(seen)).select(*COLUMNS, "churn_probability")
    return tested, coming


def predict_customer_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Tested churn probabilities; those for the 180 days to come are written as ``customer_churn``."""
    checkpoint_root(spark)
    tested, coming = churn_test(qualifying_orders(spark, folder).checkpoint(eager=True))
    write_table(coming, "customer_churn")
    return tested
