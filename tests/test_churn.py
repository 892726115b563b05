"""Churn predictions on made-up purchases."""

from datetime import date, timedelta
from decimal import Decimal

from cartlens.plans.churn import churn_test

LAST = date(2024, 12, 31)
SCHEMA = "customer_unique_id string, purchase_date date, revenue decimal(38,2)"


def bought(person, *days_before_last):
    return [(person, LAST - timedelta(days=d), Decimal(10)) for d in days_before_last]


def test_later_orders_change_no_probability(spark):
    # Regular buyers come back, those with one order do not; the last order fixes the cut-off.
    regular = [row for i in range(20) for row in bought(f"r{i}", *range(i, 700, 60))]
    once = [row for i in range(20) for row in bought(f"o{i}", 400 + 10 * i)]
    end = bought("end", 0)
    tested, coming = churn_test(spark.createDataFrame(regular + once + end, SCHEMA))
    found = {r["customer_unique_id"]: r for r in tested.collect()}
    assert set(found) == {f"{kind}{i}" for kind in "ro" for i in range(20)}
    assert all(r["churned"] == name.startswith("o") for name, r in found.items())
    assert min(found[f"o{i}"]["churn_probability"] for i in range(20)) > max(found[f"r{i}"]["churn_probability"] for i in range(20))
    assert coming.count() == 41

    before = [row for row in regular + once if row[1] <= LAST - timedelta(days=180)]
    changed = churn_test(spark.createDataFrame(before + end + bought("o3", 5, 9), SCHEMA))[0]
    again = {r["customer_unique_id"]: r for r in changed.collect()}
    assert {n: r["churn_probability"] for n, r in again.items()} == {n: r["churn_probability"] for n, r in found.items()}
    assert [n for n, r in again.items() if not r["churned"]] == ["o3"]


def test_few_or_no_purchases(spark):
    assert churn_test(spark.createDataFrame([], SCHEMA))[0].count() == 0
    tested, coming = churn_test(spark.createDataFrame(bought("a", 0, 300), SCHEMA))
    row = tested.first()
    assert (row["recency"], row["frequency"], row["churned"]) == (300 - 179, 1, False) and 0 <= row["churn_probability"] <= 1
    assert coming.count() == 1
