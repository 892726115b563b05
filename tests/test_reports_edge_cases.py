"""Audits, timeline and sales reports on small hand-built rows with odd cases.

All ids and names are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cartlens.operators import sales

ORDERS = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string"
ITEMS = "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, price decimal(12,2), freight_value decimal(12,2)"


def test_sales_edges(spark):
    d = Decimal
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", "2022-01-03 10:00:00", None, None, None, "2022-01-09 00:00:00"),
            ("o1", "c1", "delivered", "2022-01-03 10:00:00", None, None, None, "2022-01-09 00:00:00"),
            ("o2", "c2", "canceled", "2022-01-04 10:00:00", None, None, None, "2022-01-09 00:00:00"),
            ("o3", "c2", "delivered", "2022-02-04 10:00:00", None, None, None, "2022-02-09 00:00:00"),
            ("o4", "c3", "delivered", "2022-02-05 10:00:00", None, None, None, "2022-02-09 00:00:00"),
        ],
        ORDERS,
    )
    customers = spark.createDataFrame([("c1", "p1"), ("c2", "p1"), ("c3", "p2")], "customer_id string, customer_unique_id string")
    items = spark.createDataFrame(
        [
            ("o1", 1, "pa", "s", None, d("10.00"), d("1.00")),
            ("o1", 2, "pb", "s", None, d("20.00"), d("2.00")),
            ("o2", 1, "pa", "s", None, d("5.00"), d("0.50")),
            ("o3", 1, "pc", "s", None, d("7.00"), None),
        ],
        ITEMS,
    )
    products = spark.createDataFrame([("pa", "cat_a"), ("pb", "cat_b"), ("pc", None)], "product_id string, product_category_name string")
    translation = spark.createDataFrame([("cat_a", "Alpha")], "product_category_name string, product_category_name_english string")
    kpis = sales.sales_kpis(orders, customers, items).first()
    assert (kpis["total_orders"], kpis["revenue_orders"], kpis["unique_customers"], kpis["total_items_sold"]) == (4, 3, 2, 4)
    assert kpis["total_revenue"] == d("38.50") and kpis["average_order_value"] == d("12.83")
    months = [(str(r["month"]), r["total_orders"], r["items_sold"], r["revenue"]) for r in sales.monthly_revenue(orders, items).collect()]
    assert months == [("2022-01-01", 1, 2, d("33.00")), ("2022-02-01", 1, 1, d("0.00"))]
    cats = {r["category"]: r for r in sales.category_revenue(orders, items, products, translation).collect()}
    assert set(cats) == {"Alpha", "cat_b", "Unknown"}
    assert cats["Alpha"]["orders"] == 1 and cats["cat_b"]["orders"] == 1
    assert cats["Alpha"]["revenue_share_pct"] == d("33.33")
    none = sales.sales_kpis(orders.where(F.lit(False)), customers, items).first()
    assert none["total_orders"] == 0 and none["average_order_value"] is None


def test_order_value_outliers_ignore_unpriced_items_and_keep_unknown_orders(spark):
    prices = [("a", 1, "p", 10), ("b", 1, "p", 11), ("c", 1, "p", 12), ("d", 1, "p", 13), ("gone", 1, "p", 99), ("gone", 1, "p", 99)]
    rows = [(o, i, p, Decimal(v), Decimal(0)) for o, i, p, v in prices] + [("e", 1, "p", None, Decimal(0)), ("f", 1, "no such", Decimal(999), Decimal(0))]
    items = spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, price decimal(12,2), freight_value decimal(12,2)")
    products = spark.createDataFrame([("p", "brinquedos")], "product_id string, product_category_name string")
    names = spark.createDataFrame([("brinquedos", "toys")], "product_category_name string, product_category_name_english string")
    orders = spark.createDataFrame([("a", "delivered")], "order_id string, order_status string")
    found = sales.order_value_outliers(sales.order_values_by_category(items, products, names), orders).collect()
    assert [tuple(r) for r in found] == [("gone", "toys", None, Decimal(99), Decimal(5), Decimal(19))]
