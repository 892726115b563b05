"""Loads, row numbering, keyed upserts, CSV reading and streams on small built tables.

All ids, names and texts below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.operators.conform import number_rows
from cartlens.plans import upsert
from cartlens.sources.csv import read_csv
from cartlens.streaming import monthly_revenue, order_status
from cartlens.streaming.order_state import order_changes

S = "string"


def _id(n: int) -> str:
    return f"{n:032x}"


def raw_tables(spark):
    d = Decimal
    customers = [(_id(1), _id(101), "01037", "town", "AB"), (_id(1), _id(101), "01037", "town", "AB"),
                 (_id(2), _id(102), "20000", "city", "ABC"), (_id(3), _id(101), None, None, "CD")]
    products = [(_id(11), "cat_a", "40.0", "12,5", " 7", 100.0, 10.0, 5.0, 5.0), (_id(12), None, None, "300", "1", 1e9, 1.0, 1.0, 1.0)]
    sellers = [(_id(21), "01002", "x", "AB")]
    translation = [("cat_a", "category_a")]
    orders = [(_id(31), _id(1), "delivered", "2022-01-05 10:00:00", None, None, None, "2022-01-20 00:00:00"),
              (_id(31), _id(1), "delivered", "2022-01-05 10:00:00", None, None, None, "2022-01-20 00:00:00"),
              (_id(32), _id(9), "shipped", "2022-02-05 10:00:00", None, None, None, "2022-02-20 00:00:00"),
              (_id(33), _id(3), "canceled", "junk", None, None, None, "2022-02-20 00:00:00")]
    items = [(_id(31), 1, _id(11), _id(21), "2022-01-06 10:00:00", d("10.00"), d("1.00")),
             (_id(31), 2, _id(11), _id(21), "2022-01-06 10:00:00", d("-1.00"), d("1.00")),
             (_id(32), 1, _id(12), _id(21), "2022-02-06 10:00:00", d("5.00"), None),
             (_id(99), 1, _id(11), _id(21), "2022-02-06 10:00:00", d("5.00"), d("1.00"))]
    payments = [(_id(31), 1, "credit_card", 1, d("11.00"))]
    reviews = [(_id(41), _id(31), 5, None, "fine", "2022-01-10 00:00:00", "2022-01-11 10:00:00"),
               (_id(41), _id(33), 6, None, "fine", "2022-01-10 00:00:00", "2022-01-11 10:00:00")]
    geo = [("01037", -23.5, -46.6, "town", "AB"), ("01037", -23.5, -46.6, "town", "AB"), ("01037", 2000.0, 1.0, "town", "AB")]
    schemas = {
        "customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
        "products": "product_id string, product_category_name string, product_name_lenght string, product_description_lenght string, product_photos_qty string, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double",
        "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
        "category_translation": "product_category_name string, product_category_name_english string",
        "shop_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string",
        "order_items": "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, price decimal(12,2), freight_value decimal(12,2)",
        "order_payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(12,2)",
        "order_reviews": "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, review_creation_date string, review_answer_timestamp string",
        "geolocation": "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string",
    }
    data = {"customers": customers, "products": products, "sellers": sellers, "category_translation": translation,
            "shop_orders": orders, "order_items": items, "order_payments": payments, "order_reviews": reviews, "geolocation": geo}
    return {name: spark.createDataFrame(rows, schemas[name]) for name, rows in data.items()}


def test_number_rows_gives_one_to_n(spark):
    df = spark.range(0, 1003, numPartitions=7).withColumn("v", F.col("id") % 5)
    ids = [r[0] for r in number_rows(df, "rid").select("rid").collect()]
    assert sorted(ids) == list(range(1, 1004))


def test_the_highest_batch_wins_in_any_order(spark):
    cols = "order_id string, customer_id string, order_status string, batch_seq int"
    first = spark.createDataFrame([("o1", "c1", "created", 1), ("o2", "c2", "created", 1), ("o2", "c2", "created", 1)], cols)
    second = spark.createDataFrame([("o1", "c1", "delivered", 2), ("o3", "c3", "created", 2)], cols)
    items = spark.createDataFrame([("o3", 1, "p", 2), ("o4", 1, "p", 2)], "order_id string, order_item_id int, product_id string, batch_seq int")
    for order in ((first, second, first), (second, first)):
        target = tempfile.mkdtemp(prefix="upsert-")
        for batch in order:
            upsert.merge_order_batches(target, batch, items)
        upsert.compact(spark, target, f"{target}/compacted")
        for place in (target, f"{target}/compacted"):
            got = sorted(tuple(r) for r in upsert.current_orders(spark, place).collect())
            assert got == [("o1", "c1", "delivered"), ("o2", "c2", "created"), ("o3", "c3", "created")]
            assert [r["order_id"] for r in upsert.current_items(spark, place).collect()] == ["o3"]


def test_read_csv_keeps_quoted_breaks_and_nulls_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "reviews.csv")
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write('review_id,review_score,message\n')
        fh.write('a,5,"line one\r\nline ""two"", ação 😀 "\n')
        fh.write('b,NA,NA\n')
        fh.write('c,,""\n')
        fh.write('d,3,  padded  \n')
    schema = T.StructType([T.StructField("review_id", T.StringType()), T.StructField("review_score", T.IntegerType()), T.StructField("message", T.StringType())])
    rows = {r["review_id"]: r for r in read_csv(spark, "file://" + path, schema).collect()}
    assert rows["a"]["message"] == 'line one\r\nline "two", ação 😀 '
    assert rows["b"]["review_score"] is None and rows["b"]["message"] is None
    assert rows["c"]["message"] is None
    assert rows["d"]["message"] == "  padded  "


def test_streams_equal_the_batch_reports_after_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    tables = raw_tables(spark)
    orders, items = tables["shop_orders"], tables["order_items"]
    for i, part in enumerate([orders.limit(1), orders]):
        part.write.parquet(f"{base}/orders/{i}")
    items.write.parquet(f"{base}/items/0")

    def src(name, schema):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(f"{base}/{name}")

    order_status.start(src("orders", orders.schema), f"{base}/s1", f"{base}/c1")
    counts = {r["order_status"]: r["orders"] for r in order_status.current(spark, f"{base}/s1").collect()}
    assert counts == {"delivered": 1, "shipped": 1, "canceled": 1}
    monthly_revenue.start(src("orders", orders.schema), src("items", items.schema), f"{base}/s2", f"{base}/c2")
    monthly_revenue.start(src("orders", orders.schema), src("items", items.schema), f"{base}/s2", f"{base}/c2")
    got = [tuple(r) for r in monthly_revenue.current(spark, f"{base}/s2").collect()]
    assert [(str(m), o, ro, n) for m, o, ro, n, _ in got] == [("2022-01-01", 1, 1, 2), ("2022-02-01", 1, 1, 1)]
    assert got[0][4] == Decimal("11.00")


def test_order_changes_are_joined_within_spark(spark):
    orders = spark.createDataFrame([("a", "p"), ("a", "p"), ("b", "q"), ("c", "r"), (None, "s")], "order_id string, customer_id string")
    items = spark.createDataFrame(
        [("a", 1, 2.0, 1.0), ("a", 1, 2.0, 1.0), ("a", 2, None, 1.0), ("b", 1, -1.0, 0.0), ("d", 1, 5.0, 0.0), (None, None, 4.0, 0.5)],
        "order_id string, order_item_id int, price double, freight_value double",
    )
    changes = order_changes(orders, F.col("customer_id") != "r", F.lit("2022-01-01").cast("date"), items, F.coalesce(F.col("price") >= 0, F.lit(True)))
    assert "Python" not in changes._jdf.queryExecution().toString()
    sums = changes.groupBy("order_id", "customer_id").agg(F.sum("d_orders"), F.sum("d_items"), F.sum("d_revenue"))
    assert {tuple(r) for r in sums.collect()} == {("a", "p", 1, 2, Decimal("3.00")), (None, "s", 1, 1, Decimal("4.50"))}


def test_a_table_exported_in_parts_is_one_table(spark, tmp_path):
    from cartlens.sources.csv import directory_report

    rows = spark.range(10).selectExpr("id", "'two\nlines' AS text").repartition(3)
    rows.write.option("header", True).option("quoteAll", True).csv(f"file://{tmp_path}/towns.csv")
    (tmp_path / "areas.csv").write_text("area\nnorth\n")
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "areas.csv").write_text("area\nsouth\n")
    report = [tuple(r) for r in directory_report(spark, f"file://{tmp_path}").collect()]
    assert report == [("areas.csv", 1, 1, ["area"]), ("towns.csv", 10, 2, ["id", "text"])]


def test_directory_report_counts_records_not_lines(spark):
    from cartlens.sources.csv import directory_report

    folder = tempfile.mkdtemp(prefix="csv-folder-")
    with open(os.path.join(folder, "b_table.csv"), "w", newline="", encoding="utf-8") as fh:
        fh.write('id,note\n1,"two\nlines"\n2,plain\n')
    with open(os.path.join(folder, "a_table.csv"), "w", newline="", encoding="utf-8") as fh:
        fh.write("x,y,z\n1,2,3\n")
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a table\n")
    rows = [tuple(r) for r in directory_report(spark, "file://" + folder).collect()]
    assert rows == [("a_table.csv", 1, 3, ["x", "y", "z"]), ("b_table.csv", 2, 2, ["id", "note"])]
