"""Turn raw tables into the warehouse schema: names, column order and types.

A source lacking an expected column fails with Spark's analysis error; extra
columns are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.parsing import coerce_count, parse_time
from cartlens.session import checkpoint_root

SIZE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(12,2)"
COORDINATE_TYPE = "decimal(10,7)"


def _decimal(c: str, dtype: str, scale: int) -> Column:
    """Round half up at ``scale`` places; an overflowing value becomes NULL."""
    return F.round(F.col(c).try_cast("decimal(38,10)"), scale).try_cast(dtype).alias(c)


def conform_products(products: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Warehouse products: fixed names and order, counts from text, sizes as decimals."""
    return products.select(
        "product_id",
        "product_category_name",
        coerce_count("product_name_lenght").alias("product_name_length"),
        coerce_count("product_description_lenght").alias("product_description_length"),
        coerce_count("product_photos_qty").alias("product_photos_qty"),
        *[_decimal(c, SIZE_TYPE, 2) for c in ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")],
        *extra,
    )


def conform_category_translation(translation: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Warehouse category names: exactly the two renamed columns, values as they are."""
    return translation.select(
        F.col("product_category_name").alias("category_name_portuguese"),
        F.col("product_category_name_english").alias("category_name_english"),
        *extra,
    )


def conform_customers(customers: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state", *extra
    )


def conform_sellers(sellers: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", *extra)


def conform_orders(orders: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    times = (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    return orders.select("order_id", "customer_id", "order_status", *[parse_time(c).alias(c) for c in times], *extra)


def conform_items(items: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return items.select(
        "order_id",
        F.col("order_item_id").cast("int"),
        "product_id",
        "seller_id",
        parse_time("shipping_limit_date").alias("shipping_limit_date"),
        _decimal("price", MONEY_TYPE, 2),
        _decimal("freight_value", MONEY_TYPE, 2),
        *extra,
    )


def conform_payments(payments: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return payments.select(
        "order_id",
        F.col("payment_sequential").cast("int"),
        "payment_type",
        F.col("payment_installments").cast("int"),
        _decimal("payment_value", MONEY_TYPE, 2),
        *extra,
    )


def conform_reviews(reviews: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Reviews with the surrogate key first (see ``number_rows``)."""
    return reviews.select(
        "review_record_id",
        "review_id",
        "order_id",
        F.col("review_score").cast("smallint"),
        "review_comment_title",
        "review_comment_message",
        parse_time("review_creation_date").alias("review_creation_date"),
        parse_time("review_answer_timestamp").alias("review_answer_timestamp"),
        *extra,
    )


def conform_geolocation(geo: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return geo.select(
        "geolocation_zip_code_prefix",
        _decimal("geolocation_lat", COORDINATE_TYPE, 7),
        _decimal("geolocation_lng", COORDINATE_TYPE, 7),
        "geolocation_city",
        "geolocation_state",
        *extra,
    )


def number_rows(df: DataFrame, name: str = "row_id", start: int = 1) -> DataFrame:
    """Add ids start..start+n-1, one per row, without a global window.

    Rows are first written once so that partitions are fixed; each partition
    then numbers its rows locally (``monotonically_increasing_id`` holds the
    partition in its upper bits and the local position in the lower 33), and
    a table of one offset per partition, broadcast, turns local positions into
    global ones.
    """
    local_bits = 33
    checkpoint_root(df.sparkSession)
    tagged = (
        df.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", local_bits))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << local_bits) - 1))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_local") + start).cast("bigint")
    )
    return numbered.select(name, *df.columns)
