"""Sales reports: headline figures, revenue by month, year and category.

Revenue of a unit is ``price + freight_value``; an item whose price or freight
is NULL adds nothing to revenue but still counts as sold.  Each report keeps
its own order-status filter:

* headline figures (``sales_kpis``) take every order;
* month and year reports drop ``canceled`` and ``unavailable`` orders;
* the category report keeps ``delivered`` orders only.

Items are pre-aggregated per order before any join, so the join and the
final grouping see one row per order instead of one per unit, and a distinct
count is never needed where the grain is already one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.parsing import parse_time
from cartlens.functions.quantiles import exact_quantiles, pivot_quantiles
from cartlens.functions.rounding import money, ratio_half_up
from cartlens.sources.tables import distinct_rows

EXCLUDED_FROM_MONTHLY = ("canceled", "unavailable")
DELIVERED = "delivered"


def unit_revenue() -> F.Column:
    return F.col("price") + F.col("freight_value")


def items_per_order(items: DataFrame) -> DataFrame:
    """Per order: distinct item rows and revenue (0 if every item lacks a price)."""
    unique = distinct_rows(items.select("order_id", "order_item_id", "price", "freight_value"), "order_items")
    return unique.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum(unit_revenue()), F.lit(0)).alias("revenue"),
    )


def sales_kpis(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """One row of headline figures over all orders, whatever their status.

    Copies count once.  Orders without a customer record drop out; items of
    absent orders never count.
    """
    per_order = items_per_order(items)
    records = distinct_rows(customers.select("customer_id", "customer_unique_id"), "customers")
    joined = (
        distinct_rows(orders.select("order_id", "customer_id"), "shop_orders")
        .join(records, "customer_id")
        .join(per_order, "order_id", "left")
    )
    agg = joined.agg(
        F.count("order_id").alias("total_orders"),
        F.count("items").alias("revenue_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        F.sum("revenue").alias("_revenue"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("total_items_sold"),
    )
    return agg.select(
        "total_orders",
        "revenue_orders",
        "unique_customers",
        money(F.col("_revenue")).alias("total_revenue"),
        ratio_half_up(F.col("_revenue"), F.col("revenue_orders")).alias("average_order_value"),
        F.col("total_items_sold").cast("bigint"),
    )


def _revenue_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders kept by the month / year filter, one row each with its items."""
    kept = (
        orders.where(~F.col("order_status").isin(*EXCLUDED_FROM_MONTHLY))
        .select("order_id", parse_time("order_purchase_timestamp").alias("purchased"))
        .where(F.col("purchased").isNotNull())
    )
    return distinct_rows(kept, "shop_orders").join(items_per_order(items), "order_id")


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month with items: orders, units and revenue."""
    rows = _revenue_orders(orders, items).withColumn("month", F.trunc(F.to_date("purchased"), "month"))
    return (
        rows.groupBy("month")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("items").alias("items_sold"), F.sum("revenue").alias("r"))
        .select(
            "month",
            "total_orders",
            F.col("total_orders").alias("revenue_orders"),
            F.col("items_sold").cast("bigint"),
            money(F.col("r")).alias("revenue"),
        )
        .orderBy("month")
    )


def yearly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase year with items: orders, units and revenue."""
    rows = _revenue_orders(orders, items).withColumn("year", F.year("purchased"))
    return (
        rows.groupBy("year")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("items").alias("items_sold"), F.sum("revenue").alias("r"))
        .select("year", "total_orders", F.col("items_sold").cast("bigint"), money(F.col("r")).alias("revenue"))
        .orderBy("year")
    )


def with_category(sold: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Rows of known products with their ``category``, in English where there is a translation."""
    names = translation.select(
        F.col("product_category_name").alias("_source"),
        F.col("product_category_name_english").alias("_english"),
    )
    return (
        sold.join(products.select("product_id", "product_category_name"), "product_id")
        .join(F.broadcast(names), F.col("product_category_name") == F.col("_source"), "left")
        .withColumn("category", F.coalesce("_english", "product_category_name", F.lit("Unknown")))
    )


def category_revenue_unrounded(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Per category over delivered orders, with the unrounded revenue kept.

    Items are first reduced to one row per (order, product); the product join
    may be skewed by a few best-selling products, which adaptive execution
    splits.  The translation list is small and fixed, so it is broadcast.
    """
    delivered = distinct_rows(orders.where(F.col("order_status") == DELIVERED).select("order_id"), "shop_orders")
    unique_items = distinct_rows(
        items.select("order_id", "order_item_id", "product_id", "price", "freight_value"), "order_items"
    )
    per_product = (
        unique_items.join(delivered, "order_id")
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("items"), F.coalesce(F.sum(unit_revenue()), F.lit(0)).alias("revenue"))
    )
    per_order = with_category(per_product, products, translation).groupBy("category", "order_id").agg(
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue")
    )
    per_category = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast("bigint").alias("items_sold"),
        F.sum("revenue").alias("revenue_exact"),
    )
    total = F.sum("revenue_exact").over(Window.partitionBy())
    return per_category.withColumn(
        "revenue_share_pct", ratio_half_up(F.col("revenue_exact") * 100, total)
    ).withColumn("revenue", money(F.col("revenue_exact")))


def category_revenue(orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Revenue, orders, units and share per category, revenue descending."""
    return category_revenue_unrounded(orders, items, products, translation).select(
        "category", "orders", "items_sold", "revenue", "revenue_share_pct"
    ).orderBy(F.desc("revenue"), "category")


def top_categories(categories: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with most revenue, ranked; ties by category name.

    Takes ``category_revenue_unrounded`` output; the top-n is a bounded sort.
    """
    top = categories.orderBy(F.desc("revenue_exact"), F.asc("category")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue_exact"), F.asc("category")))
    return top.select(
        rank.cast("int").alias("rank"), "category", "orders", "items_sold", "revenue", "revenue_share_pct"
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per status as written; a NULL status is its own row."""
    return (
        orders.groupBy("order_status")
        .agg(F.count_distinct("order_id").alias("orders"))
        .orderBy(F.desc("orders"), F.asc_nulls_last("order_status"))
    )


def order_values_by_category(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per order and category it touches: ``order_value``, the revenue of its items there.

    Copies count once; items without price, freight or known product are left out.
    """
    priced = distinct_rows(
        items.where(unit_revenue().isNotNull()).select("order_id", "order_item_id", "product_id", "price", "freight_value"),
        "order_items",
    )
    per_product = priced.groupBy("order_id", "product_id").agg(F.sum(unit_revenue()).alias("revenue"))
    return (
        with_category(per_product, products, translation)
        .groupBy("order_id", "category")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("order_value"))
    )


def order_value_outliers(values: DataFrame, orders: DataFrame, reach: int = 3) -> DataFrame:
    """Orders worth unusually much or little in a category.

    ``values`` has a row per order and category (``order_values_by_category``)
    and is read several times.  The usual range of a category reaches ``reach``
    interquartile distances beyond its quartiles, ends included.  An order
    absent from ``orders`` has no status.
    """
    quartiles = pivot_quantiles(exact_quantiles(values, "order_value", [0.25, 0.75], ["category"]), {0.25: "q1", 0.75: "q3"}, ["category"])
    # A quartile lies between two amounts in cents, at a quarter of their distance: four decimals hold it.
    q1, q3 = (F.col(q).cast("decimal(20,4)") for q in ("q1", "q3"))
    ranges = quartiles.select(
        "category",
        (q1 - reach * (q3 - q1)).cast("decimal(38,4)").alias("range_low"),
        (q3 + reach * (q3 - q1)).cast("decimal(38,4)").alias("range_high"),
    )
    outside = values.join(F.broadcast(ranges), "category").where("order_value < range_low or order_value > range_high")
    status = distinct_rows(orders.select("order_id", "order_status"), "shop_orders")
    return outside.join(status, "order_id", "left").select(
        "order_id", "category", "order_status", "order_value", "range_low", "range_high"
    )
