"""Sales analytics: rankings, daily counts, lifetime value and delivery time.

Each function takes DataFrames and returns a DataFrame; nothing is collected.
Rankings end with a unique key so that ties never make the result depend on
partitioning, and ``orderBy(...).limit(k)`` plans as a per-partition top-k
(``TakeOrderedAndProject``) rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import (
    EXACT_SUM_TYPE,
    distinct_rows,
    distinct_rows_keeping,
    mean_days,
    seconds_between,
)


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order_id with the given columns (stored copies collapse to one)."""
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    return distinct_rows(orders.select(*cols))


def distinct_items(items: DataFrame, *columns: str) -> DataFrame:
    """One row per (order_id, order_item_id) with the given columns."""
    cols = ["order_id", "order_item_id", *[c for c in columns if c not in ("order_id", "order_item_id")]]
    return distinct_rows(items.select(*cols))


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order_id: exact decimal sum of non-NULL prices (NULL if none) and item lines.

    Aggregating items per order before any join shrinks the join input to one row
    per order and leaves it hash-partitioned on order_id.
    """
    return (
        distinct_items(items, "price")
        .groupBy("order_id")
        .agg(
            F.sum(F.col("price").cast(EXACT_SUM_TYPE)).alias("price_sum"),
            F.count(F.lit(1)).alias("item_lines"),
        )
    )


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """Customer ids with the most distinct orders; ties by customer_id, NULL last."""
    return (
        orders.groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("orders_count"))
        .orderBy(F.desc("orders_count"), F.asc_nulls_last("customer_id"))
        .limit(k)
    )


def top_buyers_by_person(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """People (customer_unique_id) with the most distinct orders among known customers."""
    people = customers.select("customer_id", "customer_unique_id")
    return (
        orders.select("order_id", "customer_id")
        .where(F.col("customer_id").isNotNull())
        .join(people, "customer_id", "inner")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("orders_count"))
        .orderBy(F.desc("orders_count"), F.asc_nulls_last("customer_unique_id"))
        .limit(k)
    )


def daily_orders(orders: DataFrame, k: int = 30, include_undated: bool = True) -> DataFrame:
    """Distinct orders per purchase date for the ``k`` latest dates that have orders.

    With ``include_undated`` the orders without a purchase time form one group
    with a NULL day that takes the first slot.
    """
    src = orders.select("order_id", "order_purchase_timestamp")
    if not include_undated:
        src = src.where(F.col("order_purchase_timestamp").isNotNull())
    return (
        src.groupBy(F.to_date("order_purchase_timestamp").alias("day"))
        .agg(F.count_distinct("order_id").alias("orders"))
        .orderBy(F.desc_nulls_first("day"))
        .limit(k)
    )


def top_orders(items: DataFrame, k: int = 10, orders: DataFrame | None = None) -> DataFrame:
    """Orders with the highest summed item price; an all-NULL order ranks first.

    With ``orders`` given, items whose order is not stored are left out before
    ranking (a semi join after the per-order aggregate, on one row per order).
    """
    totals = order_item_totals(items)
    if orders is not None:
        totals = totals.join(orders.select("order_id"), "order_id", "left_semi")
    return (
        totals.select("order_id", F.col("price_sum").cast("double").alias("total_value"))
        .orderBy(F.desc_nulls_first("total_value"), F.asc("order_id"))
        .limit(k)
    )


def top_products(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Known products with the highest summed item price, with category and item lines.

    Items are aggregated per product first; the join to products then keeps only
    known products before the top-k, so orphans never take a slot.
    """
    per_product = (
        distinct_items(items, "product_id", "price")
        .groupBy("product_id")
        .agg(
            F.sum(F.col("price").cast(EXACT_SUM_TYPE)).cast("double").alias("revenue"),
            F.count(F.lit(1)).alias("qty"),
        )
    )
    return (
        per_product.join(products.select("product_id", "product_category_name"), "product_id", "inner")
        .select("product_id", "product_category_name", "revenue", "qty")
        .orderBy(F.desc_nulls_first("revenue"), F.asc("product_id"))
        .limit(k)
    )


def review_distribution(reviews: DataFrame) -> DataFrame:
    """Distinct review rows per score, NULL included, presented by score ascending, NULL last."""
    return (
        distinct_rows_keeping(reviews, "review_score")
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.asc_nulls_last("review_score"))
    )


def avg_delivery_days(orders: DataFrame) -> DataFrame:
    """Mean approval-to-delivery time in days over distinct orders with both times."""
    spans = (
        distinct_orders(orders, "order_approved_at", "order_delivered_customer_date")
        .where(F.col("order_approved_at").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
        .select(seconds_between("order_delivered_customer_date", "order_approved_at").alias("s"))
    )
    return spans.agg(mean_days(F.col("s")).alias("avg_delivery_days"))


def customer_lifetime_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Summed item price per customer_id over its orders (items and orders must both exist)."""
    per_order = order_item_totals(items)
    joined = per_order.join(distinct_orders(orders, "customer_id"), "order_id", "inner")
    return joined.groupBy("customer_id").agg(
        F.sum("price_sum").cast("double").alias("lifetime_value")
    )


def person_lifetime_value(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Summed item price and distinct orders per customer_unique_id (repeat buyers together)."""
    per_order = order_item_totals(items)
    owners = distinct_orders(orders, "customer_id").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "inner"
    )
    return (
        per_order.join(owners, "order_id", "inner")
        .groupBy("customer_unique_id")
        .agg(
            F.sum("price_sum").cast("double").alias("lifetime_value"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
