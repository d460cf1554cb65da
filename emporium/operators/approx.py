"""Approximate reports: distinct buyers per day, delivery-time quantiles, heavy sellers.

Sketches (theta sketches, quantile summaries) combine map-side into small
per-group states, so a hot day or state never ships its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import days_between, distinct_estimate, distinct_rows
from emporium.operators.insights import clean_state, person_orders


def daily_distinct_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """day, buyers: estimated distinct people buying each purchase date, in one pass."""
    pairs = person_orders(orders, customers).select(
        F.to_date("order_purchase_timestamp").alias("day"), "customer_unique_id"
    )
    return pairs.groupBy("day").agg(distinct_estimate("customer_unique_id").alias("buyers"))


def delivery_quantiles(orders: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """state, orders, p50_days, p90_days of approval-to-delivery days (quantile summaries)."""
    spans = (
        distinct_rows(orders.select("order_id", "customer_id", "order_approved_at", "order_delivered_customer_date"))
        .where(F.col("order_approved_at").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
        .join(customers.select("customer_id", clean_state("customer_state").alias("state")), "customer_id")
        .select("state", days_between("order_delivered_customer_date", "order_approved_at").alias("d"))
    )
    q = spans.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("state", "orders", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))


def heavy_sellers(items: DataFrame, share: float = 0.01) -> DataFrame:
    """seller_id, lines, share for sellers holding at least ``share`` of all item lines.

    Line counts per seller combine map-side, so even a seller with a third of
    all rows is counted without moving its rows; the counts are exact.
    """
    total = items.count()
    per_seller = items.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return per_seller.where(F.col("lines") >= F.lit(share * total)).select(
        "seller_id", "lines", (F.col("lines") / F.lit(float(total))).alias("share")
    )
