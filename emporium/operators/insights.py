"""Business reports: delivery, sellers, categories, payments, customers and reviews.

Every report reduces each table to the grain it needs before joining (one row
per order, per order and seller, per person), so joins are one-to-one or
many-to-one on their keys and no count is inflated by fan-out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import (
    EXACT_SUM_TYPE,
    days_between,
    distinct_rows,
    distinct_rows_keeping,
    mean_days,
    month_text,
    seconds_between,
)
from emporium.functions.ranking import equal_groups, global_row_number
from emporium.operators.layout import order_money_totals
from emporium.workspace import ensure_checkpoint_dir


def clean_state(c: str) -> F.Column:
    return F.upper(F.trim(F.col(c)))


def delivery_days_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """state, delivered_orders, avg_delivery_days over orders with approval and delivery times."""
    spans = (
        distinct_rows(orders.select("order_id", "customer_id", "order_approved_at", "order_delivered_customer_date"))
        .where(F.col("order_approved_at").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
        .join(customers.select("customer_id", clean_state("customer_state").alias("state")), "customer_id")
        .select("state", seconds_between("order_delivered_customer_date", "order_approved_at").alias("s"))
    )
    return spans.groupBy("state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), mean_days(F.col("s")).alias("avg_delivery_days")
    )


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: item_lines, orders, revenue, delivered_orders, late_orders, late_rate, avg_review_score."""
    rows = distinct_rows(items.select("order_id", "order_item_id", "seller_id", "price")).where(
        F.col("seller_id").isNotNull()
    )
    sales = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("price").cast(EXACT_SUM_TYPE)).cast("double").alias("revenue"),
    )
    seller_orders = rows.select("seller_id", "order_id").distinct()
    delivered = distinct_rows(
        orders.select("order_id", "order_status", "order_delivered_customer_date", "order_estimated_delivery_date")).where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        F.coalesce(
            F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False)
        ).alias("late"),
    )
    delivery = seller_orders.join(delivered, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders")
    )
    per_order_reviews = distinct_rows_keeping(reviews, "order_id", "review_score").groupBy("order_id").agg(
        F.count("review_score").alias("scored"), F.sum(F.col("review_score").cast("long")).alias("score_sum")
    )
    rating = seller_orders.join(per_order_reviews, "order_id").groupBy("seller_id").agg(
        F.sum("scored").alias("scored"), F.sum("score_sum").alias("score_sum")
    )
    return (
        sales.join(delivery, "seller_id", "left")
        .join(rating, "seller_id", "left")
        .select(
            "seller_id", "item_lines", "orders", "revenue",
            F.coalesce("delivered_orders", F.lit(0)).cast("long").alias("delivered_orders"),
            F.coalesce("late_orders", F.lit(0)).cast("long").alias("late_orders"),
            F.when(F.col("delivered_orders") > 0, F.col("late_orders") / F.col("delivered_orders")).alias("late_rate"),
            F.when(F.col("scored") > 0, F.col("score_sum").cast("double") / F.col("scored")).alias("avg_review_score"),
        )
    )


def seller_revenue_ranking(items: DataFrame, k: int = 20) -> DataFrame:
    """rank, seller_id, revenue, item_lines, orders for the ``k`` sellers with the most revenue."""
    rows = distinct_rows(items.select("order_id", "order_item_id", "seller_id", "price")).where(
        F.col("seller_id").isNotNull()
    )
    order = [F.desc_nulls_last("revenue"), F.asc("seller_id")]
    top = (
        rows.groupBy("seller_id")
        .agg(
            F.sum(F.col("price").cast(EXACT_SUM_TYPE)).cast("double").alias("revenue"),
            F.count(F.lit(1)).alias("item_lines"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy(*order)
        .limit(k)
    )
    # The window runs over the k rows kept by the limit only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def _dated_orders(orders: DataFrame, *columns: str) -> DataFrame:
    return distinct_rows(orders.select("order_id", "order_purchase_timestamp", *columns)).where(
        F.col("order_purchase_timestamp").isNotNull()
    )


def monthly_category_revenue(items: DataFrame, orders: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """month, category_en, revenue, freight, item_lines over items of dated orders."""
    rows = distinct_rows(
        items.select("order_id", "order_item_id", "product_id", "price", "freight_value"))
    dated = _dated_orders(orders).select("order_id", month_text("order_purchase_timestamp").alias("month"))
    english = products.select("product_id", "product_category_name").join(
        translation.select("product_category_name", F.col("product_category_name_english").alias("category_en")),
        "product_category_name",
        "left",
    ).select("product_id", "category_en")
    return (
        rows.join(dated, "order_id")
        .join(english, "product_id", "left")
        .groupBy("month", "category_en")
        .agg(
            F.sum(F.col("price").cast(EXACT_SUM_TYPE)).cast("double").alias("revenue"),
            F.sum(F.col("freight_value").cast(EXACT_SUM_TYPE)).cast("double").alias("freight"),
            F.count(F.lit(1)).alias("item_lines"),
        )
    )


def payment_type_monthly_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """month, payment_type, payments, value, orders, avg_installments over payments of dated orders."""
    rows = distinct_rows(payments)
    dated = _dated_orders(orders).select("order_id", month_text("order_purchase_timestamp").alias("month"))
    return (
        rows.join(dated, "order_id")
        .groupBy("month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum(F.col("payment_value").cast(EXACT_SUM_TYPE)).cast("double").alias("value"),
            F.count_distinct("order_id").alias("orders"),
            (F.sum(F.col("payment_installments").cast("long")) / F.count("payment_installments")).alias(
                "avg_installments"
            ),
        )
    )


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Orders whose payments differ from item prices plus freight by more than ``tolerance``."""
    summary = order_money_totals(orders, items, payments)
    return (
        summary.select(
            "order_id",
            F.col("items_value").alias("items_total"),
            F.col("payments_value").alias("payments_total"),
        )
        .withColumn("difference", F.col("payments_total") - F.col("items_total"))
        .where(F.abs("difference") > F.lit(tolerance))
    )


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """order_id, customer_unique_id, order_purchase_timestamp for dated orders of known people."""
    return (
        _dated_orders(orders, "customer_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .select("order_id", "customer_unique_id", "order_purchase_timestamp")
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """cohort_month, month_offset, persons: people of each first-purchase month buying again later."""
    active = person_orders(orders, customers).select(
        "customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m")
    ).distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    return (
        active.join(first, "customer_unique_id")
        .select(
            F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
            F.months_between("m", "cohort").cast("int").alias("month_offset"),
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def rfm_segments(orders: DataFrame, items: DataFrame, customers: DataFrame, as_of: dt.date = dt.date(2018, 11, 1)) -> DataFrame:
    """Recency, frequency and spend per person, each scored 1..5 by equal-size groups."""
    owned = person_orders(orders, customers)
    spend = distinct_rows(items.select("order_id", "order_item_id", "price")).groupBy("order_id").agg(
        F.sum(F.col("price").cast(EXACT_SUM_TYPE)).alias("spend")
    )
    ensure_checkpoint_dir(orders.sparkSession)
    persons = (
        owned.join(spend, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(F.to_date("order_purchase_timestamp"))).alias("recency_days"),
            F.count_distinct("order_id").alias("frequency"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("double").alias("monetary"),
        )
        .checkpoint()
    )
    # One small action: the number of persons, needed to size the five groups.
    total = F.lit(persons.count())
    scored = persons
    for measure, descending, score in (("recency_days", True, "r_score"), ("frequency", False, "f_score"),
                                       ("monetary", False, "m_score")):
        first = F.desc(measure) if descending else F.asc(measure)
        scored = global_row_number(scored, [first, F.asc("customer_unique_id")], name=f"_{score}")
    return scored.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        *[equal_groups(F.col(f"_{s}"), total, 5).alias(s) for s in ("r_score", "f_score", "m_score")],
    )


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """bucket, reviews, avg_score, low_share by lateness of delivery against the estimate.

    Delivered orders without an estimated date count as late_8_plus.
    """
    rows = distinct_rows_keeping(reviews, "order_id", "review_score").where(F.col("review_score").isNotNull())
    timing = distinct_rows(
        orders.select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date"))
    late_days = F.ceil(days_between("order_delivered_customer_date", "order_estimated_delivery_date"))
    bucket = (
        F.when(F.col("order_delivered_customer_date").isNull(), F.lit("undelivered"))
        .when(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"), F.lit("on_time"))
        .when(late_days <= 3, F.lit("late_1_3"))
        .when(late_days <= 7, F.lit("late_4_7"))
        .otherwise(F.lit("late_8_plus"))
    )
    return (
        rows.join(timing, "order_id")
        .select(bucket.alias("bucket"), "review_score")
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            (F.sum(F.col("review_score").cast("long")) / F.count(F.lit(1))).alias("avg_score"),
            (F.count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).alias("low_share"),
        )
    )


def category_state_rollup(items: DataFrame, orders: DataFrame, customers: DataFrame,
                          products: DataFrame, translation: DataFrame) -> DataFrame:
    """level, state, category_en, revenue, item_lines with state subtotals and a grand total."""
    rows = distinct_rows(items.select("order_id", "order_item_id", "product_id", "price"))
    owners = distinct_rows(orders.select("order_id", "customer_id")).join(
        customers.select("customer_id", clean_state("customer_state").alias("state")), "customer_id"
    )
    english = products.select("product_id", "product_category_name").join(
        translation.select("product_category_name", F.col("product_category_name_english").alias("category_en")),
        "product_category_name",
        "left",
    ).select("product_id", "category_en")
    detail = rows.join(owners, "order_id").join(english, "product_id", "left")
    rolled = detail.rollup("state", "category_en").agg(
        F.sum(F.col("price").cast(EXACT_SUM_TYPE)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("item_lines"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "state", "category_en", "revenue", "item_lines")


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """month, status, orders with status trimmed, lower-cased and 'cancelled' read as 'canceled'."""
    status = F.lower(F.trim(F.col("order_status")))
    status = F.when(status == "cancelled", F.lit("canceled")).otherwise(status)
    return (
        orders.select("order_id", month_text("order_purchase_timestamp").alias("month"), status.alias("status"))
        .groupBy("month", "status")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
