"""Reports over time and price: open orders, handover punctuality, price bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import EXACT_SUM_TYPE, SECONDS_PER_DAY, distinct_rows, distinct_rows_keeping, month_text, seconds_between

# Orders in these states without a delivery time have ended at an unknown time.
ENDED = ["delivered", "canceled", "cancelled", "unavailable"]


def daily_open_orders(orders: DataFrame) -> DataFrame:
    """day, purchased, open_orders, overdue_orders at the end of every calendar day.

    Each order adds one on the day it becomes open or overdue and takes it back on the day
    of its delivery; running sums over the days then give the counts. Orders that ended at
    an unknown time, or were never purchased, are left out.
    """
    bought, delivered, due = (
        F.to_date(c) for c in ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    )
    unknown_end = F.coalesce(F.lower(F.trim("order_status")).isin(ENDED), F.lit(False)) & delivered.isNull()
    spans = (
        distinct_rows(orders).where(F.col("order_purchase_timestamp").isNotNull() & ~unknown_end)
        .select(bought.alias("bought"), delivered.alias("delivered"), F.when(due.isNotNull(), F.greatest(bought, due)).alias("overdue"))
    )

    def change(day: Column, purchased: int, opened: int, overdue: int) -> Column:
        return F.struct(day.alias("day"), F.lit(purchased).alias("p"), F.lit(opened).alias("o"), F.lit(overdue).alias("l"))

    def until_delivery(start: str, opened: int, overdue: int) -> list[Column]:
        counts = F.col(start).isNotNull() & (F.col("delivered").isNull() | (F.col("delivered") > F.col(start)))
        return [F.when(counts, change(F.col(start), 0, opened, overdue)), F.when(counts, change(F.col("delivered"), 0, -opened, -overdue))]

    changes = F.array(change(F.col("bought"), 1, 0, 0), *until_delivery("bought", 1, 0), *until_delivery("overdue", 0, 1))
    per_day = (
        spans.select(F.explode(changes).alias("c")).select("c.*").where(F.col("day").isNotNull())
        .groupBy("day").agg(*[F.sum(c).alias(c) for c in "pol"])
    )
    days = spans.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    # One row per calendar day reaches this window, however many orders there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per_day, "day", "left").select(
        "day", F.coalesce("p", F.lit(0)).cast("long").alias("purchased"),
        F.coalesce(F.sum("o").over(so_far), F.lit(0)).cast("long").alias("open_orders"),
        F.coalesce(F.sum("l").over(so_far), F.lit(0)).cast("long").alias("overdue_orders"),
    )


def handover_punctuality(items: DataFrame, orders: DataFrame) -> DataFrame:
    """seller_id, month, lines, late_lines, late_rate and the rate over three calendar months."""
    lines = distinct_rows_keeping(items, "order_id", "seller_id", "shipping_limit_date").where(
        F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull()
    )
    handed = distinct_rows(orders.select("order_id", "order_delivered_carrier_date")).where(
        F.col("order_delivered_carrier_date").isNotNull()
    )
    limit = F.col("shipping_limit_date")
    monthly = (
        lines.join(handed, "order_id")
        .groupBy("seller_id", (F.year(limit) * 12 + F.month(limit)).alias("number"), F.date_format(limit, "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("order_delivered_carrier_date") > limit).alias("late_lines"))
    )
    three = Window.partitionBy("seller_id").orderBy("number").rangeBetween(-2, 0)
    return monthly.select(
        "seller_id", "month", "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_rate"),
        (F.sum("late_lines").over(three) / F.sum("lines").over(three)).alias("late_rate_3m"),
    )


def category_price_bands(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """category_en, item_lines, prices at five ranks, freight_ratio and freight_above_price.

    Lines are counted per category and price first, so ranks are found among the distinct
    prices of a category, not among its lines.
    """
    english = products.join(translation, "product_category_name").select(
        "product_id", F.col("product_category_name_english").alias("category_en")
    )
    rows = distinct_rows_keeping(items, "product_id", "price", "freight_value").join(english, "product_id", "left")
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    priced = rows.groupBy("category_en", "price").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(both).alias("both"), F.count_if(F.col("freight_value") > F.col("price")).alias("above"),
        F.sum(F.when(both, F.col("freight_value")).cast(EXACT_SUM_TYPE)).alias("freight"),
        F.sum(F.when(both, F.col("price")).cast(EXACT_SUM_TYPE)).alias("paid"),
    )
    known = F.when(F.col("price").isNotNull(), F.col("n"))
    group = Window.partitionBy("category_en")
    ranked = priced.withColumns({
        "upto": F.sum(known).over(group.orderBy(F.asc_nulls_last("price"))), "all": F.sum(known).over(group),
    })
    return ranked.groupBy("category_en").agg(
        F.sum("n").alias("item_lines"),
        *[F.min(F.when(F.col("upto") * 100 >= F.col("all") * q, F.col("price"))).alias(f"price_p{q}") for q in (10, 25, 50, 75, 90)],
        F.try_divide(F.sum("freight").cast("double"), F.sum("paid").cast("double")).alias("freight_ratio"),
        F.try_divide(F.sum("above"), F.sum("both")).alias("freight_above_price"),
    )


def repeat_purchase_gap(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """cohort_month, persons, gaps, mean_gap_days, median_gap_days between a person's purchases.

    Gaps are counted per month and length first, so the median is found among distinct lengths.
    """
    at = F.col("order_purchase_timestamp")
    bought = (
        distinct_rows_keeping(orders, "customer_id", "order_purchase_timestamp").where(at.isNotNull())
        .join(customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull()), "customer_id")
    )
    person = Window.partitionBy("customer_unique_id")
    in_turn = person.orderBy("order_purchase_timestamp")
    gaps = bought.select(
        month_text(F.min(at).over(person)).alias("cohort_month"), F.row_number().over(in_turn).alias("turn"),
        seconds_between(at, F.lag(at).over(in_turn)).alias("gap"),
    ).where(F.col("turn") > 1)
    lengths = gaps.groupBy("cohort_month", "gap").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("turn") == 2).alias("persons"))
    month = Window.partitionBy("cohort_month")
    ranked = lengths.withColumns({"upto": F.sum("n").over(month.orderBy("gap")), "all": F.sum("n").over(month)})
    days = F.lit(float(SECONDS_PER_DAY))
    return ranked.groupBy("cohort_month").agg(
        F.sum("persons").alias("persons"), F.sum("n").alias("gaps"),
        (F.sum(F.col("gap") * F.col("n")).cast("double") / F.sum("n") / days).alias("mean_gap_days"),
        (F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("gap"))).cast("double") / days).alias("median_gap_days"),
    )


def freight_outliers(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame,
    least: int = 20, times: float = 3.0,
) -> DataFrame:
    """Item lines whose freight is over ``times`` the typical one of lines of like weight between the same states.

    Returns order_id, order_item_id, seller_state, customer_state, weight_kg, freight_value,
    typical_freight, like_lines. The typical freight is the median, the lower of two middle values;
    groups of fewer than ``least`` lines have none. Weights are rounded up to whole kilograms. Lines
    without a known state, weight or freight are left out. A group's equal amounts are counted
    together where they are read, so the largest group needs room for its distinct amounts only.
    """
    def state(c: str) -> Column:
        return F.upper(F.trim(c)).alias(c)

    weights = products.where("product_weight_g > 0").select("product_id", F.ceil(F.col("product_weight_g") / 1000).alias("weight_kg"))
    buyers = distinct_rows(orders.select("order_id", "customer_id")).join(
        customers.select("customer_id", state("customer_state")).dropna(), "customer_id"
    ).select("order_id", "customer_state")
    lines = (
        distinct_rows(items.select("order_id", "order_item_id", "product_id", "seller_id", "freight_value")).dropna()
        .join(weights, "product_id").join(sellers.select("seller_id", state("seller_state")).dropna(), "seller_id").join(buyers, "order_id")
    )
    like = ["seller_state", "customer_state", "weight_kg"]
    typical = (
        lines.groupBy(*like).agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY freight_value)").alias("typical_freight"), F.count(F.lit(1)).alias("like_lines")
        ).where((F.col("like_lines") >= least) & (F.col("typical_freight") > 0))
    )
    return lines.join(typical, like).where(F.col("freight_value") > F.col("typical_freight") * times).select(
        "order_id", "order_item_id", *like, "freight_value", "typical_freight", "like_lines"
    )
