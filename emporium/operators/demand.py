"""Weekly sales of each category, and forecasts of the weeks to come."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import distinct_rows, distinct_rows_keeping

# Numbers of latest weeks whose mean may serve as the forecast.
MEMORIES = (1, 2, 4, 8, 13, 26, 52)


def weekly_sales(items: DataFrame, orders: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """category_en, week_start, item_lines of every week with a sale. Weeks begin on Monday.

    Lines without a purchase time or an English category are left out.
    """
    english = products.join(translation, "product_category_name").select(
        "product_id", F.col("product_category_name_english").alias("category_en")
    ).where(F.col("category_en").isNotNull())
    bought = distinct_rows(orders.select("order_id", "order_purchase_timestamp")).where(
        F.col("order_purchase_timestamp").isNotNull()
    )
    return (
        distinct_rows_keeping(items, "order_id", "order_item_id", "product_id").join(bought, "order_id").join(english, "product_id")
        .groupBy("category_en", F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("item_lines"))
    )


def forecast_weeks(sales: DataFrame, first_week: date, weeks: int = 8, trials: int = 6,
                   memories: tuple[int, ...] = MEMORIES) -> DataFrame:
    """category_en, week_start, item_lines, forecast for ``weeks`` weeks from the Monday ``first_week`` on.

    The forecast is the mean of each category's latest weeks. How many weeks it looks back is decided by
    the past: the same forecast is made for up to ``trials`` earlier spans of as many weeks, and the memory with
    the least squared error over all categories is taken (the shortest of equal ones, or if there is no past).
    Sales from ``first_week`` on decide only ``item_lines`` and which categories have rows. ``sales`` holds
    one row per category and week and is read several times.
    """
    start = sales.agg(F.min("week_start")).first()[0] or first_week
    cuts = [first_week - timedelta(weeks=weeks * n) for n in range(trials + 1)]
    cuts = [first_week, *[c for c in cuts[1:] if c > start]]
    age = F.datediff("cut", "week_start") / 7
    ahead = (age <= 0) & (age > -weeks)
    known = F.greatest(F.datediff("cut", F.lit(start)) / 7, F.lit(1))
    tried = (
        sales.withColumn("cut", F.explode(F.array(*[F.lit(c) for c in cuts])))
        .groupBy("category_en", "cut")
        .agg(
            F.sum(F.when(ahead, F.col("item_lines")).otherwise(0)).alias("sold"),
            F.sum(F.when(ahead, F.col("item_lines") ** 2).otherwise(0)).alias("squares"),
            *[F.sum(F.when((age > 0) & (age <= m), F.col("item_lines")).otherwise(0)).alias(f"last_{m}") for m in memories],
        )
        .select("category_en", "cut", "sold", "squares",
                *[(F.col(f"last_{m}") / F.least(F.lit(m), known)).alias(f"mean_{m}") for m in memories])
    )
    # The squared error of one mean over several weeks follows from their sum and their sum of squares.
    errors = tried.where(F.col("cut") < F.lit(first_week)).agg(*[
        F.sum(F.col("squares") - 2 * F.col(f"mean_{m}") * F.col("sold") + weeks * F.col(f"mean_{m}") ** 2) for m in memories
    ]).first()
    best = memories[0] if errors[0] is None else min(zip(errors, memories))[1]
    coming = F.array(*[F.lit(first_week + timedelta(weeks=n)) for n in range(weeks)])
    return (
        tried.where(F.col("cut") == F.lit(first_week))
        .select("category_en", F.explode(coming).alias("week_start"), F.col(f"mean_{best}").alias("forecast"))
        .join(sales, ["category_en", "week_start"], "left")
        .select("category_en", "week_start", F.coalesce("item_lines", F.lit(0)).cast("long").alias("item_lines"), "forecast")
    )
