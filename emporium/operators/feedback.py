"""What buyers write about: words of review messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import distinct_rows_keeping
from emporium.operators.catalog import order_products


def words_of(text: Column) -> Column:
    """Distinct words of a text in lower case: runs of letters and combining marks that start with a letter."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}[\p{L}\p{M}]*)"), F.lit(1)))


def order_categories(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct (order_id, category_en) of the items' products, untranslated ones left out."""
    names = translation.select("product_category_name", F.col("product_category_name_english").alias("category_en"))
    named = products.select("product_id", "product_category_name").join(names, "product_category_name")
    return (
        order_products(items).join(named.where(F.col("category_en").isNotNull()), "product_id")
        .select("order_id", "category_en").distinct()
    )


def complaint_words(reviews: DataFrame, categories: DataFrame, low: int = 2, min_reviews: int = 10, k: int = 10) -> DataFrame:
    """Per category the ``k`` words whose reviews most often score ``low`` or less.

    ``categories`` holds each (order_id, category_en) once. Repeated review rows count once, and a
    word counts once a review. Words in fewer than ``min_reviews`` reviews of a category are left out.
    """
    given = distinct_rows_keeping(reviews, "order_id", "review_score", "review_comment_message").where(
        F.col("review_comment_message").isNotNull() & F.col("review_score").isNotNull()
    )
    worded = given.select("order_id", (F.col("review_score") <= low).alias("is_low"), words_of(F.col("review_comment_message")).alias("words"))
    counted = (
        worded.join(categories, "order_id").select("category_en", "is_low", F.explode("words").alias("word"))
        .groupBy("category_en", "word")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("is_low").alias("low_reviews"))
        .where(F.col("reviews") >= min_reviews)
        .withColumn("low_share", F.col("low_reviews") / F.col("reviews"))
    )
    order = Window.partitionBy("category_en").orderBy(F.desc("low_share"), F.desc("reviews"), "word")
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "category_en", "rank", "word", "reviews", "low_reviews", "low_share"
    )
