"""Product catalog documents, review documents and rating leaderboards.

The catalog holds one nested document per product with its English category,
its specifications and precomputed sales and rating figures. The figures come
from two separate aggregates (sales from items, ratings from reviews through the
distinct products of each order) so that joining items to reviews never
multiplies either count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.columns import distinct_rows, distinct_rows_keeping, first_row_per_key, rounded_mean_2

CATALOG_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("category", T.StructType([
        T.StructField("pt", T.StringType()),
        T.StructField("en", T.StringType()),
    ])),
    T.StructField("specifications", T.StructType([
        T.StructField("name_length", T.IntegerType()),
        T.StructField("description_length", T.IntegerType()),
        T.StructField("photos_qty", T.IntegerType()),
        T.StructField("weight_g", T.DoubleType()),
        T.StructField("length_cm", T.DoubleType()),
        T.StructField("height_cm", T.DoubleType()),
        T.StructField("width_cm", T.DoubleType()),
    ])),
    T.StructField("analytics", T.StructType([
        T.StructField("total_sales", T.LongType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("average_rating", T.DoubleType()),
    ])),
])

REVIEW_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("review_score", T.IntegerType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("comment_title", T.StringType()),
    T.StructField("comment_message", T.StringType()),
])


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their English category name (NULL when untranslated)."""
    names = translation.select("product_category_name", "product_category_name_english")
    return products.join(names, "product_category_name", "left")


def order_products(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs of the items, NULL products left out."""
    return (
        items.select("order_id", "product_id")
        .where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
        .dropDuplicates()
    )


def sales_per_product(items: DataFrame) -> DataFrame:
    """Distinct item rows naming each product (orphan orders included)."""
    return (
        distinct_rows(items.select("order_id", "order_item_id", "product_id"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("total_sales"))
    )


def review_stats_per_order(reviews: DataFrame) -> DataFrame:
    """Per order: distinct review rows, and count and sum of their non-NULL scores."""
    return (
        distinct_rows_keeping(reviews, "order_id", "review_score")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("review_score").alias("scored"),
            F.sum(F.col("review_score").cast("long")).alias("score_sum"),
        )
    )


def ratings_per_product(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product: reviews of its orders (once per distinct product of the order) and the score sums.

    Reviews are reduced to one row per order before the join, so the join sees
    one row per order on the review side and one per (order, product) on the other.
    """
    per_order = review_stats_per_order(reviews).where(F.col("order_id").isNotNull())
    return (
        order_products(items)
        .join(per_order, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.sum("reviews").alias("total_reviews"),
            F.sum("scored").alias("scored"),
            F.sum("score_sum").alias("score_sum"),
        )
    )


def product_metrics(products: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """product_id, total_sales, total_reviews, average_rating for every product."""
    sold = sales_per_product(items)
    rated = ratings_per_product(items, reviews)
    return (
        products.select("product_id")
        .join(sold, "product_id", "left")
        .join(rated, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("total_sales", F.lit(0)).cast("long").alias("total_sales"),
            F.coalesce("total_reviews", F.lit(0)).cast("long").alias("total_reviews"),
            rounded_mean_2(F.col("score_sum"), F.coalesce("scored", F.lit(0))).alias("average_rating"),
        )
    )


def product_catalog(products: DataFrame, translation: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One nested document per product: _id, category, specifications, analytics."""
    metrics = product_metrics(products, items, reviews)
    named = translate_categories(products, translation)
    return named.join(metrics, "product_id", "left").select(
        F.col("product_id").alias("_id"),
        F.struct(
            F.col("product_category_name").alias("pt"),
            F.col("product_category_name_english").alias("en"),
        ).alias("category"),
        F.struct(
            F.col("product_name_lenght").alias("name_length"),
            F.col("product_description_lenght").alias("description_length"),
            F.col("product_photos_qty").alias("photos_qty"),
            F.col("product_weight_g").alias("weight_g"),
            F.col("product_length_cm").alias("length_cm"),
            F.col("product_height_cm").alias("height_cm"),
            F.col("product_width_cm").alias("width_cm"),
        ).alias("specifications"),
        F.struct(
            F.col("total_sales"),
            F.col("total_reviews"),
            F.col("average_rating"),
        ).alias("analytics"),
    )


def products_to_refresh(stored: DataFrame, products: DataFrame, items: DataFrame, new_items: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Ids of the products whose documents new rows may change, and of products without a document.

    ``items`` holds all item rows, the new ones included: a review counts for every product of its order.
    """
    reviewed = order_products(items).join(new_reviews.select("order_id"), "order_id", "left_semi").select("product_id")
    unknown = products.select("product_id").join(stored.select(F.col("_id").alias("product_id")), "product_id", "left_anti")
    return new_items.select("product_id").union(reviewed).union(unknown).where(F.col("product_id").isNotNull()).distinct()


def catalog_of(ids: DataFrame, products: DataFrame, translation: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalog documents of the given product ids, from their own items and these orders' reviews alone."""
    own_items = items.join(ids, "product_id", "left_semi")
    own_reviews = reviews.join(own_items.select("order_id"), "order_id", "left_semi")
    return product_catalog(products.join(ids, "product_id", "left_semi"), translation, own_items, own_reviews)


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products of ``new`` with another sales count, review count or rating than in ``old``."""
    names = ["total_sales", "total_reviews", "average_rating"]

    def figures(catalog: DataFrame, when: str) -> DataFrame:
        return catalog.select(F.col("_id").alias("product_id"), *[F.col(f"analytics.{n}").alias(f"{when}_{n}") for n in names])

    differs = ~F.lit(True)
    for n in names:
        differs = differs | ~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}"))
    joined = figures(new, "new").join(figures(old, "old"), "product_id", "left").where(differs)
    return joined.select("product_id", *[f"{when}_{n}" for n in names for when in ("old", "new")])


def top_rated(catalog: DataFrame, category: str = "electronics", k: int = 10, min_sales: int | None = None) -> DataFrame:
    """Best-rated documents of one English category; unrated last, ties by _id.

    With ``min_sales`` only documents with at least that many sales are ranked.
    """
    kept = catalog.where(F.col("category.en") == F.lit(category))
    if min_sales is not None:
        kept = kept.where(F.col("analytics.total_sales") >= F.lit(min_sales))
    return kept.orderBy(F.desc_nulls_last("analytics.average_rating"), F.asc("_id")).limit(k)


def category_leaderboard(catalog: DataFrame, k: int = 10, min_sales: int = 0) -> DataFrame:
    """Ranks 1..k of every English category at once, sales floor applied first.

    ``row_number() <= k`` lets Spark cut each category to k rows inside every
    map task before the shuffle, so a category holding most products does not
    send all of them to one task.
    """
    ranked_by = Window.partitionBy("category_en").orderBy(
        F.desc_nulls_last("average_rating"), F.asc("product_id")
    )
    flat = catalog.where(F.col("category.en").isNotNull()).where(
        F.col("analytics.total_sales") >= F.lit(min_sales)
    ).select(
        F.col("category.en").alias("category_en"),
        F.col("_id").alias("product_id"),
        F.col("analytics.average_rating").alias("average_rating"),
        F.col("analytics.total_sales").alias("total_sales"),
        F.col("analytics.total_reviews").alias("total_reviews"),
    )
    return (
        flat.withColumn("rank", F.row_number().over(ranked_by))
        .where(F.col("rank") <= k)
        .select("category_en", "rank", "product_id", "average_rating", "total_sales", "total_reviews")
    )


def first_reviews(reviews: DataFrame) -> DataFrame:
    """One review row per review_id: the one sorting first by all columns, NULLs last."""
    return first_row_per_key(distinct_rows(reviews), ["review_id"])


def first_item_products(items: DataFrame) -> DataFrame:
    """Per order: the product of its item with the smallest order_item_id."""
    return (
        items.select("order_id", "order_item_id", "product_id")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min_by("product_id", "order_item_id").alias("product_id"))
    )


def _review_document(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("review_id").alias("_id"),
        "product_id",
        "order_id",
        "review_score",
        F.to_date("review_creation_date").alias("review_date"),
        F.col("review_comment_title").alias("comment_title"),
        F.col("review_comment_message").alias("comment_message"),
    )


def review_documents(reviews: DataFrame, items: DataFrame, attribution: str = "first_item") -> DataFrame:
    """Review history linked to products.

    ``first_item``: one document per review_id, linked to the product of the
    first item of its order (NULL if none). ``all_products``: one row per review
    and distinct product of its order, the form that agrees with the catalog's
    review counts.
    """
    chosen = first_reviews(reviews)
    if attribution == "first_item":
        linked = chosen.join(first_item_products(items), "order_id", "left")
    elif attribution == "all_products":
        linked = chosen.join(order_products(items), "order_id", "left")
    else:
        raise ValueError(f"unknown attribution {attribution!r}")
    return _review_document(linked)
