"""Catalog and review-document jobs over stored tables, each with SQL stating its result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators import catalog as cat
from emporium.sources import table_sets
from emporium.sources.documents import read_documents, write_documents
from emporium.sources.tables import complete_folders, read_table, state_of_tables
from emporium.workspace import checkpoint_root, ensure_checkpoint_dir, new_run_dir


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.product_catalog(
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "category_names"),
        read_table(spark, tables_dir, "order_items"),
        read_table(spark, tables_dir, "order_reviews"),
    )


def export_product_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON catalog document per product and return the documents read back."""
    path = out_dir or new_run_dir(spark, "product_catalog")
    write_documents(build_catalog(spark, tables_dir), path)
    return read_documents(spark, path, cat.CATALOG_SCHEMA)


def store_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Build the catalog once and store it as Parquet, category by category; return its path."""
    path = out_dir or new_run_dir(spark, "stored_catalog")
    by_category(build_catalog(spark, tables_dir)).write.parquet(path)
    return path


def by_category(catalog: DataFrame) -> DataFrame:
    """Sorted so that a read of one category skips the row groups of the others."""
    return catalog.orderBy("category.en", F.desc_nulls_last("analytics.average_rating"), "_id")


def current_catalog(spark: SparkSession, tables_dir: str) -> str:
    """Path of the stored catalog of the tables as they are now.

    The first call builds it under the shared folder. Later ones find it there, until a file of
    the four tables changes.
    """
    tables = ("products", "category_names", "order_items", "order_reviews")
    root = f"{checkpoint_root(spark)}/emporium/catalogs/{state_of_tables(spark, tables_dir, tables)}"
    stored = complete_folders(spark, root)
    return stored[0] if stored else store_catalog(spark, tables_dir, f"{root}/{uuid.uuid4().hex}")


def start_catalog(spark: SparkSession, root: str, products: DataFrame, translation: DataFrame, items: DataFrame, reviews: DataFrame) -> None:
    """Store a first catalog under ``root``, to be kept up to date by ``refresh_catalog``."""
    table_sets.write_table_set(spark, root, {"catalog": by_category(cat.product_catalog(products, translation, items, reviews))})


def refresh_catalog(
    spark: SparkSession, root: str, products: DataFrame, translation: DataFrame, items: DataFrame, reviews: DataFrame,
    new_items: DataFrame, new_reviews: DataFrame,
) -> DataFrame:
    """Bring the stored catalog up to date after ``new_items`` and ``new_reviews``, which ``items`` and ``reviews`` include.

    Only documents that the new rows may change are worked out again, from all known rows, so
    rows that were counted before don't count twice. Readers see the new catalog once it is
    complete. Returns the products whose figures changed, with both values. Without new rows
    and products nothing is written.
    """
    ensure_checkpoint_dir(spark)
    stored = table_sets.read_committed(spark, root, "catalog", cat.CATALOG_SCHEMA)
    ids = cat.products_to_refresh(stored, products, items, new_items, new_reviews).checkpoint()
    if ids.isEmpty():
        return cat.changed_figures(stored, stored.limit(0))
    documents = cat.catalog_of(ids, products, translation, items, reviews)
    kept = stored.join(ids, F.col("_id") == F.col("product_id"), "left_anti")
    version = table_sets.new_version()
    path, changes = (table_sets.version_path(root, version, name) for name in ("catalog", "catalog_changes"))
    by_category(kept.unionByName(documents)).write.parquet(path)
    renewed = spark.read.schema(cat.CATALOG_SCHEMA).parquet(path)
    cat.changed_figures(stored, renewed.join(ids, F.col("_id") == F.col("product_id"), "left_semi")).write.parquet(changes)
    table_sets.commit_version(spark, root, version, ["catalog", "catalog_changes"])
    return spark.read.parquet(changes)


def top_rated_stored(
    spark: SparkSession, catalog_path: str, category: str = "electronics", k: int = 10, min_sales: int | None = None
) -> DataFrame:
    """Best-rated documents of a category read from a stored catalog; the category and sales
    filters reach the Parquet scan, which reads nested fields only as needed."""
    stored = spark.read.schema(cat.CATALOG_SCHEMA).parquet(catalog_path)
    return cat.top_rated(stored, category, k, min_sales=min_sales)


CATALOG_CTE = """
WITH items AS (SELECT DISTINCT * FROM order_items),
reviews AS (SELECT DISTINCT * FROM order_reviews),
sold AS (
  SELECT product_id, count(*) AS total_sales FROM items
  WHERE product_id IS NOT NULL GROUP BY product_id),
order_products AS (
  SELECT DISTINCT order_id, product_id FROM items
  WHERE product_id IS NOT NULL AND order_id IS NOT NULL),
rated AS (
  SELECT op.product_id, count(*) AS total_reviews, count(r.review_score) AS n,
         sum(r.review_score) AS s
  FROM order_products op JOIN reviews r ON r.order_id = op.order_id
  GROUP BY op.product_id),
catalog AS (
  SELECT p.product_id AS _id,
    struct_pack(pt := p.product_category_name, en := c.product_category_name_english) AS category,
    struct_pack(name_length := p.product_name_lenght,
                description_length := p.product_description_lenght,
                photos_qty := p.product_photos_qty,
                weight_g := p.product_weight_g,
                length_cm := p.product_length_cm,
                height_cm := p.product_height_cm,
                width_cm := p.product_width_cm) AS specifications,
    struct_pack(total_sales := coalesce(sold.total_sales, 0)::BIGINT,
                total_reviews := coalesce(rated.total_reviews, 0)::BIGINT,
                average_rating := CASE WHEN coalesce(rated.n, 0) > 0
                  THEN floor(CAST(200 * rated.s + rated.n AS DOUBLE) / CAST(2 * rated.n AS DOUBLE)) / 100.0
                  END) AS analytics
  FROM products p
  LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
  LEFT JOIN sold ON sold.product_id = p.product_id
  LEFT JOIN rated ON rated.product_id = p.product_id)
"""

EXPORT_PRODUCT_CATALOG_SQL = CATALOG_CTE + "SELECT * FROM catalog"


def top_rated_in_category(spark: SparkSession, tables_dir: str, category: str = "electronics", k: int = 10) -> DataFrame:
    """The best-rated catalog documents of one English category."""
    return top_rated_stored(spark, current_catalog(spark, tables_dir), category, k)


TOP_RATED_IN_CATEGORY_SQL = CATALOG_CTE + """
SELECT * FROM catalog WHERE category.en = 'electronics'
ORDER BY analytics.average_rating DESC NULLS LAST, _id
LIMIT 10
"""


def top_rated_with_min_sales(
    spark: SparkSession, tables_dir: str, category: str = "electronics", min_sales: int = 5, k: int = 20
) -> DataFrame:
    """The best-rated documents of one category among those with at least ``min_sales`` sales."""
    return top_rated_stored(spark, current_catalog(spark, tables_dir), category, k, min_sales)


TOP_RATED_WITH_MIN_SALES_SQL = CATALOG_CTE + """
SELECT * FROM catalog WHERE category.en = 'electronics' AND analytics.total_sales >= 5
ORDER BY analytics.average_rating DESC NULLS LAST, _id
LIMIT 20
"""

LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("total_sales", T.LongType()),
    T.StructField("total_reviews", T.LongType()),
    T.StructField("category_en", T.StringType()),
    T.StructField("folder", T.StringType()),
])


def write_leaderboard(board: DataFrame, path: str) -> str:
    """Store a leaderboard with one folder per category, ranks in order inside each.

    The rows keep the category too, since a folder's name can't tell an empty one from NULL.
    """
    (
        board.withColumn("folder", F.col("category_en"))
        .repartition("folder")
        .sortWithinPartitions("folder", "rank")
        .write.partitionBy("folder")
        .parquet(path)
    )
    return path


def read_leaderboard(spark: SparkSession, path: str, category: str | None = None) -> DataFrame:
    """Read a stored leaderboard; with ``category`` only that category's folder is read."""
    board = spark.read.schema(LEADERBOARD_SCHEMA).parquet(path)
    if category is not None:
        board = board.where(F.col("folder").eqNullSafe(F.lit(category or None)) & (F.col("category_en") == category))
    return board.select("category_en", "rank", "product_id", "average_rating", "total_sales", "total_reviews")


def category_leaderboard(
    spark: SparkSession, tables_dir: str, k: int = 10, min_sales: int = 0, out_dir: str | None = None
) -> DataFrame:
    """Best-rated products of every English category, stored grouped by category."""
    path = out_dir or new_run_dir(spark, "category_leaderboard")
    board = cat.category_leaderboard(build_catalog(spark, tables_dir), k, min_sales)
    write_leaderboard(board.withColumn("rank", F.col("rank").cast("int")), path)
    return read_leaderboard(spark, path)


CATEGORY_LEADERBOARD_SQL = CATALOG_CTE + """
SELECT category_en, rank, product_id, average_rating, total_sales, total_reviews FROM (
  SELECT category.en AS category_en, _id AS product_id,
         analytics.average_rating AS average_rating,
         analytics.total_sales AS total_sales, analytics.total_reviews AS total_reviews,
         CAST(row_number() OVER (PARTITION BY category.en
              ORDER BY analytics.average_rating DESC NULLS LAST, _id) AS INTEGER) AS rank
  FROM catalog WHERE category.en IS NOT NULL AND analytics.total_sales >= 0)
WHERE rank <= 10
"""

REVIEWS_CTE = """
WITH reviews AS (SELECT DISTINCT * FROM order_reviews),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
    order_id ASC NULLS LAST, review_score ASC NULLS LAST, review_comment_title ASC NULLS LAST,
    review_comment_message ASC NULLS LAST, review_creation_date ASC NULLS LAST,
    review_answer_timestamp ASC NULLS LAST) AS rn
  FROM reviews),
chosen AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""


def export_review_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the review history (one document per review_id) and return it read back."""
    path = out_dir or new_run_dir(spark, "review_documents")
    docs = cat.review_documents(
        read_table(spark, tables_dir, "order_reviews"), read_table(spark, tables_dir, "order_items")
    )
    write_documents(docs, path)
    return read_documents(spark, path, cat.REVIEW_DOCUMENT_SCHEMA)


EXPORT_REVIEW_DOCUMENTS_SQL = REVIEWS_CTE + """,
first_item AS (
  SELECT order_id, arg_min_null(product_id, order_item_id) AS product_id
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT c.review_id AS _id, f.product_id, c.order_id, c.review_score,
       CAST(c.review_creation_date AS DATE) AS review_date,
       c.review_comment_title AS comment_title, c.review_comment_message AS comment_message
FROM chosen c LEFT JOIN first_item f ON c.order_id = f.order_id
"""


def review_documents_all_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review history with one row per review and distinct product of its order."""
    return cat.review_documents(
        read_table(spark, tables_dir, "order_reviews"),
        read_table(spark, tables_dir, "order_items"),
        attribution="all_products",
    )


REVIEW_DOCUMENTS_ALL_PRODUCTS_SQL = REVIEWS_CTE + """,
order_products AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT c.review_id AS _id, op.product_id, c.order_id, c.review_score,
       CAST(c.review_creation_date AS DATE) AS review_date,
       c.review_comment_title AS comment_title, c.review_comment_message AS comment_message
FROM chosen c LEFT JOIN order_products op ON c.order_id = op.order_id
"""
