"""Streaming jobs run over the stored tables read as streams, returning their final tables.

Each job reads its tables as file streams in file order with their declared
schemas, processes everything available, and returns what its sink holds.
Passing the same ``root`` again resumes from the checkpoints kept there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans.catalog import CATALOG_CTE
from emporium.schemas import SCHEMAS
from emporium.sources.tables import read_table, stream_table
from emporium.streaming import jobs
from emporium.workspace import new_run_dir


def _paths(spark: SparkSession, job: str, root: str | None) -> jobs.StreamPaths:
    return jobs.StreamPaths(root or new_run_dir(spark, job))


def stream_orders_to_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One row per order_id kept from the order feed."""
    paths = _paths(spark, "stream_orders_to_table", root)
    jobs.run(jobs.orders_to_table(stream_table(spark, tables_dir, "store_orders"), paths))
    return spark.read.schema(SCHEMAS["store_orders"]).parquet(paths.output)


def stream_daily_order_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per purchase date, distinct orders, kept current from the order feed."""
    paths = _paths(spark, "stream_daily_order_counts", root)
    jobs.run(jobs.daily_order_counts(stream_table(spark, tables_dir, "store_orders"), paths))
    return jobs.latest_counts(spark, paths.output, ["day"], jobs.DAILY_ORDERS)


def stream_review_score_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The review score histogram, kept current from the review feed."""
    paths = _paths(spark, "stream_review_score_counts", root)
    jobs.run(jobs.review_score_counts(stream_table(spark, tables_dir, "order_reviews"), paths))
    return jobs.latest_counts(spark, paths.output, ["review_score"], jobs.SCORE_COUNTS)


def stream_late_delivery_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One alert per order delivered after its estimate."""
    paths = _paths(spark, "stream_late_delivery_alerts", root)
    jobs.run(jobs.late_delivery_alerts(stream_table(spark, tables_dir, "store_orders"), paths))
    return spark.read.schema("order_id string, customer_id string, days_late double").parquet(paths.output)


def stream_orders_with_items(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Items joined with their order's customer and purchase time from two feeds."""
    paths = _paths(spark, "stream_orders_with_items", root)
    jobs.run(jobs.orders_with_items(
        stream_table(spark, tables_dir, "store_orders"), stream_table(spark, tables_dir, "order_items"), paths
    ))
    return spark.read.schema(
        "order_id string, order_item_id int, product_id string, seller_id string, price double, "
        "customer_id string, order_purchase_timestamp timestamp_ntz"
    ).parquet(paths.output)


def stream_product_metrics(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each product's sales count, review count and mean rating from the item and review feeds."""
    paths = _paths(spark, "stream_product_metrics", root)
    for q in jobs.product_metrics_streams(
        stream_table(spark, tables_dir, "order_items"), stream_table(spark, tables_dir, "order_reviews"), paths
    ):
        jobs.run(q)
    return jobs.current_product_metrics(spark, read_table(spark, tables_dir, "products"), paths)


STREAM_ORDERS_TO_TABLE_SQL = "SELECT DISTINCT * FROM store_orders"

STREAM_DAILY_ORDER_COUNTS_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(DISTINCT order_id) AS orders
FROM store_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_REVIEW_SCORE_COUNTS_SQL = """
SELECT review_score, count(*) AS cnt FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY review_score
"""

STREAM_LATE_DELIVERY_ALERTS_SQL = """
SELECT DISTINCT order_id, customer_id,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS days_late
FROM store_orders WHERE order_delivered_customer_date > order_estimated_delivery_date
"""

STREAM_ORDERS_WITH_ITEMS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id, o.order_purchase_timestamp
FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price FROM order_items) i
JOIN (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM store_orders) o ON i.order_id = o.order_id
"""

STREAM_PRODUCT_METRICS_SQL = CATALOG_CTE + """
SELECT _id AS product_id, analytics.total_sales AS total_sales, analytics.total_reviews AS total_reviews,
       analytics.average_rating AS average_rating
FROM catalog
"""
