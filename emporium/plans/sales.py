"""Sales reports over stored tables, each with SQL stating the same result.

A plan reads the tables it needs from ``tables_dir`` and calls the operators.
The ``*_SQL`` constants state each result in plain SQL over views named after
the tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import sales
from emporium.sources.tables import read_table


def top_customers_by_orders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The customer ids with the most distinct orders."""
    return sales.top_customers(read_table(spark, tables_dir, "store_orders"), k)


TOP_CUSTOMERS_BY_ORDERS_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders_count
FROM store_orders
GROUP BY customer_id
ORDER BY orders_count DESC, customer_id ASC NULLS LAST
LIMIT 10
"""


def top_buyers_by_person(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The people (customer_unique_id) with the most distinct orders."""
    return sales.top_buyers_by_person(
        read_table(spark, tables_dir, "store_orders"), read_table(spark, tables_dir, "customers"), k
    )


TOP_BUYERS_BY_PERSON_SQL = """
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders_count
FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id
ORDER BY orders_count DESC, c.customer_unique_id ASC NULLS LAST
LIMIT 10
"""


def latest_daily_order_counts(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """Distinct orders for the latest purchase dates; undated orders take the first slot."""
    return sales.daily_orders(read_table(spark, tables_dir, "store_orders"), k, include_undated=True)


LATEST_DAILY_ORDER_COUNTS_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(DISTINCT order_id) AS orders
FROM store_orders
GROUP BY 1
ORDER BY day DESC NULLS FIRST
LIMIT 30
"""


def latest_daily_order_counts_dated(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """Distinct orders for the latest purchase dates, undated orders left out."""
    return sales.daily_orders(read_table(spark, tables_dir, "store_orders"), k, include_undated=False)


LATEST_DAILY_ORDER_COUNTS_DATED_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(DISTINCT order_id) AS orders
FROM store_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
ORDER BY day DESC
LIMIT 30
"""


def top_orders_by_value(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The orders whose distinct item prices add up to the most, read from the items alone."""
    return sales.top_orders(read_table(spark, tables_dir, "order_items"), k)


TOP_ORDERS_BY_VALUE_SQL = """
SELECT order_id, sum(CAST(price AS DECIMAL(38,6)))::DOUBLE AS total_value
FROM (SELECT DISTINCT * FROM order_items)
GROUP BY order_id
ORDER BY total_value DESC NULLS FIRST, order_id
LIMIT 10
"""


def top_orders_by_value_joined(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """As top_orders_by_value, counting only items whose order is stored."""
    return sales.top_orders(
        read_table(spark, tables_dir, "order_items"), k, orders=read_table(spark, tables_dir, "store_orders")
    )


TOP_ORDERS_BY_VALUE_JOINED_SQL = """
SELECT order_id, sum(CAST(price AS DECIMAL(38,6)))::DOUBLE AS total_value
FROM (SELECT DISTINCT * FROM order_items) i
WHERE order_id IN (SELECT order_id FROM store_orders)
GROUP BY order_id
ORDER BY total_value DESC NULLS FIRST, order_id
LIMIT 10
"""


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The known products with the highest summed item price, with category and item lines."""
    return sales.top_products(
        read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "products"), k
    )


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT i.product_id, p.product_category_name,
       sum(CAST(i.price AS DECIMAL(38,6)))::DOUBLE AS revenue, count(*) AS qty
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
GROUP BY i.product_id, p.product_category_name
ORDER BY revenue DESC NULLS FIRST, i.product_id
LIMIT 10
"""


def review_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct review rows carry each score."""
    return sales.review_distribution(read_table(spark, tables_dir, "order_reviews"))


REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT review_score, count(*) AS cnt
FROM (SELECT DISTINCT * FROM order_reviews)
GROUP BY review_score
ORDER BY review_score ASC NULLS LAST
"""


def average_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean approval-to-delivery days over orders with both times."""
    return sales.avg_delivery_days(read_table(spark, tables_dir, "store_orders"))


AVERAGE_DELIVERY_DAYS_SQL = """
SELECT (sum(epoch_us(order_delivered_customer_date) - epoch_us(order_approved_at))::DOUBLE
        / 1000000.0 / count(*)) / 86400.0 AS avg_delivery_days
FROM (SELECT DISTINCT * FROM store_orders)
WHERE order_approved_at IS NOT NULL AND order_delivered_customer_date IS NOT NULL
"""


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total item price bought by each customer id."""
    return sales.customer_lifetime_value(
        read_table(spark, tables_dir, "store_orders"), read_table(spark, tables_dir, "order_items")
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT o.customer_id, sum(CAST(i.price AS DECIMAL(38,6)))::DOUBLE AS lifetime_value
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM store_orders) o ON i.order_id = o.order_id
GROUP BY o.customer_id
"""


def person_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total item price and distinct orders per person (customer_unique_id)."""
    return sales.person_lifetime_value(
        read_table(spark, tables_dir, "store_orders"),
        read_table(spark, tables_dir, "order_items"),
        read_table(spark, tables_dir, "customers"),
    )


PERSON_LIFETIME_VALUE_SQL = """
SELECT c.customer_unique_id, sum(CAST(i.price AS DECIMAL(38,6)))::DOUBLE AS lifetime_value,
       count(DISTINCT i.order_id) AS orders
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM store_orders) o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id
"""
