"""Integrity audits over the stored tables, with SQL stating the detail reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import dependencies, integrity
from emporium.schemas import LOAD_ORDER
from emporium.sources.tables import read_table, read_tables
from emporium.workspace import new_run_dir


def all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, *LOAD_ORDER)


def duplicate_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids carried by more than one row, with row and order counts."""
    return integrity.duplicate_review_ids(read_table(spark, tables_dir, "order_reviews"))


DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, count(*) AS cnt, count(DISTINCT order_id) AS orders
FROM order_reviews GROUP BY review_id HAVING count(*) > 1
"""


def item_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order item keys that are NULL in part or carried by more than one row."""
    items = read_table(spark, tables_dir, "order_items")
    return integrity.primary_key_violations(items.select("order_id", "order_item_id"), ["order_id", "order_item_id"])


ITEM_KEY_VIOLATIONS_SQL = """
SELECT order_id, order_item_id, count(*) AS cnt
FROM order_items GROUP BY order_id, order_item_id
HAVING count(*) > 1 OR order_id IS NULL OR order_item_id IS NULL
"""


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values pointing to a missing parent, for all nine references."""
    return integrity.orphan_rows(all_tables(spark, tables_dir))


ORPHAN_ROWS_SQL = """
SELECT 'fk_customers_geolocation' AS constraint_name, 'customers' AS child_table,
       customer_zip_code_prefix AS missing_value, count(*) AS rows
FROM customers WHERE customer_zip_code_prefix IS NOT NULL
  AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation)
GROUP BY 3
UNION ALL
SELECT 'fk_sellers_geolocation', 'sellers', seller_zip_code_prefix, count(*)
FROM sellers WHERE seller_zip_code_prefix IS NOT NULL
  AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation)
GROUP BY 3
UNION ALL
SELECT 'fk_orders_customers', 'store_orders', customer_id, count(*)
FROM store_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers)
GROUP BY 3
UNION ALL
SELECT 'fk_products_category', 'products', product_category_name, count(*)
FROM products WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_names)
GROUP BY 3
UNION ALL
SELECT 'fk_order_items_orders', 'order_items', order_id, count(*)
FROM order_items WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM store_orders)
GROUP BY 3
UNION ALL
SELECT 'fk_order_items_products', 'order_items', product_id, count(*)
FROM order_items WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY 3
UNION ALL
SELECT 'fk_order_items_sellers', 'order_items', seller_id, count(*)
FROM order_items WHERE seller_id IS NOT NULL
  AND seller_id NOT IN (SELECT seller_id FROM sellers)
GROUP BY 3
UNION ALL
SELECT 'fk_order_payments_orders', 'order_payments', order_id, count(*)
FROM order_payments WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM store_orders)
GROUP BY 3
UNION ALL
SELECT 'fk_order_reviews_orders', 'order_reviews', order_id, count(*)
FROM order_reviews WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM store_orders)
GROUP BY 3
"""


def check_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking one of the seven numeric checks, per rule and row key."""
    return integrity.check_rule_violations(all_tables(spark, tables_dir))


CHECK_RULE_VIOLATIONS_SQL = """
SELECT 'chk_geolocation_lat' AS constraint_name, 'geolocation' AS table_name,
       geolocation_zip_code_prefix AS key_1, CAST(NULL AS INTEGER) AS key_2, count(*) AS rows
FROM geolocation WHERE NOT coalesce(geolocation_lat BETWEEN -90 AND 90, true) GROUP BY 3, 4
UNION ALL
SELECT 'chk_geolocation_lng', 'geolocation', geolocation_zip_code_prefix, NULL, count(*)
FROM geolocation WHERE NOT coalesce(geolocation_lng BETWEEN -180 AND 180, true) GROUP BY 3, 4
UNION ALL
SELECT 'chk_products_weight', 'products', product_id, NULL, count(*)
FROM products WHERE NOT coalesce(product_weight_g >= 0, true) GROUP BY 3, 4
UNION ALL
SELECT 'chk_order_items_price', 'order_items', order_id, order_item_id, count(*)
FROM order_items WHERE NOT coalesce(price >= 0 AND freight_value >= 0, true) GROUP BY 3, 4
UNION ALL
SELECT 'chk_payment_installments', 'order_payments', order_id, payment_sequential, count(*)
FROM order_payments WHERE NOT coalesce(payment_installments > 0, true) GROUP BY 3, 4
UNION ALL
SELECT 'chk_payment_value', 'order_payments', order_id, payment_sequential, count(*)
FROM order_payments WHERE NOT coalesce(payment_value >= 0, true) GROUP BY 3, 4
UNION ALL
SELECT 'chk_review_score', 'order_reviews', review_id, NULL, count(*)
FROM order_reviews WHERE NOT coalesce(review_score BETWEEN 1 AND 5, true) GROUP BY 3, 4
"""


def order_status_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose status is not exactly one of the eight allowed values."""
    return integrity.order_status_violations(read_table(spark, tables_dir, "store_orders"))


ORDER_STATUS_VIOLATIONS_SQL = """
SELECT DISTINCT order_id, order_status FROM store_orders
WHERE order_status IS NOT NULL AND order_status NOT IN
  ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'unavailable', 'canceled')
"""


def string_length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String values longer than their column's declared length."""
    return integrity.string_length_violations(all_tables(spark, tables_dir))


def _length_sql(table: str, column: str, limit: int) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS rows "
        f"FROM {table} WHERE length(rtrim({column}, ' ')) > {limit} GROUP BY {column}"
    )


STRING_LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _length_sql("geolocation", "geolocation_zip_code_prefix", 10),
    _length_sql("geolocation", "geolocation_city", 100),
    _length_sql("geolocation", "geolocation_state", 2),
    _length_sql("category_names", "product_category_name", 100),
    _length_sql("category_names", "product_category_name_english", 100),
    _length_sql("customers", "customer_id", 50),
    _length_sql("customers", "customer_unique_id", 50),
    _length_sql("customers", "customer_zip_code_prefix", 10),
    _length_sql("customers", "customer_city", 100),
    _length_sql("customers", "customer_state", 2),
    _length_sql("sellers", "seller_id", 50),
    _length_sql("sellers", "seller_zip_code_prefix", 10),
    _length_sql("sellers", "seller_city", 100),
    _length_sql("sellers", "seller_state", 2),
    _length_sql("products", "product_id", 50),
    _length_sql("products", "product_category_name", 100),
    _length_sql("store_orders", "order_id", 50),
    _length_sql("store_orders", "customer_id", 50),
    _length_sql("store_orders", "order_status", 30),
    _length_sql("order_items", "order_id", 50),
    _length_sql("order_items", "product_id", 50),
    _length_sql("order_items", "seller_id", 50),
    _length_sql("order_payments", "order_id", 50),
    _length_sql("order_payments", "payment_type", 30),
    _length_sql("order_reviews", "review_id", 50),
    _length_sql("order_reviews", "order_id", 50),
])


def order_cardinality_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with no item, no payment, or more than one review."""
    t = read_tables(spark, tables_dir, "store_orders", "order_items", "order_payments", "order_reviews")
    return integrity.cardinality_violations(
        t["store_orders"], t["order_items"], t["order_payments"], t["order_reviews"]
    )


ORDER_CARDINALITY_VIOLATIONS_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM store_orders),
i AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
r AS (SELECT order_id, count(DISTINCT review_id) AS n FROM order_reviews GROUP BY order_id)
SELECT o.order_id, coalesce(i.n, 0) AS item_lines, coalesce(p.n, 0) AS payment_rows,
       coalesce(r.n, 0) AS reviews
FROM o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
LEFT JOIN r ON o.order_id = r.order_id
WHERE coalesce(i.n, 0) = 0 OR coalesce(p.n, 0) = 0 OR coalesce(r.n, 0) > 1
"""


def order_timeline_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose lifecycle times are out of sequence."""
    return integrity.timeline_anomalies(read_table(spark, tables_dir, "store_orders"))


ORDER_TIMELINE_ANOMALIES_SQL = """
WITH o AS (SELECT DISTINCT * FROM store_orders)
SELECT order_id, 'approved_before_purchase' AS anomaly,
       (epoch_us(order_purchase_timestamp) - epoch_us(order_approved_at)) // 1000000 AS gap_seconds
FROM o WHERE order_approved_at < order_purchase_timestamp
UNION ALL
SELECT order_id, 'carrier_before_approval',
       (epoch_us(order_approved_at) - epoch_us(order_delivered_carrier_date)) // 1000000
FROM o WHERE order_delivered_carrier_date < order_approved_at
UNION ALL
SELECT order_id, 'delivered_before_approval',
       (epoch_us(order_approved_at) - epoch_us(order_delivered_customer_date)) // 1000000
FROM o WHERE order_delivered_customer_date < order_approved_at
UNION ALL
SELECT order_id, 'delivered_before_carrier',
       (epoch_us(order_delivered_carrier_date) - epoch_us(order_delivered_customer_date)) // 1000000
FROM o WHERE order_delivered_customer_date < order_delivered_carrier_date
"""


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of every key, reference, check, length and cardinality rule."""
    return integrity.integrity_audit(all_tables(spark, tables_dir))


def adopt_constraints(spark: SparkSession, tables_dir: str, in_force: Iterable[str] = ()) -> DataFrame:
    """Which named keys, references and checks the stored data can support, rule by rule."""
    return integrity.adopt_constraints(all_tables(spark, tables_dir), in_force)


# Columns that name a row or a part of it. Coordinate samples have none.
ROW_NAMES = {
    "category_names": ["product_category_name"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "store_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
}


def column_dependencies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Columns that determine another one though they are no key, such as zip prefix and city.

    Such a pair belongs in a table of its own. Written under the output folder: ``dependencies``,
    which is returned as read back, and ``exceptions`` with every row that breaks one of them.
    """
    path = out_dir or new_run_dir(spark, "column_dependencies")
    tables = all_tables(spark, tables_dir)
    dependencies.find_dependencies(tables, ROW_NAMES).write.parquet(f"{path}/dependencies")
    found = spark.read.parquet(f"{path}/dependencies")
    dependencies.breaking_rows(tables, found).write.parquet(f"{path}/exceptions")
    return found
