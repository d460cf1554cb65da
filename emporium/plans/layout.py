"""Layout and profiling jobs over stored tables, with SQL stating each result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import layout, profile, sales
from emporium.schemas import LOAD_ORDER
from emporium.sources.tables import read_table, read_tables
from emporium.workspace import new_run_dir

ORDER_TABLES = ("store_orders", "order_items", "order_payments", "order_reviews")


def write_orders_by_month(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store distinct orders in month folders with a stored purchase date; return them read back."""
    path = out_dir or new_run_dir(spark, "orders_by_month")
    layout.write_by_month(read_table(spark, tables_dir, "store_orders"), path)
    return layout.read_by_month(spark, path).select(
        *read_table(spark, tables_dir, "store_orders").columns, "purchase_date", "purchase_month"
    )


WRITE_ORDERS_BY_MONTH_SQL = """
SELECT DISTINCT *, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       strftime(CAST(order_purchase_timestamp AS DATE), '%Y-%m') AS purchase_month
FROM store_orders
"""


def orders_in_time_range(
    spark: SparkSession, tables_dir: str,
    start: dt.datetime = dt.datetime(2017, 11, 20), end: dt.datetime = dt.datetime(2017, 11, 27),
    by_month_dir: str | None = None,
) -> DataFrame:
    """Orders purchased in [start, end), read from month-partitioned storage.

    ``by_month_dir`` names storage written by ``write_orders_by_month``; without
    it the orders are stored that way first.
    """
    path = by_month_dir
    if path is None:
        path = new_run_dir(spark, "orders_by_month")
        layout.write_by_month(read_table(spark, tables_dir, "store_orders"), path)
    return layout.orders_between(layout.read_by_month(spark, path), start, end)


ORDERS_IN_TIME_RANGE_SQL = """
SELECT DISTINCT * FROM store_orders
WHERE order_purchase_timestamp >= TIMESTAMP '2017-11-20 00:00:00'
  AND order_purchase_timestamp < TIMESTAMP '2017-11-27 00:00:00'
"""


def lookup_customers(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    """All customer records whose customer_unique_id is in ``keys.customer_unique_id``."""
    return layout.lookup(read_table(spark, tables_dir, "customers"), "customer_unique_id", keys, "customer_unique_id")


def orders_of_top_buyers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All orders of the ten persons with the most orders, found in stored orders that are searched by person."""
    path = out_dir or new_run_dir(spark, "person_orders")
    t = read_tables(spark, tables_dir, "store_orders", "customers")
    layout.write_person_orders(t["store_orders"], t["customers"], path)
    known = t["customers"].where("customer_unique_id IS NOT NULL")
    buyers = sales.top_buyers_by_person(t["store_orders"], known, 10).collect()
    return layout.with_values(spark.read.parquet(path), "customer_unique_id", [b["customer_unique_id"] for b in buyers])


ORDERS_OF_TOP_BUYERS_SQL = """
WITH o AS (
  SELECT c.customer_unique_id, s.* FROM (SELECT DISTINCT * FROM store_orders) s JOIN customers c USING (customer_id)
  WHERE c.customer_unique_id IS NOT NULL)
SELECT * FROM o WHERE customer_unique_id IN (
  SELECT customer_unique_id FROM o GROUP BY customer_unique_id
  ORDER BY count(DISTINCT order_id) DESC, customer_unique_id LIMIT 10)
"""


def write_colocated_order_tables(
    spark: SparkSession, tables_dir: str, buckets: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Store the four order tables bucketed by order_id and summarize each order from them."""
    path = out_dir or new_run_dir(spark, "colocated_orders")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = layout.write_colocated(spark, read_tables(spark, tables_dir, *ORDER_TABLES), path, n)
    return layout.colocated_order_summary(
        stored["store_orders"], stored["order_items"], stored["order_payments"], stored["order_reviews"]
    )


WRITE_COLOCATED_ORDER_TABLES_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM store_orders),
i AS (SELECT order_id, count(*) AS n,
             sum(CAST(coalesce(price, 0) AS DECIMAL(38,6)) + CAST(coalesce(freight_value, 0) AS DECIMAL(38,6))) AS v
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(38,6))) AS v
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
r AS (SELECT order_id, count(DISTINCT review_id) AS n FROM order_reviews GROUP BY order_id)
SELECT o.order_id, coalesce(i.n, 0) AS item_lines, coalesce(i.v::DOUBLE, 0.0) AS items_value,
       coalesce(p.v::DOUBLE, 0.0) AS payments_value, coalesce(r.n, 0) AS reviews
FROM o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
LEFT JOIN r ON o.order_id = r.order_id
"""


def write_delivered_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the narrow extract of orders with approval and delivery times; return it read back."""
    path = out_dir or new_run_dir(spark, "delivered_extract")
    layout.delivered_extract(read_table(spark, tables_dir, "store_orders")).write.parquet(path)
    return spark.read.parquet(path)


WRITE_DELIVERED_EXTRACT_SQL = """
SELECT DISTINCT order_id, order_approved_at, order_delivered_customer_date FROM store_orders
WHERE order_approved_at IS NOT NULL AND order_delivered_customer_date IS NOT NULL
"""


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of every table: rows, nulls, distinct values, minimum and maximum."""
    return profile.profile_tables(spark, read_tables(spark, tables_dir, *LOAD_ORDER))
