"""Jobs about the persons behind customer rows."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import people
from emporium.sources.tables import read_table, read_tables
from emporium.workspace import new_run_dir


def person_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which zip prefix each person's orders went to, from when to when."""
    t = read_tables(spark, tables_dir, "store_orders", "customers")
    return people.address_history(t["store_orders"], t["customers"])


PERSON_ADDRESS_HISTORY_SQL = """
WITH s AS (
  SELECT customer_unique_id, customer_zip_code_prefix AS zip_code_prefix, order_purchase_timestamp AS t, order_id
  FROM (SELECT DISTINCT * FROM store_orders) JOIN customers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY t, order_id)
          - row_number() OVER (PARTITION BY customer_unique_id, zip_code_prefix ORDER BY t, order_id) AS run
  FROM s),
p AS (
  SELECT customer_unique_id, zip_code_prefix, min(t) AS valid_from, min((t, order_id)) AS first, count(*) AS orders
  FROM r GROUP BY customer_unique_id, zip_code_prefix, run)
SELECT customer_unique_id, CAST(row_number() OVER w AS INTEGER) AS period, zip_code_prefix, valid_from,
       lead(valid_from) OVER w AS valid_to, orders
FROM p WINDOW w AS (PARTITION BY customer_unique_id ORDER BY first)
"""


def anonymize_customers(
    spark: SparkSession, tables_dir: str, secret: bytes | None = None, least: int = 20,
    shared_dir: str | None = None, private_dir: str | None = None,
) -> DataFrame:
    """Customers and orders written for sharing outside the company, with no key or address of theirs.

    ``shared_dir`` gets ``customers`` and ``orders``. ``private_dir`` gets ``links``, the list that
    leads from tokens back to customers; it is returned as read back. Tokens stay the same from one
    run to the next only with the same ``secret``; without one, a new one is drawn and forgotten.
    """
    secret = secret or secrets.token_bytes(32)
    shared = shared_dir or new_run_dir(spark, "shared_customers")
    private = private_dir or new_run_dir(spark, "customer_links")
    people.link_list(read_table(spark, tables_dir, "customers"), secret, least).write.parquet(f"{private}/links")
    links = spark.read.parquet(f"{private}/links")
    customers, orders = people.shared_tables(links, read_table(spark, tables_dir, "store_orders"), secret)
    customers.write.parquet(f"{shared}/customers")
    orders.write.parquet(f"{shared}/orders")
    return links
