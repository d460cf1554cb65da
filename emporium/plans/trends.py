"""Reports over time and price on stored tables, with SQL stating each result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import demand, trends
from emporium.sources.tables import read_table, read_tables
from emporium.workspace import new_run_dir


def daily_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders still on their way, and those past their estimate, at the end of each day."""
    return trends.daily_open_orders(read_table(spark, tables_dir, "store_orders"))


DAILY_OPEN_ORDERS_SQL = """
WITH o AS (
  SELECT order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS delivered,
         order_estimated_delivery_date::DATE AS due
  FROM (SELECT DISTINCT * FROM store_orders)
  WHERE order_purchase_timestamp IS NOT NULL
    AND NOT (order_delivered_customer_date IS NULL
             AND coalesce(lower(trim(order_status)) IN ('delivered', 'canceled', 'cancelled', 'unavailable'), FALSE))),
days AS (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT day, count(*) FILTER (WHERE bought = day) AS purchased,
       count(*) FILTER (WHERE delivered IS NULL OR delivered > day) AS open_orders,
       count(*) FILTER (WHERE (delivered IS NULL OR delivered > day) AND due <= day) AS overdue_orders
FROM days JOIN o ON bought <= day GROUP BY day
"""


def seller_handover_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each seller hands lines to the carrier too late, per month and over three months."""
    t = read_tables(spark, tables_dir, "order_items", "store_orders")
    return trends.handover_punctuality(t["order_items"], t["store_orders"])


SELLER_HANDOVER_PUNCTUALITY_SQL = """
WITH m AS (
  SELECT seller_id, date_trunc('month', shipping_limit_date) AS m, count(*) AS lines,
         count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late_lines
  FROM (SELECT DISTINCT * FROM order_items) i
  JOIN (SELECT DISTINCT order_id, order_delivered_carrier_date FROM store_orders) o USING (order_id)
  WHERE seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
  GROUP BY ALL)
SELECT a.seller_id, strftime(a.m, '%Y-%m') AS month, any_value(a.lines) AS lines, any_value(a.late_lines) AS late_lines,
       any_value(a.late_lines) / any_value(a.lines) AS late_rate, sum(b.late_lines) / sum(b.lines) AS late_rate_3m
FROM m a JOIN m b ON a.seller_id = b.seller_id AND b.m BETWEEN a.m - INTERVAL 2 MONTH AND a.m
GROUP BY a.seller_id, a.m
"""


def category_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item price ranks and the weight of freight per English category."""
    t = read_tables(spark, tables_dir, "order_items", "products", "category_names")
    return trends.category_price_bands(t["order_items"], t["products"], t["category_names"])


CATEGORY_PRICE_BANDS_SQL = """
WITH r AS (
  SELECT product_category_name_english AS category_en, price, freight_value
  FROM (SELECT DISTINCT * FROM order_items) LEFT JOIN products USING (product_id)
  LEFT JOIN category_names USING (product_category_name)),
p AS (
  SELECT category_en, list(price ORDER BY price) FILTER (WHERE price IS NOT NULL) AS l FROM r GROUP BY category_en)
SELECT r.category_en, count(*) AS item_lines,
       any_value(l[(len(l) * 10 + 99) // 100]) AS price_p10, any_value(l[(len(l) * 25 + 99) // 100]) AS price_p25,
       any_value(l[(len(l) * 50 + 99) // 100]) AS price_p50, any_value(l[(len(l) * 75 + 99) // 100]) AS price_p75,
       any_value(l[(len(l) * 90 + 99) // 100]) AS price_p90,
       sum(freight_value) FILTER (WHERE price IS NOT NULL)
         / nullif(sum(price) FILTER (WHERE freight_value IS NOT NULL), 0) AS freight_ratio,
       count(*) FILTER (WHERE freight_value > price)
         / nullif(count(*) FILTER (WHERE freight_value IS NOT NULL AND price IS NOT NULL), 0) AS freight_above_price
FROM r JOIN p ON r.category_en IS NOT DISTINCT FROM p.category_en GROUP BY r.category_en
"""


def repeat_purchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive purchases of returning people, per month of their first purchase."""
    t = read_tables(spark, tables_dir, "store_orders", "customers")
    return trends.repeat_purchase_gap(t["store_orders"], t["customers"])


REPEAT_PURCHASE_GAP_SQL = """
WITH b AS (
  SELECT customer_unique_id AS person, order_purchase_timestamp AS t
  FROM (SELECT DISTINCT * FROM store_orders) JOIN customers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
g AS (
  SELECT person, strftime(min(t) OVER (PARTITION BY person), '%Y-%m') AS cohort_month,
         epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY person ORDER BY t) AS gap
  FROM b)
SELECT cohort_month, count(DISTINCT person) AS persons, count(*) AS gaps, avg(gap) / 86400e6 AS mean_gap_days,
       quantile_disc(gap, 0.5) / 86400e6 AS median_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY cohort_month
"""


def freight_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines that cost over three times the usual freight for their weight and way."""
    t = read_tables(spark, tables_dir, "order_items", "store_orders", "customers", "sellers", "products")
    return trends.freight_outliers(t["order_items"], t["store_orders"], t["customers"], t["sellers"], t["products"])


FREIGHT_OUTLIERS_SQL = """
WITH l AS (
  SELECT order_id, order_item_id, upper(trim(seller_state)) AS seller_state, upper(trim(customer_state)) AS customer_state,
         CAST(ceil(product_weight_g / 1000) AS BIGINT) AS weight_kg, freight_value
  FROM (SELECT DISTINCT * FROM order_items) JOIN (SELECT DISTINCT * FROM store_orders) USING (order_id)
  JOIN customers USING (customer_id) JOIN sellers USING (seller_id) JOIN products USING (product_id)
  WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL AND freight_value IS NOT NULL AND product_weight_g > 0),
t AS (
  SELECT *, row_number() OVER (PARTITION BY seller_state, customer_state, weight_kg ORDER BY freight_value) AS place,
         count(*) OVER (PARTITION BY seller_state, customer_state, weight_kg) AS like_lines
  FROM l),
m AS (SELECT seller_state, customer_state, weight_kg, freight_value AS typical_freight FROM t WHERE place = (like_lines + 1) // 2)
SELECT order_id, order_item_id, seller_state, customer_state, weight_kg, freight_value, typical_freight, like_lines
FROM t JOIN m USING (seller_state, customer_state, weight_kg)
WHERE like_lines >= 20 AND typical_freight > 0 AND freight_value > 3 * typical_freight
"""


def category_demand_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             tested_from: date = date(2018, 9, 3), planned_from: date = date(2018, 10, 29)) -> DataFrame:
    """Item lines per category and week, forecast for eight weeks that are already known.

    Written under the output folder: ``weekly_sales``; ``tested``, which is returned as read back; and
    ``planned``, the forecast for the eight weeks from ``planned_from`` on. Both dates are Mondays.
    """
    path = out_dir or new_run_dir(spark, "category_demand_forecast")
    t = read_tables(spark, tables_dir, "order_items", "store_orders", "products", "category_names")
    demand.weekly_sales(*t.values()).write.parquet(f"{path}/weekly_sales")
    sales = spark.read.parquet(f"{path}/weekly_sales")
    demand.forecast_weeks(sales, tested_from).write.parquet(f"{path}/tested")
    demand.forecast_weeks(sales, planned_from).drop("item_lines").write.parquet(f"{path}/planned")
    return spark.read.parquet(f"{path}/tested")
