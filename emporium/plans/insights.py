"""Business reports over stored tables, with SQL stating each exact result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import approx, basket, feedback, insights
from emporium.sources.tables import read_table, read_tables


def delivery_days_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean approval-to-delivery days per customer state."""
    t = read_tables(spark, tables_dir, "store_orders", "customers")
    return insights.delivery_days_by_state(t["store_orders"], t["customers"])


DELIVERY_DAYS_BY_STATE_SQL = """
SELECT upper(trim(c.customer_state)) AS state, count(*) AS delivered_orders,
       sum(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_approved_at))::DOUBLE
         / 1000000.0 / count(*) / 86400.0 AS avg_delivery_days
FROM (SELECT DISTINCT * FROM store_orders) o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_approved_at IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: lines, orders, revenue, late-delivery share and mean review score."""
    t = read_tables(spark, tables_dir, "order_items", "store_orders", "order_reviews")
    return insights.seller_scorecard(t["order_items"], t["store_orders"], t["order_reviews"])


SELLER_SCORECARD_SQL = """
WITH items AS (SELECT DISTINCT * FROM order_items WHERE seller_id IS NOT NULL),
so AS (SELECT DISTINCT seller_id, order_id FROM items),
sales AS (SELECT seller_id, count(*) AS item_lines, count(DISTINCT order_id) AS orders,
                 sum(CAST(price AS DECIMAL(38,6)))::DOUBLE AS revenue FROM items GROUP BY seller_id),
dl AS (SELECT so.seller_id, count(*) AS delivered_orders,
              count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders
       FROM so JOIN (SELECT DISTINCT * FROM store_orders) o ON so.order_id = o.order_id
       WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
       GROUP BY so.seller_id),
rv AS (SELECT so.seller_id, avg(r.review_score) AS avg_review_score
       FROM so JOIN (SELECT DISTINCT * FROM order_reviews) r ON so.order_id = r.order_id
       GROUP BY so.seller_id)
SELECT s.seller_id, s.item_lines, s.orders, s.revenue,
       coalesce(dl.delivered_orders, 0) AS delivered_orders, coalesce(dl.late_orders, 0) AS late_orders,
       CASE WHEN dl.delivered_orders > 0 THEN dl.late_orders / dl.delivered_orders END AS late_rate,
       rv.avg_review_score
FROM sales s LEFT JOIN dl ON s.seller_id = dl.seller_id LEFT JOIN rv ON s.seller_id = rv.seller_id
"""


def seller_revenue_ranking(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The sellers with the highest summed item price, with rank."""
    return insights.seller_revenue_ranking(read_table(spark, tables_dir, "order_items"), k)


SELLER_REVENUE_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank,
       seller_id, revenue, item_lines, orders
FROM (SELECT seller_id, sum(CAST(price AS DECIMAL(38,6)))::DOUBLE AS revenue, count(*) AS item_lines,
             count(DISTINCT order_id) AS orders
      FROM (SELECT DISTINCT * FROM order_items) WHERE seller_id IS NOT NULL GROUP BY seller_id)
ORDER BY rank LIMIT 20
"""


def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item revenue, freight and lines per purchase month and English category."""
    t = read_tables(spark, tables_dir, "order_items", "store_orders", "products", "category_names")
    return insights.monthly_category_revenue(t["order_items"], t["store_orders"], t["products"], t["category_names"])


MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT strftime(CAST(o.order_purchase_timestamp AS DATE), '%Y-%m') AS month,
       c.product_category_name_english AS category_en,
       sum(CAST(i.price AS DECIMAL(38,6)))::DOUBLE AS revenue,
       sum(CAST(i.freight_value AS DECIMAL(38,6)))::DOUBLE AS freight, count(*) AS item_lines
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM store_orders) o ON i.order_id = o.order_id
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def payment_type_monthly_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per purchase month and payment type: count, value, orders, mean installments."""
    t = read_tables(spark, tables_dir, "order_payments", "store_orders")
    return insights.payment_type_monthly_mix(t["order_payments"], t["store_orders"])


PAYMENT_TYPE_MONTHLY_MIX_SQL = """
SELECT strftime(CAST(o.order_purchase_timestamp AS DATE), '%Y-%m') AS month, p.payment_type,
       count(*) AS payments, sum(CAST(p.payment_value AS DECIMAL(38,6)))::DOUBLE AS value,
       count(DISTINCT p.order_id) AS orders, avg(p.payment_installments) AS avg_installments
FROM (SELECT DISTINCT * FROM order_payments) p
JOIN (SELECT DISTINCT * FROM store_orders) o ON p.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def payment_reconciliation(spark: SparkSession, tables_dir: str, tolerance: float = 0.10) -> DataFrame:
    """Orders whose payments do not add up to their item prices plus freight."""
    t = read_tables(spark, tables_dir, "store_orders", "order_items", "order_payments")
    return insights.payment_reconciliation(t["store_orders"], t["order_items"], t["order_payments"], tolerance)


PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM store_orders),
i AS (SELECT order_id,
             sum(CAST(coalesce(price, 0) AS DECIMAL(38,6)) + CAST(coalesce(freight_value, 0) AS DECIMAL(38,6))) AS v
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(38,6))) AS v
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
t AS (SELECT o.order_id, coalesce(i.v::DOUBLE, 0.0) AS items_total, coalesce(p.v::DOUBLE, 0.0) AS payments_total
      FROM o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, items_total, payments_total, payments_total - items_total AS difference
FROM t WHERE abs(payments_total - items_total) > 0.10
"""


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People by month of first purchase and how many buy again in each later month."""
    t = read_tables(spark, tables_dir, "store_orders", "customers")
    return insights.cohort_retention(t["store_orders"], t["customers"])


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT c.customer_unique_id AS p, date_trunc('month', o.order_purchase_timestamp)::DATE AS m
  FROM (SELECT DISTINCT * FROM store_orders) o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
f AS (SELECT p, min(m) AS cohort FROM a GROUP BY p)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS month_offset, count(*) AS persons
FROM a JOIN f ON a.p = f.p GROUP BY 1, 2
"""


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend per person, each scored 1 to 5 by quintile."""
    t = read_tables(spark, tables_dir, "store_orders", "order_items", "customers")
    return insights.rfm_segments(t["store_orders"], t["order_items"], t["customers"])


RFM_SEGMENTS_SQL = """
WITH po AS (
  SELECT DISTINCT o.order_id, c.customer_unique_id AS p, o.order_purchase_timestamp AS ts
  FROM (SELECT DISTINCT * FROM store_orders) o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
spend AS (SELECT order_id, sum(CAST(price AS DECIMAL(38,6))) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
pr AS (
  SELECT po.p AS customer_unique_id,
         CAST(date_diff('day', max(CAST(po.ts AS DATE)), DATE '2018-11-01') AS INTEGER) AS recency_days,
         count(DISTINCT po.order_id) AS frequency,
         coalesce(sum(spend.s), 0)::DOUBLE AS monetary
  FROM po LEFT JOIN spend ON po.order_id = spend.order_id GROUP BY po.p)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score
FROM pr
"""


def review_score_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review scores by how late the order arrived against its estimated date."""
    t = read_tables(spark, tables_dir, "order_reviews", "store_orders")
    return insights.review_score_by_delay(t["order_reviews"], t["store_orders"])


REVIEW_SCORE_BY_DELAY_SQL = """
WITH j AS (
  SELECT r.review_score AS s, o.order_delivered_customer_date AS d, o.order_estimated_delivery_date AS e
  FROM (SELECT DISTINCT * FROM order_reviews) r JOIN (SELECT DISTINCT * FROM store_orders) o
    ON r.order_id = o.order_id
  WHERE r.review_score IS NOT NULL),
b AS (
  SELECT s, CASE WHEN d IS NULL THEN 'undelivered' WHEN d <= e THEN 'on_time'
    WHEN ceil((epoch_us(d) - epoch_us(e)) / 86400000000.0) <= 3 THEN 'late_1_3'
    WHEN ceil((epoch_us(d) - epoch_us(e)) / 86400000000.0) <= 7 THEN 'late_4_7'
    ELSE 'late_8_plus' END AS bucket
  FROM j)
SELECT bucket, count(*) AS reviews, avg(s) AS avg_score,
       count(*) FILTER (WHERE s <= 2) / count(*) AS low_share
FROM b GROUP BY bucket
"""


def category_state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item revenue by customer state and English category, with state subtotals and a grand total."""
    t = read_tables(spark, tables_dir, "order_items", "store_orders", "customers", "products", "category_names")
    return insights.category_state_rollup(
        t["order_items"], t["store_orders"], t["customers"], t["products"], t["category_names"]
    )


CATEGORY_STATE_ROLLUP_SQL = """
WITH d AS (
  SELECT upper(trim(c.customer_state)) AS state, cn.product_category_name_english AS category_en, i.price
  FROM (SELECT DISTINCT * FROM order_items) i
  JOIN (SELECT DISTINCT * FROM store_orders) o ON i.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_names cn ON p.product_category_name = cn.product_category_name)
SELECT CAST(CASE grouping(state, category_en) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       state, category_en, sum(CAST(price AS DECIMAL(38,6)))::DOUBLE AS revenue, count(*) AS item_lines
FROM d GROUP BY ROLLUP (state, category_en)
"""


def order_status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per purchase month and cleaned status."""
    return insights.order_status_by_month(read_table(spark, tables_dir, "store_orders"))


ORDER_STATUS_BY_MONTH_SQL = """
SELECT strftime(CAST(order_purchase_timestamp AS DATE), '%Y-%m') AS month,
       CASE WHEN lower(trim(order_status)) = 'cancelled' THEN 'canceled' ELSE lower(trim(order_status)) END AS status,
       count(DISTINCT order_id) AS orders
FROM store_orders GROUP BY 1, 2
"""


def copurchase_pairs(spark: SparkSession, tables_dir: str, min_orders: int = 3) -> DataFrame:
    """Pairs of products bought in the same order by at least ``min_orders`` orders."""
    return basket.copurchase_pairs(read_table(spark, tables_dir, "order_items"), min_orders)


COPURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five products for each person, from what buyers of the same products also bought."""
    t = read_tables(spark, tables_dir, "store_orders", "order_items", "customers", "products")
    return basket.recommend_products(basket.products_of_people(t["store_orders"], t["order_items"], t["customers"], t["products"]))


RECOMMEND_PRODUCTS_SQL = """
WITH owned AS (
  SELECT DISTINCT c.customer_unique_id AS person, i.product_id
  FROM order_items i JOIN store_orders o ON o.order_id = i.order_id JOIN customers c ON c.customer_id = o.customer_id
  JOIN products p ON p.product_id = i.product_id WHERE c.customer_unique_id IS NOT NULL),
together AS (
  SELECT x.product_id, y.product_id AS other, count(*) AS n
  FROM owned x JOIN owned y ON x.person = y.person AND x.product_id <> y.product_id GROUP BY 1, 2),
related AS (SELECT * FROM together QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, other) <= 10),
scored AS (
  SELECT o.person, r.other AS product_id, sum(r.n)::BIGINT AS score
  FROM owned o JOIN related r ON r.product_id = o.product_id GROUP BY 1, 2),
ranked AS (
  SELECT s.*, CAST(row_number() OVER (PARTITION BY person ORDER BY score DESC, product_id) AS INTEGER) AS rank
  FROM scored s ANTI JOIN owned o ON o.person = s.person AND o.product_id = s.product_id)
SELECT person AS customer_unique_id, rank, product_id, score FROM ranked WHERE rank <= 5
"""


def complaint_words_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per English category, the ten words of review messages that go most often with a low score."""
    t = read_tables(spark, tables_dir, "order_reviews", "order_items", "products", "category_names")
    return feedback.complaint_words(t["order_reviews"], feedback.order_categories(t["order_items"], t["products"], t["category_names"]))


COMPLAINT_WORDS_BY_CATEGORY_SQL = r"""
WITH categories AS (
  SELECT DISTINCT i.order_id, c.product_category_name_english AS category_en
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  JOIN category_names c ON c.product_category_name = p.product_category_name
  WHERE c.product_category_name_english IS NOT NULL),
worded AS (
  SELECT order_id, review_score <= 2 AS low,
         list_distinct(regexp_extract_all(lower(review_comment_message), '\p{L}[\p{L}\p{M}]*')) AS words
  FROM (SELECT DISTINCT * FROM order_reviews)
  WHERE review_comment_message IS NOT NULL AND review_score IS NOT NULL),
counted AS (
  SELECT category_en, word, count(*) AS reviews, count(*) FILTER (low) AS low_reviews
  FROM (SELECT c.category_en, w.low, unnest(w.words) AS word FROM worded w JOIN categories c ON c.order_id = w.order_id)
  GROUP BY 1, 2 HAVING count(*) >= 10),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_en ORDER BY low_reviews / reviews DESC, reviews DESC, word) AS INTEGER) AS rank
  FROM counted)
SELECT category_en, rank, word, reviews, low_reviews, low_reviews / reviews AS low_share FROM ranked WHERE rank <= 10
"""


def copurchase_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products grouped into sets connected by shared orders."""
    return basket.copurchase_components(read_table(spark, tables_dir, "order_items"))


def approx_daily_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct people buying on each purchase date."""
    t = read_tables(spark, tables_dir, "store_orders", "customers")
    return approx.daily_distinct_buyers(t["store_orders"], t["customers"])


def approx_delivery_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    t = read_tables(spark, tables_dir, "store_orders", "customers")
    return approx.delivery_quantiles(t["store_orders"], t["customers"])


def approx_heavy_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers holding at least one percent of all item lines."""
    return approx.heavy_sellers(read_table(spark, tables_dir, "order_items"))
