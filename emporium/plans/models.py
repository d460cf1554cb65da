"""Model training and clustering jobs over stored tables; their outputs are held-out figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import geo, models
from emporium.sources.tables import read_table, read_tables

# Orders purchased from this date on are held out for evaluation.
EVALUATION_START = dt.datetime(2018, 5, 1)


def _facts(spark: SparkSession, tables_dir: str, with_products: bool = False):
    t = read_tables(spark, tables_dir, "store_orders", "order_items", "customers", "sellers", "geolocation", "products")
    points = geo.zip_points(t["geolocation"])
    facts = models.order_facts(
        t["store_orders"], t["order_items"], t["customers"], t["sellers"], points,
        t["products"] if with_products else None,
    )
    return t, points, facts


def low_review_risk_model(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = EVALUATION_START) -> DataFrame:
    """Train a low-review-score classifier on earlier orders; report its held-out quality."""
    _, _, facts = _facts(spark, tables_dir)
    return models.low_review_risk(facts, read_table(spark, tables_dir, "order_reviews"), cutoff)


def delivery_days_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = EVALUATION_START) -> DataFrame:
    """Train a delivery-days regressor on earlier orders; report its held-out error."""
    t, points, facts = _facts(spark, tables_dir, with_products=True)
    return models.delivery_forecast(facts, t["customers"], points, cutoff)


def review_text_sentiment(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = EVALUATION_START) -> DataFrame:
    """Train a review-message sentiment classifier on earlier reviews; report its held-out quality."""
    return models.review_sentiment(read_table(spark, tables_dir, "order_reviews"), cutoff)


def zip_region_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Zip prefix centres grouped into ``k`` delivery regions."""
    return models.zip_regions(geo.zip_points(read_table(spark, tables_dir, "geolocation")), k)
