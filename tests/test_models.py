"""Learned models judged on held-out (later) data, and the region clustering's shape."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import duck

from emporium.operators import models as operators
from emporium.plans import models


def _dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


def test_sentiment_beats_majority_class_on_later_reviews(spark):
    r = models.review_text_sentiment(spark, _dir()).first()
    assert r.train_rows > 0 and r.test_rows > 0
    majority = max(r.test_positive_share, 1 - r.test_positive_share)
    assert r.accuracy > majority
    assert r.auc_roc > 0.8


def test_low_review_risk_ranks_better_than_chance(spark):
    r = models.low_review_risk_model(spark, _dir()).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.auc_roc > 0.55


def test_delivery_forecast_is_no_worse_than_the_mean(spark):
    r = models.delivery_days_forecast(spark, _dir()).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.rmse < 1.02 * r.baseline_rmse


def test_delivery_forecast_learns_from_distance(spark):
    # Orders made up for this test: each takes two days and one more per 100 km.
    start = dt.datetime(2018, 1, 1)
    rows = [(f"o{i}", "c", start + dt.timedelta(hours=i), start + dt.timedelta(hours=i), float(i * 37 % 900)) for i in range(1500)]
    facts = spark.createDataFrame(rows, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, distance_km double")
    hours = F.make_dt_interval(F.lit(2), (F.col("distance_km") * 0.24).cast("int"))
    facts = facts.withColumns({
        "order_delivered_customer_date": F.col("order_approved_at") + hours,
        "order_estimated_delivery_date": F.col("order_approved_at") + F.make_dt_interval(F.lit(9)),
        **{c: F.lit(None).cast("double") for c in ("s_lat", "s_lng", "freight_total", "weight_total", "price_total", "item_lines")},
    })
    customers = spark.createDataFrame([("c", "1")], "customer_id string, customer_zip_code_prefix string")
    points = spark.createDataFrame([("1", 0.0, 0.0)], "zip_code_prefix string, lat double, lng double")
    r = operators.delivery_forecast(facts, customers, points, start + dt.timedelta(hours=1000)).first()
    assert r.test_rows == 500 and r.rmse < 0.5 * r.baseline_rmse


def test_every_located_zip_gets_one_region(spark):
    d = _dir()
    rows = models.zip_region_clusters(spark, d, k=6).collect()
    zips = duck(d).execute("""SELECT count(DISTINCT geolocation_zip_code_prefix) FROM geolocation
        WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL""").fetchall()[0][0]
    assert len(rows) == zips == len({r.zip_code_prefix for r in rows})
    assert {r.region for r in rows} <= set(range(6))
    centres = {(r.region_lat, r.region_lng) for r in rows}
    apart = lambda a, b: math.acos(min(1, math.sin(a[0]) * math.sin(b[0]) + math.cos(a[0]) * math.cos(b[0]) * math.cos(a[1] - b[1])))
    for r in rows:
        here = (math.radians(r.lat), math.radians(r.lng))
        nearest = min(apart(here, tuple(map(math.radians, c))) for c in centres)
        assert apart(here, (math.radians(r.region_lat), math.radians(r.region_lng))) <= nearest + 1e-6
