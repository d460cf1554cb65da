"""Learned models on the marketplace tables, trained and evaluated with Spark ML.

Features are built with DataFrame joins at the grain of one row per order (or
review), then Spark ML pipelines train on earlier purchases and are evaluated on
later ones, so the reported figures are held-out. Training and evaluation run
distributed; only model coefficients and the k cluster centres reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, StopWordsRemover, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import days_between, distinct_rows
from emporium.functions.geo import haversine_km
from emporium.operators.geo import order_seller_distances
from emporium.workspace import ensure_checkpoint_dir


def order_facts(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                points: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """One row per distinct stored order with delivery, money, size, distance and seller location facts.

    The location is the mean of those of the order's item lines.
    """
    places = sellers.join(points, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix")).select(
        "seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")
    )
    o = distinct_rows(orders).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    )
    rows = distinct_rows(items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"))
    if products is not None:
        rows = rows.join(products.select("product_id", "product_weight_g"), "product_id", "left")
    else:
        rows = rows.withColumn("product_weight_g", F.lit(None).cast("double"))
    money = rows.join(places, "seller_id", "left").groupBy("order_id").agg(
        F.avg("s_lat").alias("s_lat"),
        F.avg("s_lng").alias("s_lng"),
        F.count(F.lit(1)).alias("item_lines"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
        F.sum("product_weight_g").alias("weight_total"),
        F.count_distinct("seller_id").alias("sellers"),
    )
    distance = order_seller_distances(orders, items, customers, sellers, points).groupBy("order_id").agg(
        F.max("distance_km").alias("distance_km")
    )
    return o.join(money, "order_id", "left").join(distance, "order_id", "left")


def _filled(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL numeric features become 0 with a 0/1 column saying they were missing."""
    out = df
    for c in columns:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            c, F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        )
    return out


def _computed_once(features: DataFrame) -> DataFrame:
    """The feature table read back from the shared folder, for the passes of fitting and evaluation."""
    ensure_checkpoint_dir(features.sparkSession)
    return features.checkpoint()


def low_review_risk(facts: DataFrame, reviews: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Train on orders purchased before ``cutoff`` to predict a review score of 2 or lower; evaluate after.

    Returns one row: train_rows, test_rows, test_low_share, auc_roc, auc_pr.
    """
    labelled = (
        distinct_rows(reviews).where(F.col("review_score").isNotNull())
        .select("order_id", (F.col("review_score") <= 2).cast("double").alias("label"))
        .join(facts, "order_id")
        .where(F.col("order_purchase_timestamp").isNotNull())
        .withColumn("delay_days", days_between("order_delivered_customer_date", "order_estimated_delivery_date"))
        .withColumn("delivery_days", days_between("order_delivered_customer_date", "order_purchase_timestamp"))
        .withColumn("undelivered", F.col("order_delivered_customer_date").isNull().cast("double"))
    )
    numeric = ["delay_days", "delivery_days", "freight_total", "price_total", "item_lines", "sellers", "distance_km"]
    data = _computed_once(_filled(labelled, numeric))
    features = numeric + [f"{c}_missing" for c in numeric] + ["undelivered"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    before = F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    train, test = data.where(before), data.where(~before)
    model = pipeline.fit(train)
    scored = model.transform(test)
    roc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    pr = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR").evaluate(scored)
    counts = test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("test_low_share"))
    return counts.select(
        F.lit(train.count()).alias("train_rows"), "test_rows", "test_low_share",
        F.lit(roc).alias("auc_roc"), F.lit(pr).alias("auc_pr"),
    )


def delivery_forecast(facts: DataFrame, customers: DataFrame, points: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Train on orders purchased before ``cutoff`` to predict approval-to-delivery days; evaluate after.

    The elastic net drops facts that explain next to nothing, so that without any signal
    the forecast is the mean.
    Returns one row: train_rows, test_rows, rmse, mae, baseline_rmse (predicting the training mean).
    """
    cust = customers.select("customer_id", "customer_zip_code_prefix").join(
        points.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                      F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")),
        "customer_zip_code_prefix", "left",
    ).select("customer_id", "c_lat", "c_lng")
    data = (
        facts.where(F.col("order_approved_at").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
        .join(cust, "customer_id", "left")
        .withColumn("label", days_between("order_delivered_customer_date", "order_approved_at"))
        .withColumn("month", F.month("order_purchase_timestamp").cast("double"))
        .withColumn("weekday", F.dayofweek("order_purchase_timestamp").cast("double"))
        .withColumn("promised_days", days_between("order_estimated_delivery_date", "order_purchase_timestamp"))
    )
    numeric = ["c_lat", "c_lng", "s_lat", "s_lng", "distance_km", "freight_total", "weight_total", "price_total", "item_lines",
               "month", "weekday", "promised_days"]
    data = _computed_once(_filled(data, numeric))
    features = numeric + [f"{c}_missing" for c in numeric]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.5, elasticNetParam=0.5),
    ])
    before = F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    train, test = data.where(before), data.where(~before)
    model = pipeline.fit(train)
    scored = model.transform(test)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(scored)
    mae = RegressionEvaluator(labelCol="label", metricName="mae").evaluate(scored)
    mean = train.agg(F.avg("label")).first()[0]
    baseline = test.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean), 2)))).first()[0]
    return test.agg(F.count(F.lit(1)).alias("test_rows")).select(
        F.lit(train.count()).alias("train_rows"), "test_rows",
        F.lit(rmse).alias("rmse"), F.lit(mae).alias("mae"), F.lit(baseline).alias("baseline_rmse"),
    )


# Portuguese function words left out of the review text features.
PORTUGUESE_STOP_WORDS = (
    "a", "o", "e", "de", "do", "da", "dos", "das", "em", "no", "na", "nos", "nas", "um", "uma",
    "que", "com", "por", "para", "pra", "se", "ao", "os", "as", "eu", "me", "meu", "minha",
)


def review_sentiment(reviews: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Train on reviews created before ``cutoff`` to tell positive (4-5) from negative (1-2) messages.

    Returns one row: train_rows, test_rows, test_positive_share, auc_roc, accuracy.
    """
    data = (
        distinct_rows(reviews)
        .where(F.col("review_comment_message").isNotNull() & F.col("review_score").isin(1, 2, 4, 5))
        .select("review_creation_date", "review_comment_message",
                (F.col("review_score") >= 4).cast("double").alias("label"))
    )
    data = _computed_once(data)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="review_comment_message", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="terms", stopWords=list(PORTUGUESE_STOP_WORDS)),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    before = F.col("review_creation_date") < F.lit(cutoff).cast("timestamp_ntz")
    train, test = data.where(before), data.where(~before)
    scored = pipeline.fit(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("test_positive_share"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    ).select(F.lit(train.count()).alias("train_rows"), "test_rows", "test_positive_share",
             F.lit(auc).alias("auc_roc"), "accuracy")


def zip_regions(points: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Assign each zip centre to one of ``k`` regions by k-means on the unit sphere.

    Points become 3-D unit vectors so that nearest-centre assignment follows
    great-circle nearness, also across the 180th meridian. Returns
    zip_code_prefix, lat, lng, region, region_lat, region_lng, distance_km.
    """
    p = points.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    phi, lam = F.radians("lat"), F.radians("lng")
    vec = p.select(
        "zip_code_prefix", "lat", "lng",
        (F.cos(phi) * F.cos(lam)).alias("x"), (F.cos(phi) * F.sin(lam)).alias("y"), F.sin(phi).alias("z"),
    )
    assembled = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="region").fit(assembled)
    spark: SparkSession = points.sparkSession
    # k centres, a size fixed by the caller, are turned into a small table.
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())],
        "region int, cx double, cy double, cz double",
    ).select(
        "region",
        F.degrees(F.atan2(F.col("cz"), F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("region_lat"),
        F.degrees(F.atan2(F.col("cy"), F.col("cx"))).alias("region_lng"),
    )
    assigned = model.transform(assembled).select("zip_code_prefix", "lat", "lng", F.col("region").cast("int"))
    return assigned.join(F.broadcast(centres), "region").select(
        "zip_code_prefix", "lat", "lng", "region", "region_lat", "region_lng",
        haversine_km(F.col("lat"), F.col("lng"), F.col("region_lat"), F.col("region_lng")).alias("distance_km"),
    )
