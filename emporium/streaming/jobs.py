"""Structured Streaming jobs over the order, item and review feeds.

Every job keeps its progress and state in a checkpoint folder, so stopping it at
any point and starting it again with the same folders resumes without losing or
repeating rows:

* row outputs go to the Parquet file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* running counts are written by ``foreachBatch`` into one folder per batch id,
  overwritten if that batch is replayed, and read back as the latest value per
  key (``latest_counts``). After every ``FOLD_EVERY`` batches the ones so far are summed up in a
  snapshot, so that readers need only that and later batches;
* exact repeats are dropped with ``dropDuplicates`` whose keys stay in the state
  store, so a repeat is recognized however late it arrives. Rows with long texts are
  told apart by a digest.

``run`` starts a query, processes everything available and stops; an
always-on deployment starts the same query with a processing-time trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.columns import days_between, row_digest, rounded_mean_2
from emporium.sources.table_sets import path_exists
from emporium.sources.tables import complete_folders


FOLD_EVERY = 100

# What the running counts store per batch.
DAILY_ORDERS = "day date, orders long"
SCORE_COUNTS = "review_score int, cnt long"
PRODUCT_SALES = "product_id string, total_sales long"
RATING_DELTAS = "product_id string, reviews long, scored long, score_sum long"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoints."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.root}/checkpoints/{name}"


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _newest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch that a complete snapshot holds."""
    done = [folder.rsplit("/", 1)[1] for folder in complete_folders(spark, f"{path}_snapshots")]
    return max(map(int, done), default=None)


def written_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows with their ``batch_id``: those of the newest snapshot and of all later batches."""
    schema = f"{schema}, batch_id long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(schema).parquet(path)
    upto = _newest_snapshot(spark, path)
    if upto is None:
        return batches
    snapshot = spark.read.schema(schema).parquet(f"{path}_snapshots/{upto}")
    return snapshot.unionByName(batches.where(F.col("batch_id") > upto))


def newest_values(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the values of the last batch that has it, with that batch's id."""
    values = [c for c in updates.columns if c not in keys]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def summed_values(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the sums over all batches, with the last batch's id."""
    values = [c for c in updates.columns if c not in [*keys, "batch_id"]]
    return updates.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values], F.max("batch_id").alias("batch_id"))


def fold_batches(spark: SparkSession, path: str, keys: list[str], schema: str, fold=newest_values) -> None:
    """Write a snapshot of all batches but the newest, which a restarted query may write again.

    The batches stay where they are; readers no longer open those that a snapshot holds.
    """
    batches = written_batches(spark, path, schema)
    newest = batches.agg(F.max("batch_id")).first()[0]
    # A batch that is written again finds the snapshot before it already made.
    if newest and newest - 1 > (_newest_snapshot(spark, path) or 0):
        upto = newest - 1
        fold(batches.where(F.col("batch_id") <= upto), keys).write.mode("overwrite").parquet(f"{path}_snapshots/{upto}")


def batch_writer(path: str, keys: list[str], schema: str, fold=newest_values, every: int = FOLD_EVERY):
    """Write each batch to a folder of its own, and a snapshot after every ``every`` batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if batch_id and batch_id % every == 0:
            fold_batches(batch.sparkSession, path, keys, schema, fold)
    return write


def latest_counts(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest value per key written by ``batch_writer``."""
    return newest_values(written_batches(spark, path, schema), keys).drop("batch_id")


# ----------------------------------------------------------------- orders


def orders_to_table(orders: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per order_id in a Parquet table (first arrival wins; repeats are copies)."""
    return (
        orders.dropDuplicates(["order_id"])
        .writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint())
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def daily_order_counts(orders: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Running count of distinct orders per purchase date.

    Late rows are counted however late they come: the count state is one row per
    day, so no watermark is needed to bound it, and none would fit the purchase
    time, which carries no zone.
    """
    counts = (
        orders.dropDuplicates(["order_id"])
        .where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.to_date("order_purchase_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(paths.output, ["day"], DAILY_ORDERS))
        .option("checkpointLocation", paths.checkpoint())
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def late_delivery_alerts(orders: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per order delivered after its estimated date, never twice."""
    late = orders.where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
        & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    )
    alerts = late.dropDuplicates(["order_id"]).select(
        "order_id",
        "customer_id",
        days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_late"),
    )
    return (
        alerts.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint())
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def orders_with_items(orders: DataFrame, items: DataFrame, paths: StreamPaths,
                      trigger: dict | None = None) -> StreamingQuery:
    """Each distinct item joined with its order's customer and purchase time once both arrived.

    Both sides are kept in join state until their partner arrives, whichever side comes first.
    """
    o = orders.dropDuplicates(["order_id"]).select(
        F.col("order_id").alias("o_order_id"), "customer_id", "order_purchase_timestamp"
    )
    i = items.dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id", "order_item_id", "product_id", "seller_id", "price"
    )
    joined = i.join(o, F.col("order_id") == F.col("o_order_id"), "inner").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "customer_id", "order_purchase_timestamp"
    )
    return (
        joined.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint())
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# ---------------------------------------------------------------- reviews


def review_score_counts(reviews: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Running count of distinct review rows per score, NULL included."""
    rows = reviews.select("review_score", row_digest(reviews).alias("row")).dropDuplicates(["row"])
    counts = rows.groupBy("review_score").agg(F.count(F.lit(1)).alias("cnt"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(paths.output, ["review_score"], SCORE_COUNTS))
        .option("checkpointLocation", paths.checkpoint())
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def product_metrics_streams(items: DataFrame, reviews: DataFrame, paths: StreamPaths,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """Two queries that keep the inputs of each product's sales and rating figures current.

    * sales: distinct item rows, counted per product;
    * ratings: distinct (order, product) pairs joined with distinct review rows
      of the same order. A stream-stream join emits every match once, whichever
      side arrives first, so a review counts once for every distinct product of
      its order. Per batch the matches are summed per product.
    """
    sales = (
        items.dropDuplicates(["order_id", "order_item_id"])
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("total_sales"))
    )
    pairs = items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "product_id"
    ).dropDuplicates(["order_id", "product_id"])
    rated = (
        reviews.where(F.col("order_id").isNotNull())
        .select(F.col("order_id").alias("r_order_id"), "review_score", row_digest(reviews).alias("row"))
        .dropDuplicates(["row"]).drop("row")
    )
    matches = pairs.join(rated, F.col("order_id") == F.col("r_order_id"), "inner").select(
        "product_id", "review_score"
    )

    write_deltas = batch_writer(f"{paths.root}/rating_deltas", ["product_id"], RATING_DELTAS, summed_values)

    def write_rating_deltas(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("review_score").alias("scored"),
            F.sum(F.col("review_score").cast("long")).alias("score_sum"),
        )
        write_deltas(deltas, batch_id)

    t = trigger or {"availableNow": True}
    q1 = (
        sales.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{paths.root}/sales", ["product_id"], PRODUCT_SALES))
        .option("checkpointLocation", paths.checkpoint("sales"))
        .trigger(**t)
        .start()
    )
    q2 = (
        matches.writeStream.outputMode("append")
        .foreachBatch(write_rating_deltas)
        .option("checkpointLocation", paths.checkpoint("ratings"))
        .trigger(**t)
        .start()
    )
    return [q1, q2]


def current_product_metrics(spark: SparkSession, products: DataFrame, paths: StreamPaths) -> DataFrame:
    """product_id, total_sales, total_reviews, average_rating from what the streams have written."""
    sales = latest_counts(spark, f"{paths.root}/sales", ["product_id"], PRODUCT_SALES)
    deltas = written_batches(spark, f"{paths.root}/rating_deltas", RATING_DELTAS)
    ratings = summed_values(deltas, ["product_id"]).withColumnRenamed("reviews", "total_reviews").drop("batch_id")
    return (
        products.select("product_id")
        .join(sales, "product_id", "left")
        .join(ratings, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("total_sales", F.lit(0)).cast("long").alias("total_sales"),
            F.coalesce("total_reviews", F.lit(0)).cast("long").alias("total_reviews"),
            rounded_mean_2(F.col("score_sum"), F.coalesce("scored", F.lit(0))).alias("average_rating"),
        )
    )


__all__ = [
    "StreamPaths",
    "batch_writer",
    "current_product_metrics",
    "fold_batches",
    "daily_order_counts",
    "late_delivery_alerts",
    "latest_counts",
    "orders_to_table",
    "orders_with_items",
    "product_metrics_streams",
    "review_score_counts",
    "run",
]
