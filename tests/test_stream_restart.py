"""Streaming jobs stopped after part of their feed and restarted on the same checkpoints.

The feed is built from the smallest tables: a first set of files is processed,
the job stops, more files arrive (holding the rest of the rows plus exact repeats
of rows already processed, and items whose orders came earlier or come later),
and the job is started again. The final tables must equal the batch answers over
everything that arrived.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, rows_of_spark, rows_of_sql

from emporium.plans import streams
from emporium.sources.tables import read_table
from emporium.streaming import jobs


def _split_feed(spark, tables_dir, feed_dir, name, cut_column, cut):
    df = read_table(spark, tables_dir, name)
    early = df.where(F.col(cut_column) < F.lit(cut)) if cut_column else df.limit(0)
    late = df.where(~(F.col(cut_column) < F.lit(cut)) | F.col(cut_column).isNull()) if cut_column else df
    early.repartition(3).write.parquet(f"{feed_dir}/{name}.parquet")
    # Second delivery: the remaining rows and exact repeats of early rows.
    return late.unionByName(early.limit(50))


def _duck_over(frames):
    import duckdb

    con = duckdb.connect()
    for name, df in frames.items():
        con.register(name, df.toPandas())
    return con


@pytest.fixture(scope="module")
def small_tables():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def test_restart_resumes_without_loss_or_doubling(spark, small_tables):
    work = tempfile.mkdtemp(prefix="stream-restart-")
    feed = f"{work}/feed"
    orders_rest = _split_feed(spark, small_tables, feed, "store_orders", "order_purchase_timestamp",
                              "2017-09-01 00:00:00")
    items_rest = _split_feed(spark, small_tables, feed, "order_items", "shipping_limit_date", "2017-06-01 00:00:00")
    reviews_rest = _split_feed(spark, small_tables, feed, "order_reviews", "review_creation_date",
                               "2017-12-01 00:00:00")
    read_table(spark, small_tables, "products").write.parquet(f"{feed}/products.parquet")

    streamed = {
        "orders": (streams.stream_orders_to_table, streams.STREAM_ORDERS_TO_TABLE_SQL),
        "daily": (streams.stream_daily_order_counts, streams.STREAM_DAILY_ORDER_COUNTS_SQL),
        "scores": (streams.stream_review_score_counts, streams.STREAM_REVIEW_SCORE_COUNTS_SQL),
        "alerts": (streams.stream_late_delivery_alerts, streams.STREAM_LATE_DELIVERY_ALERTS_SQL),
        "joined": (streams.stream_orders_with_items, streams.STREAM_ORDERS_WITH_ITEMS_SQL),
        "metrics": (streams.stream_product_metrics, streams.STREAM_PRODUCT_METRICS_SQL),
    }
    for key, (job, _) in streamed.items():
        job(spark, feed, root=f"{work}/{key}").count()

    orders_rest.repartition(2).write.mode("append").parquet(f"{feed}/store_orders.parquet")
    items_rest.repartition(2).write.mode("append").parquet(f"{feed}/order_items.parquet")
    reviews_rest.repartition(2).write.mode("append").parquet(f"{feed}/order_reviews.parquet")

    everything = {n: spark.read.parquet(f"{feed}/{n}.parquet")
                  for n in ("store_orders", "order_items", "order_reviews", "products")}
    everything["category_names"] = read_table(spark, small_tables, "category_names")
    con = _duck_over(everything)
    for key, (job, sql) in streamed.items():
        got = rows_of_spark(job(spark, feed, root=f"{work}/{key}"))
        assert_same_rows(got, rows_of_sql(con, sql))


def test_snapshots_give_the_same_counts(spark, tmp_path):
    path, schema = str(tmp_path / "counts"), "k string, n long"
    write = jobs.batch_writer(path, ["k"], schema)
    expected = {}
    for batch, rows in enumerate([[("a", 1), (None, 2)], [("b", 5)], [("a", 7)], [("c", 1), ("b", 6)]]):
        write(spark.createDataFrame(rows, schema), batch)
        expected |= dict(rows)
        assert {r["k"]: r["n"] for r in jobs.latest_counts(spark, path, ["k"], schema).collect()} == expected
        jobs.fold_batches(spark, path, ["k"], schema)
        jobs.fold_batches(spark, path, ["k"], schema)
        # A batch that was written but not committed is written again after a restart.
        write(spark.createDataFrame(rows, schema), batch)
        assert {r["k"]: r["n"] for r in jobs.latest_counts(spark, path, ["k"], schema).collect()} == expected
    sums = jobs.summed_values(jobs.written_batches(spark, str(tmp_path / "none"), schema), ["k"])
    assert sums.count() == 0


def test_streams_fold_their_batches(spark, tmp_path):
    schema = "k string, n long"
    for fold, expected in ((jobs.newest_values, {"a": 6, "b": 1}), (jobs.summed_values, {"a": 21, "b": 1})):
        path = str(tmp_path / fold.__name__)
        write = jobs.batch_writer(path, ["k"], schema, fold, every=2)
        for batch in range(6):
            rows = [("a", batch + 1)] + ([("b", 1)] if batch == 0 else [])
            for _ in range(2):  # each batch is written again, as after a restart
                write(spark.createDataFrame(rows, schema), batch)
        assert sorted(os.listdir(f"{path}_snapshots")) == ["1", "3"]
        # Folded batches are no longer read.
        assert jobs.written_batches(spark, path, schema).count() == 2 + 2
        totals = fold(jobs.written_batches(spark, path, schema), ["k"])
        assert {r["k"]: r["n"] for r in totals.collect()} == expected
