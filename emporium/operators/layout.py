"""Storage layouts that make later reads cheap, and the reads that use them.

Parquet has no indexes; instead the data is laid out so that Spark can skip it:
month folders for partition pruning, a stored DATE column whose row-group
statistics allow skipping inside a month, buckets on order_id so that the order
tables join without an exchange, Bloom filters for columns that files are not sorted by,
and narrow extracts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.columns import distinct_rows, distinct_rows_keeping
from emporium.schemas import SCHEMAS


def with_purchase_dates(orders: DataFrame) -> DataFrame:
    """Distinct orders plus purchase_date and purchase_month ('yyyy-MM'), NULL when undated."""
    day = F.to_date("order_purchase_timestamp")
    return distinct_rows(orders).select(
        *orders.columns, day.alias("purchase_date"), F.date_format(day, "yyyy-MM").alias("purchase_month")
    )


def write_by_month(orders: DataFrame, path: str) -> str:
    """Store distinct orders in one folder per purchase month, sorted by purchase date inside.

    Range partitioning on (month, date) splits a busy month over several tasks
    instead of sending it whole to one, and leaves each file's rows in date order.
    """
    dated = with_purchase_dates(orders)
    (
        dated.repartitionByRange("purchase_month", "purchase_date", "order_id")
        .sortWithinPartitions("purchase_month", "purchase_date", "order_id")
        .write.partitionBy("purchase_month")
        .parquet(path)
    )
    return path


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(
        SCHEMAS["store_orders"].fields
        + [T.StructField("purchase_date", T.DateType()), T.StructField("purchase_month", T.StringType())]
    )
    return spark.read.schema(schema).parquet(path)


def orders_between(by_month: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Orders with start <= purchase time < end, read from month-partitioned storage.

    The month and date filters are implied by the time range; stating them lets
    Spark prune month folders and skip row groups by their DATE statistics.
    """
    last = end - dt.timedelta(microseconds=1)
    months = F.col("purchase_month").between(start.strftime("%Y-%m"), last.strftime("%Y-%m"))
    dates = F.col("purchase_date").between(F.lit(start.date()), F.lit(last.date()))
    ts = F.col("order_purchase_timestamp")
    in_range = (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
    return by_month.where(months & dates & in_range).select(*SCHEMAS["store_orders"].fieldNames())


def lookup(df: DataFrame, column: str, keys: DataFrame, key_column: str) -> DataFrame:
    """Rows whose ``column`` equals one of the keys, each row once (a semi join)."""
    wanted = keys.select(F.col(key_column).alias(column)).where(F.col(column).isNotNull())
    return df.join(wanted, column, "left_semi").select(*df.columns)


def write_person_orders(orders: DataFrame, customers: DataFrame, path: str) -> str:
    """Store each distinct order with its person, in order of purchase, to be found by person.

    A person's few orders lie far apart and ids tell nothing about their place, so every row group
    carries a Bloom filter of its persons. Orders without a person are left out.
    """
    persons = customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    (
        distinct_rows(orders).join(persons, "customer_id")
        .select("customer_unique_id", *orders.columns)
        .repartitionByRange("order_purchase_timestamp", "order_id")
        .sortWithinPartitions("order_purchase_timestamp", "order_id")
        .write.option("parquet.bloom.filter.enabled#customer_unique_id", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .parquet(path)
    )
    return path


def with_values(stored: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` has one of a few values. Row groups whose Bloom filter has none of them are skipped.

    Spark hands lists of up to ``spark.sql.parquet.pushdown.inFilterThreshold`` values (10 unless set) to the
    Parquet reader, so longer ones are asked for in groups. Use ``lookup`` for keys that are a table.
    """
    distinct = sorted({v for v in values if v is not None})
    limit = int(stored.sparkSession.conf.get("spark.sql.parquet.pushdown.inFilterThreshold"))
    groups = [distinct[i:i + limit] for i in range(0, len(distinct), limit)] or [[]]
    return reduce(DataFrame.unionAll, [stored.where(F.col(column).isin(g)) for g in groups])


def write_colocated(
    spark: SparkSession, tables: dict[str, DataFrame], path: str, buckets: int, key: str = "order_id"
) -> dict[str, DataFrame]:
    """Store tables bucketed and sorted by ``key`` with the same bucket count; return them.

    The tables are registered in a fresh database located under ``path``, so a
    join of two of them on ``key`` reads matching buckets side by side without
    an exchange. Each table is repartitioned on the key first so that every task
    writes one file per bucket it holds.
    """
    db = f"emporium_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{path}'")
    stored = {}
    for name, df in tables.items():
        (
            df.repartition(buckets, key)
            .write.bucketBy(buckets, key)
            .sortBy(key)
            .option("path", f"{path}/{name}")
            .saveAsTable(f"{db}.{name}")
        )
        stored[name] = spark.table(f"{db}.{name}")
    return stored


def order_money_totals(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per distinct stored order: item_lines, items_value (prices plus freight, NULL parts
    skipped) and payments_value (non-NULL payment values), 0 when there are none."""
    keys = orders.select("order_id").distinct()
    money = F.coalesce(F.col("price"), F.lit(0.0)).cast("decimal(38,6)") + F.coalesce(
        F.col("freight_value"), F.lit(0.0)
    ).cast("decimal(38,6)")
    item_agg = distinct_rows_keeping(items, "order_id", "price", "freight_value").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"), F.sum(money).alias("items_value")
    )
    pay_agg = distinct_rows_keeping(payments, "order_id", "payment_value").groupBy("order_id").agg(
        F.sum(F.col("payment_value").cast("decimal(38,6)")).alias("payments_value")
    )
    return (
        keys.join(item_agg, "order_id", "left")
        .join(pay_agg, "order_id", "left")
        .select(
            "order_id",
            F.coalesce("item_lines", F.lit(0)).cast("long").alias("item_lines"),
            F.coalesce(F.col("items_value").cast("double"), F.lit(0.0)).alias("items_value"),
            F.coalesce(F.col("payments_value").cast("double"), F.lit(0.0)).alias("payments_value"),
        )
    )


def colocated_order_summary(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per distinct stored order: item_lines, items_value, payments_value, reviews.

    Inputs bucketed on order_id keep every step local: the deduplications,
    aggregates and joins all require clustering on order_id, which the buckets
    already give.
    """
    rev_agg = reviews.groupBy("order_id").agg(F.count_distinct("review_id").alias("reviews"))
    return order_money_totals(orders, items, payments).join(rev_agg, "order_id", "left").select(
        "order_id", "item_lines", "items_value", "payments_value",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
    )


def delivered_extract(orders: DataFrame) -> DataFrame:
    """order_id, order_approved_at, order_delivered_customer_date of distinct orders with both times."""
    cols = ["order_id", "order_approved_at", "order_delivered_customer_date"]
    return distinct_rows(orders.select(*cols)).where(
        F.col("order_approved_at").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
