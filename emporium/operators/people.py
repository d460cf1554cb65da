"""The persons behind customer rows: their addresses over time, and tables that can be shared without naming them."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import distinct_rows
from emporium.workspace import ensure_checkpoint_dir


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """customer_unique_id, period, zip_code_prefix, valid_from, valid_to, orders.

    A person's orders in a row with the same zip prefix form one period, which lasts until the first
    order with another. Going back to an earlier prefix begins a new period, and valid_to is NULL for
    the last one. Repeated order rows count once; orders without a known customer, person, prefix
    or purchase time are left out. The windows hold one person's orders each.
    """
    at = F.col("order_purchase_timestamp")
    known = customers.select("customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")).dropna()
    sent = distinct_rows(orders.select("order_id", "customer_id", "order_purchase_timestamp")).where(at.isNotNull()).join(known, "customer_id")
    person = Window.partitionBy("customer_unique_id")
    in_turn = person.orderBy("order_purchase_timestamp", "order_id")
    moved = F.coalesce(F.lag("zip_code_prefix").over(in_turn) != F.col("zip_code_prefix"), F.lit(True))
    periods = (
        sent.withColumn("moved", moved.cast("int")).withColumn("period", F.sum("moved").over(in_turn).cast("int"))
        .groupBy("customer_unique_id", "period", "zip_code_prefix").agg(F.min(at).alias("valid_from"), F.count(F.lit(1)).alias("orders"))
    )
    return periods.select(
        "customer_unique_id", "period", "zip_code_prefix", "valid_from",
        F.lead("valid_from").over(person.orderBy("period")).alias("valid_to"), "orders",
    )


def keyed_tokens(secret: bytes) -> Callable[[Column], Column]:
    """A function that turns texts into tokens (HMAC-SHA-256), which can't be worked out without ``secret``.

    Equal texts get equal tokens and NULL stays NULL. It runs in Python since an expression of built-in
    functions would show the secret in query plans and event logs.
    """
    @F.pandas_udf("string")
    def token(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else hmac.new(secret, t.encode(), hashlib.sha256).hexdigest())
    return token


def shared_areas(people: DataFrame, least: int, longest: int = 5) -> DataFrame:
    """zip, area: the start of each zip prefix that at least ``least`` distinct persons share.

    ``people`` has the columns zip and person. Prefixes are grouped by their first ``longest``
    characters, then those left over by one less, and so on. Those never in a large enough group,
    and NULL, get no row.
    """
    ensure_checkpoint_dir(people.sparkSession)
    left = people.select("zip", "person").where(F.col("zip").isNotNull()).distinct().checkpoint()
    found = left.select("zip", F.col("zip").alias("area")).limit(0)
    for length in range(longest, 0, -1):
        area = F.when(F.length("zip") >= length, F.substring("zip", 1, length))
        # Persons are made distinct before they are counted, so that a large area is counted in parts.
        groups = (
            left.select(area.alias("area"), "person").where(F.col("area").isNotNull()).distinct()
            .groupBy("area").agg(F.count(F.lit(1)).alias("persons")).where(F.col("persons") >= least).select("area")
        )
        with_area = left.withColumn("area", area).join(groups.withColumn("enough", F.lit(True)), "area", "left").checkpoint()
        found = found.unionByName(with_area.where("enough").select("zip", "area").distinct())
        left = with_area.where("enough IS NULL").select("zip", "person")
    return found


def link_list(customers: DataFrame, secret: bytes, least: int) -> DataFrame:
    """customer_id, area, person_token for every customer row; it leads back to the persons and must stay private.

    A row without customer_unique_id is a person of its own. Each area is shared by at least ``least`` persons.
    """
    person = F.coalesce(F.concat(F.lit("person:"), "customer_unique_id"), F.concat(F.lit("single:"), "customer_id"))
    rows = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip"), person.alias("person"))
    return rows.join(shared_areas(rows, least), "zip", "left").select("customer_id", "area", keyed_tokens(secret)("person").alias("person_token"))


def shared_tables(links: DataFrame, orders: DataFrame, secret: bytes) -> tuple[DataFrame, DataFrame]:
    """Customers and orders for others to see: tokens instead of keys, areas instead of addresses.

    Rows are sorted by token, so that their order tells nothing about the tables they come from.
    """
    token = keyed_tokens(secret)
    customer = token(F.concat(F.lit("customer:"), F.col("customer_id"))).alias("customer_token")
    order = token(F.concat(F.lit("order:"), F.col("order_id"))).alias("order_token")
    told = [c for c in orders.columns if c not in ("order_id", "customer_id")]
    return (
        links.select(customer, "person_token", "area").repartition("customer_token").sortWithinPartitions("customer_token"),
        distinct_rows(orders).select(order, customer, *told).repartition("order_token").sortWithinPartitions("order_token"),
    )
