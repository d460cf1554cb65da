"""Products bought together: frequent pairs and connected product sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.graph import connected_components
from emporium.workspace import ensure_checkpoint_dir

# Products of one group that are paired in one task, about.
PAIRED_AT_ONCE = 500


def order_product_sets(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of items with a product, orphan orders included."""
    return (
        items.select("order_id", "product_id")
        .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
    )


def pairs_within(sets: DataFrame, group: str, member: str = "product_id") -> DataFrame:
    """product_a < product_b for every two members of a group; ``sets`` holds each membership once.

    A large group is split by a hash of ``product_a`` into one part per PAIRED_AT_ONCE members;
    the other side of its pairs is copied to every part.
    """
    parts = sets.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / PAIRED_AT_ONCE).cast("int").alias("parts"))
    split = sets.join(parts, group)
    a = split.select(group, F.pmod(F.hash(member), F.col("parts")).alias("part"), F.col(member).alias("product_a"))
    b = split.select(group, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col(member).alias("product_b"))
    return a.join(b, [group, "part"]).where(F.col("product_a") < F.col("product_b")).select("product_a", "product_b")


def copurchase_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """product_a < product_b with the number of orders holding both, when at least ``min_orders``.

    A pair cannot reach ``min_orders`` unless each of its products does, so
    products in fewer orders are dropped before the self-join on order_id; only
    pairs of frequent products are ever formed.
    """
    baskets = order_product_sets(items)
    frequent = (
        baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
        .select("product_id")
    )
    kept = baskets.join(frequent, "product_id", "left_semi")
    return (
        pairs_within(kept, "order_id")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def products_of_people(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (person, product_id) over the items whose order, customer and product are known."""
    people = customers.select("customer_id", F.col("customer_unique_id").alias("person")).where(F.col("person").isNotNull())
    buyers = orders.select("order_id", "customer_id").distinct().join(people, "customer_id").select("order_id", "person").distinct()
    return order_product_sets(items).join(products.select("product_id"), "product_id", "left_semi").join(buyers, "order_id").select(
        "person", "product_id"
    ).distinct()


def first_ranks(rows: DataFrame, group: str, score: str, name: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with the highest score, ties to the smaller name, with their ``rank``."""
    order = Window.partitionBy(group).orderBy(F.desc(score), name)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def recommend_products(owned: DataFrame, related: int = 10, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each person, from the products that go together with their own.

    ``owned`` holds each (person, product_id) once. Two products go together as often as one
    person owns both. Each product suggests the ``related`` ones that go with it most; a
    suggestion's score adds these numbers up over the person's products.
    """
    ensure_checkpoint_dir(owned.sparkSession)
    owned = owned.checkpoint()
    together = pairs_within(owned, "person").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")).checkpoint()
    both_ways = together.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), "together").union(
        together.select("product_b", "product_a", "together")
    )
    neighbours = first_ranks(both_ways, "product_id", "together", "other", related).drop("rank")
    scored = owned.join(neighbours, "product_id").groupBy("person", F.col("other").alias("product_id")).agg(F.sum("together").alias("score"))
    new = scored.join(owned, ["person", "product_id"], "left_anti")
    return first_ranks(new, "person", "score", "product_id", k).select(
        F.col("person").alias("customer_unique_id"), "rank", "product_id", "score"
    )


def copurchase_components(items: DataFrame) -> DataFrame:
    """product_id, component_id (smallest product_id in its set), component_size.

    Each product of an order is linked to the order's smallest product, which connects
    the same products as all their pairs would.
    """
    baskets = order_product_sets(items)
    first = baskets.groupBy("order_id").agg(F.min("product_id").alias("first"))
    links = baskets.join(first, "order_id").select("product_id", "first").distinct()
    found = connected_components(links, "product_id", "first")
    labels = (
        items.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        .join(found, F.col("product_id") == F.col("node"), "left")
        .select("product_id", F.coalesce("component", "product_id").alias("component_id"))
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("product_id", "component_id", "component_size")
