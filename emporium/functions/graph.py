"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.workspace import ensure_checkpoint_dir


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """One star step over links (a, b) with a > b.

    Every node hands the smallest node around it to its neighbours: to the larger ones only,
    which sees links from both ends, or to the smaller ones and itself.
    """
    seen = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger_only:
        seen = seen.union(links.select("b", "a"))
    lowest = seen.groupBy("node").agg(F.min("near").alias("m")).withColumn("m", F.least("m", "node"))
    handed = seen.join(lowest, "node")
    if larger_only:
        moved = handed.filter(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("m").alias("b"))
    else:
        moved = handed.select(F.col("near").alias("a"), F.col("m").alias("b")).union(
            lowest.select(F.col("node").alias("a"), F.col("m").alias("b"))
        )
    return moved.filter(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node for every node that has a link to another one.

    ``links`` holds undirected pairs in columns ``a`` and ``b``; self-links, NULL ends and
    repeats are ignored. Returns ``node`` and ``component``; nodes without links are absent.
    Large-star and small-star steps alternate until nothing moves, which takes about the
    logarithm of the longest path in rounds. Every round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = (
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct().checkpoint()
    )
    sign = None
    while True:
        now = _towards_smallest(_towards_smallest(now, True), False).checkpoint()
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if seen == sign:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        sign = seen
