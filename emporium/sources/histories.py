"""Stored tables that follow deliveries of changed rows, whatever order these arrive in.

Every row carries the moment it was known at. A delivery adds only its own rows to the stored
table, and readers take the newest row of each key, so applying one costs as much as the
delivery is large. ``fold`` leaves out the older rows from time to time. Each step is committed as a
whole (see ``table_sets``): one that fails half-way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.table_sets import (
    commit_version,
    committed_paths,
    new_version,
    read_committed,
    version_path,
    write_table_set,
)


def newest_rows(rows: DataFrame, key: str, known_at: str) -> DataFrame:
    """Per non-NULL ``key`` the row with the latest ``known_at``; of several, the one whose columns sort last."""
    rest = [c for c in rows.columns if c not in (key, known_at)]
    newest = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(known_at, *rest)).alias("_newest"))
    return newest.select(*[F.col(c) if c == key else F.col(f"_newest.{c}").alias(c) for c in rows.columns])


def apply_delivery(spark: SparkSession, root: str, table: str, delivery: DataFrame, key: str, known_at: str) -> bool:
    """Add the rows of ``delivery`` that are newer than the stored ones of their key; say whether there were any.

    The first delivery begins the table. A repeated one finds nothing newer and changes nothing.
    """
    news = newest_rows(delivery, key, known_at)
    if table in committed_paths(spark, root):
        stored = read_committed(spark, root, table).select(F.col(key).alias("_key"), F.col(known_at).alias("_known"))
        news = news.join(stored, (F.col(key) == F.col("_key")) & (F.col(known_at) <= F.col("_known")), "left_anti")
    version = new_version()
    path = version_path(root, version, table)
    news.write.mode("errorifexists").parquet(path)
    if table in committed_paths(spark, root) and spark.read.schema(news.schema).parquet(path).isEmpty():
        return False
    commit_version(spark, root, version, [table], extend=True)
    return True


def current_rows(spark: SparkSession, root: str, table: str, key: str, known_at: str) -> DataFrame:
    """One row per key: its latest known state."""
    return newest_rows(read_committed(spark, root, table), key, known_at)


def fold(spark: SparkSession, root: str, table: str, key: str, known_at: str) -> None:
    """Store the latest rows alone, so that readers no longer open older ones."""
    write_table_set(spark, root, {table: current_rows(spark, root, table, key, known_at)})
