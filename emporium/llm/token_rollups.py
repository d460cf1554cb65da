"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A store is a folder with three tables, each with one subfolder per batch: ``rows`` (signed
counts per document), ``totals`` (their sums per group) and ``commits``. A batch counts once
its commit is written; a batch that stopped half-way is overwritten when it is applied again,
and one that is committed is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.table_sets import path_exists

GROUP = ["source", "lang", "tokenizer"]
SIGNED = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def _committed(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """Rows of the table's committed batches; no rows before the first commit."""
    if not path_exists(spark, f"{store}/commits"):
        return spark.createDataFrame([], schema)
    commits = spark.read.schema("done boolean, batch string").parquet(f"{store}/commits").select("batch").distinct()
    return spark.read.schema(schema).parquet(f"{store}/{table}").join(commits, "batch", "left_semi")


def apply_batch(spark: SparkSession, store: str, batch: str, changes: DataFrame, n_tokens: Column,
                tokenizer: str, key: str = "doc_id") -> bool:
    """Apply inserts, revisions and deletes to the store; return False if the batch was applied before.

    ``changes`` has the key, ``source``, ``lang``, a boolean ``deleted`` and whatever ``n_tokens``
    reads. What the store holds for a changed document under this tokenizer is taken back with
    the opposite sign, and the new count of one that isn't deleted is added. Of several rows with
    one key in a batch, a deletion gives way and the largest count then wins. Deleting an
    unknown document changes nothing, and a missing count is 0. NULL is a key, source or language like any other.
    """
    if path_exists(spark, f"{store}/commits/batch={batch}/_SUCCESS"):
        return False
    kind = dict(changes.dtypes)[key]
    rows_schema = f"_key {kind}, {SIGNED}"
    alive = ~F.coalesce("deleted", F.lit(False))
    newest = (
        changes.select(F.col(key).alias("_key"), F.struct(
            alive.alias("alive"), F.coalesce(F.when(alive, n_tokens), F.lit(0)).cast("long").alias("tokens"),
            F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
        ).alias("new"))
        .groupBy("_key").agg(F.max("new").alias("new"))
    )
    added = newest.filter("new.alive").select(
        "_key", "new.source", "new.lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), "new.tokens"
    )
    held = _committed(spark, store, "rows", rows_schema).filter(F.col("tokenizer") == tokenizer)
    changed = changes.select(F.col(key).alias("_changed")).distinct()
    taken_back = (
        held.join(changed, F.col("_key").eqNullSafe(F.col("_changed")), "left_semi")
        .groupBy("_key", *GROUP).agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens"))
        .filter("documents != 0")
    )
    added.unionByName(taken_back).write.mode("overwrite").parquet(f"{store}/rows/batch={batch}")
    (
        spark.read.parquet(f"{store}/rows/batch={batch}")
        .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .write.mode("overwrite").parquet(f"{store}/totals/batch={batch}")
    )
    spark.range(1).select(F.lit(True).alias("done")).write.mode("overwrite").parquet(f"{store}/commits/batch={batch}")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed batches."""
    return (
        _committed(spark, store, "totals", SIGNED)
        .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .filter("documents != 0")
    )
