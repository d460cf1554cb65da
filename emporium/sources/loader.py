"""Validated loading: check incoming rows before anything is stored.

A row is rejected, with every reason that applies, when a non-empty field does
not parse to its type (``bad_type:COLUMN``), a string exceeds its declared length
after trailing spaces are dropped (``too_long:COLUMN``), a key part is NULL
(``null_key``), its key is already stored or taken by a row sorting before it
(``duplicate_key``), or a non-NULL reference has no parent
(``missing_parent:COLUMN``). Accepted and rejected rows together are the input.

Choosing the row that keeps a key uses an aggregate (the minimum of each key's
rows by all columns), not a window, so a key repeated on a huge number of rows
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.text import packed_text, unpacked_text
from emporium.schemas import LOAD_ORDER, LOAD_REFERENCES, PRIMARY_KEYS, SCHEMAS, STRING_LIMITS, foreign_key
from emporium.sources.csv import read_csv_text, typed, typed_columns
from emporium.sources.table_sets import commit_version, committed_paths, new_version, version_path
from emporium.workspace import ensure_checkpoint_dir, new_run_dir


def _reason(condition: Column, code: str) -> Column:
    return F.when(condition, F.lit(code))


def _sort_key(columns: Mapping[str, Column]) -> Column:
    """Ascending order by all columns, NULLs last, as one comparable struct."""
    parts = []
    for name, c in columns.items():
        parts += [c.isNull().alias(f"n_{name}"), c.alias(f"v_{name}")]
    return F.struct(*parts)


def set_aside(df: DataFrame) -> DataFrame:
    """The rows, stored in a folder of their own. Spark then knows their size and sends few rows to all tasks."""
    path = f"{new_run_dir(df.sparkSession, 'checked_rows')}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_per_key(df: DataFrame, keys: Mapping[str, Column], order_columns: Mapping[str, Column]) -> DataFrame:
    """Mark ``_first``: the row of each key sorting first by ``order_columns``.

    Exact copies are told apart by the row tag ``_tag``, so of several copies
    exactly one is first. The tag must be stored with the rows, so that every use
    of the rows sees the same tags.
    """
    keyed = df.withColumns({f"t_{k}": c for k, c in keys.items()})
    names = [f"t_{k}" for k in keys]
    best = keyed.groupBy(*names).agg(
        F.min(F.struct(_sort_key(order_columns).alias("k"), F.col("_tag").alias("t")))["t"].alias("_best")
    )
    return keyed.join(best, names, "left").withColumn("_first", F.col("_tag") == F.col("_best")).select(*df.columns, "_first")


def missing_parents(text: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``child_column`` and ``value`` of every reference in ``text`` that has no parent."""
    found = []
    for name, parent_keys in parents.items():
        column = foreign_key(name).child_column
        values = text.where(F.col(column).isNotNull()).select(packed_text(column).alias("value")).distinct()
        known = parent_keys.select(packed_text(parent_keys.columns[0]).alias("value"))
        found.append(values.join(known, "value", "left_anti").select(F.lit(column).alias("child_column"), unpacked_text("value").alias("value")))
    return reduce(DataFrame.union, found)


def validate(
    text: DataFrame,
    table: str,
    parents: Mapping[str, DataFrame] | None = None,
    stored_keys: DataFrame | None = None,
    dedupe_among: str = "valid",
) -> DataFrame:
    """The text columns, ``reasons`` and ``accepted``.

    What may be wrong with a row is looked up by its keys alone: references without a
    parent and keys on several rows are found first and, being few as a rule, brought to the
    rows. Whole rows are shuffled only to meet the stored keys.

    ``parents`` maps a reference name to a one-column DataFrame of its parent's
    key values. ``stored_keys`` holds keys already stored. ``dedupe_among``:
    ``valid`` lets, per key, the first row passing every other check be kept
    (rows are ordered by their typed values); ``all`` ranks every row sharing a
    key by its text and marks all but the first as duplicates.
    """
    if dedupe_among not in ("valid", "all"):
        raise ValueError(f"unknown dedupe_among {dedupe_among!r}")
    schema = SCHEMAS[table]
    cols = schema.fieldNames()
    types = dict(zip(cols, typed_columns(table)))
    keys = {k: types[k] for k in PRIMARY_KEYS[table]} if table != "geolocation" else {}
    key_null = F.greatest(*[c.isNull() for c in keys.values()], F.lit(False), F.lit(False))
    reasons = []
    for f in schema.fields:
        if not isinstance(f.dataType, T.StringType):
            reasons.append(_reason(F.col(f.name).isNotNull() & types[f.name].isNull(), f"bad_type:{f.name}"))
    for c, n in STRING_LIMITS.get(table, {}).items():
        reasons.append(_reason(F.length(F.rtrim(F.col(c))) > n, f"too_long:{c}"))
    if keys:
        reasons.append(_reason(key_null, "null_key"))
    rows = text.select(*cols)

    references = [foreign_key(name).child_column for name in parents or {}]
    if references:
        missing = set_aside(missing_parents(text, parents))
        for column in references:
            lost = missing.where(F.col("child_column") == column).select(F.col("value").alias(f"_lost_{column}"))
            rows = rows.join(lost, F.col(column) == F.col(f"_lost_{column}"), "left")
            reasons.append(_reason(F.col(f"_lost_{column}").isNotNull(), f"missing_parent:{column}"))
    rows = rows.select(*cols, F.filter(F.array(*reasons), lambda r: r.isNotNull()).alias("reasons"))

    if keys:
        # Equal keys have equal hashes. Rows that share only the hash are told apart by first_per_key.
        key_hash = F.xxhash64(*keys.values())
        shared = set_aside(text.where(~key_null).groupBy(key_hash.alias("_hash")).count().where("count > 1").select("_hash"))
        if shared.isEmpty():
            rows = rows.withColumn("_first", F.lit(True))
        else:
            rows = rows.join(shared, key_hash == F.col("_hash"), "left")
            contender = F.size("reasons") == 0 if dedupe_among == "valid" else ~key_null
            disputed = contender & F.col("_hash").isNotNull()
            if dedupe_among == "valid":
                order_columns = {c: types[c] for c in [*keys, *[c for c in cols if c not in keys]]}
            else:
                order_columns = {c: F.col(c) for c in cols}
            rivals = set_aside(rows.where(disputed).select(*cols, "reasons", F.monotonically_increasing_id().alias("_tag")))
            ranked = first_per_key(rivals, keys, order_columns).drop("_tag")
            rows = rows.where(~disputed).select(*cols, "reasons", F.lit(True).alias("_first")).union(ranked)
        taken = ~F.col("_first")
        if stored_keys is not None:
            rows = mark_stored(rows, keys, [*keys, *references], stored_keys, schema)
            taken = taken | F.col("_stored")
        rows = rows.withColumn("reasons", F.when(taken, F.array_append("reasons", F.lit("duplicate_key"))).otherwise(F.col("reasons")))
    result = rows.withColumn("reasons", F.array_sort(F.array_distinct("reasons")))
    return result.withColumn("accepted", F.size("reasons") == 0).select(*cols, "reasons", "accepted")


def mark_stored(rows: DataFrame, keys: Mapping[str, Column], ids: list[str], stored_keys: DataFrame, schema: T.StructType) -> DataFrame:
    """Mark ``_stored``: rows whose key is among ``stored_keys``. The texts of ``ids`` are packed on their way."""
    packed = [c for c in dict.fromkeys(ids) if isinstance(schema[c].dataType, T.StringType)]
    stored = stored_keys.select(*[(packed_text(k) if k in packed else F.col(k)).alias(f"_k_{k}") for k in keys]).distinct()
    same = [(F.col(k) if k in packed else c) == F.col(f"_k_{k}") for k, c in keys.items()]
    joined = rows.withColumns({c: packed_text(c) for c in packed}).join(stored, same, "left")
    found = joined.withColumn("_stored", F.col(f"_k_{next(iter(keys))}").isNotNull())
    return found.withColumns({c: unpacked_text(c) for c in packed}).select(*rows.columns, "_stored")


def accepted_rows(validated: DataFrame, table: str) -> DataFrame:
    """The accepted rows with their declared types."""
    return typed(validated.where("accepted"), table)


def rejected_rows(validated: DataFrame, table: str) -> DataFrame:
    """The rejected rows as text, with their reasons."""
    return validated.where(~F.col("accepted")).select(*SCHEMAS[table].fieldNames(), "reasons")


def validate_order_batch(
    batch_text: DataFrame, stored_orders: DataFrame, customers: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Each incoming order row (as text) with ``accepted`` and its sorted ``reasons``.

    Keys already stored, and all but the first of a batch's rows sharing a key
    (ordered by their text), are duplicates; customer ids must exist. Rejected rows
    are written with their reasons to ``quarantine_dir`` before the report is returned.
    """
    ensure_checkpoint_dir(batch_text.sparkSession)
    checked = validate(
        batch_text,
        "store_orders",
        parents={"fk_orders_customers": customers.select("customer_id")},
        stored_keys=stored_orders.select("order_id"),
        dedupe_among="all",
    ).checkpoint()
    rejected_rows(checked, "store_orders").write.parquet(quarantine_dir)
    return checked.select(*SCHEMAS["store_orders"].fieldNames(), "accepted", "reasons")


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the store with their declared schemas; without rows where the store lacks them."""
    paths = committed_paths(spark, root)
    return {
        t: spark.read.schema(SCHEMAS[t]).parquet(*paths[t]) if t in paths else spark.createDataFrame([], SCHEMAS[t])
        for t in LOAD_ORDER
    }


def deliver(spark: SparkSession, texts: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Validate a delivery of rows as text and add what passes to the store under ``root``.

    Tables are taken parents first; a parent may be stored already or be kept in the same
    delivery. Rows whose key is stored are rejected. Tables are created with the first rows
    for them. Rejected rows are stored with their reasons under ``rejected/``. Everything
    becomes readable at once, with the commit at the end; a delivery that stops before it
    leaves the store as it was. Returns a row for each of the nine tables: table_name,
    rows_read, rows_kept, rows_rejected, rows_stored.
    """
    ensure_checkpoint_dir(spark)
    version = new_version()
    now = stored_tables(spark, root)
    report = []
    for table in LOAD_ORDER:
        before = now[table].count()
        read = kept = 0
        if table in texts:
            parents = {
                name: now[foreign_key(name).parent].select(foreign_key(name).parent_column)
                for name in LOAD_REFERENCES
                if foreign_key(name).child == table
            }
            stored_keys = now[table] if before else None
            checked = validate(texts[table], table, parents=parents, stored_keys=stored_keys)
            if before:  # these rows were shuffled to meet the stored keys, which should happen once
                checked = set_aside(checked)
            path, rejected = version_path(root, version, table), f"{root}/rejected/{version}/{table}"
            accepted_rows(checked, table).write.option("compression", "zstd").parquet(path)
            rejected_rows(checked, table).write.option("compression", "zstd").parquet(rejected)
            added = spark.read.schema(SCHEMAS[table]).parquet(path)
            now[table] = now[table].unionByName(added)
            kept = added.count()
            read = kept + spark.read.schema("reasons array<string>").parquet(rejected).count()
        report.append((table, read, kept, read - kept, before + kept))
    commit_version(spark, root, version, [t for t in LOAD_ORDER if t in texts], extend=True)
    return spark.createDataFrame(
        report, "table_name string, rows_read long, rows_kept long, rows_rejected long, rows_stored long"
    )


def load_tables(spark: SparkSession, csv_paths: Mapping[str, str], root: str) -> DataFrame:
    """Validate CSV exports and store them as typed tables; see ``deliver`` for the report."""
    return deliver(spark, {table: read_csv_text(spark, path, table) for table, path in csv_paths.items()}, root)
