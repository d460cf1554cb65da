"""Table changes with referential actions, as DataFrame rewrites.

Parquet tables cannot be updated in place, so every change returns new
DataFrames for the tables it touches; a job writes them together as one new
version (see ``emporium.sources.table_sets``). Referential actions follow the
named foreign keys: deleting a parent cascades to, clears, or is refused by its
children, and a key change is carried into every child. Key sets and mappings
are DataFrames, so they may be as large as the tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.columns import first_row_per_key
from emporium.schemas import FOREIGN_KEYS, PRIMARY_KEYS, ForeignKey


def children_of(parent: str, action: str | None = None) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent and (action is None or fk.on_delete == action)]


def backfill_column(df: DataFrame, name: str, dtype: T.DataType, value: Column, condition: Column) -> DataFrame:
    """Add ``name`` if absent and fill only its NULLs with ``value`` where ``condition`` holds.

    Values already present are kept, so applying it to its own output changes nothing.
    """
    if name not in df.columns:
        df = df.withColumn(name, F.lit(None).cast(dtype))
    return df.withColumn(name, F.coalesce(F.col(name), F.when(condition, value.cast(dtype))))


POINT_COLUMN = "geolocation_geom"
POINT_TYPE = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("srid", T.IntegerType()),
])


def with_point(geolocation: DataFrame) -> DataFrame:
    """Add geolocation_geom = (x = longitude, y = latitude, srid = 4326) where both coordinates exist."""
    point = F.struct(
        F.col("geolocation_lng").alias("x"),
        F.col("geolocation_lat").alias("y"),
        F.lit(4326).alias("srid"),
    )
    both = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    return backfill_column(geolocation, POINT_COLUMN, POINT_TYPE, point, both)


def existing_keys(parent: DataFrame, parent_column: str, keys: DataFrame, key_column: str) -> DataFrame:
    """The distinct requested keys that the parent holds, in a column named ``_key``."""
    requested = keys.select(F.col(key_column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return requested.join(parent.select(F.col(parent_column).alias("_key")), "_key", "left_semi")


def _without_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    return df.join(keys, F.col(column) == F.col("_key"), "left_anti")


def delete_cascade(tables: Mapping[str, DataFrame], table: str, keys: DataFrame, key_column: str) -> dict[str, DataFrame]:
    """Remove parent rows whose key is requested, with every cascading child row.

    Requested keys the parent does not hold are ignored, so their orphans stay.
    Returns the changed tables only.
    """
    (parent_column,) = PRIMARY_KEYS[table]
    hit = existing_keys(tables[table], parent_column, keys, key_column)
    changed = {table: _without_keys(tables[table], parent_column, hit)}
    for fk in children_of(table, "cascade"):
        changed[fk.child] = _without_keys(tables[fk.child], fk.child_column, hit)
    return changed


def _cleared(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    marked = df.join(keys.withColumn("_hit", F.lit(True)), F.col(column) == F.col("_key"), "left")
    return marked.withColumn(column, F.when(F.col("_hit"), F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column))).select(*df.columns)


def delete_set_null(
    tables: Mapping[str, DataFrame], table: str, keys: DataFrame, key_column: str, parent_column: str | None = None
) -> dict[str, DataFrame]:
    """Remove parent rows whose key is requested and clear that key in every set-null child."""
    if parent_column is None:
        (parent_column,) = PRIMARY_KEYS[table]
    hit = existing_keys(tables[table], parent_column, keys, key_column)
    changed = {table: _without_keys(tables[table], parent_column, hit)}
    for fk in children_of(table, "set_null"):
        changed[fk.child] = _cleared(tables[fk.child], fk.child_column, hit)
    return changed


def restrict_blockers(tables: Mapping[str, DataFrame], table: str, keys: DataFrame, key_column: str) -> DataFrame:
    """Requested keys that a restricting child still refers to: key, child_table, rows."""
    (parent_column,) = PRIMARY_KEYS[table]
    hit = existing_keys(tables[table], parent_column, keys, key_column)
    frames = []
    for fk in children_of(table, "restrict"):
        frames.append(
            tables[fk.child]
            .select(F.col(fk.child_column).alias("_key"))
            .join(hit, "_key", "left_semi")
            .groupBy("_key")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("_key").alias("key"), F.lit(fk.child).alias("child_table"), "rows")
        )
    if not frames:
        return hit.select(F.col("_key").alias("key"), F.lit(None).cast("string").alias("child_table"),
                          F.lit(0).cast("long").alias("rows")).limit(0)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def delete_restrict(
    tables: Mapping[str, DataFrame], table: str, keys: DataFrame, key_column: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete requested parent rows only if no restricting child refers to any of them.

    Returns (changed tables, blockers). One blocker refuses the whole request,
    in which case no table is changed. Deciding needs one small action: whether
    any blocker exists.
    """
    blockers = restrict_blockers(tables, table, keys, key_column)
    if not blockers.isEmpty():
        return {}, blockers
    (parent_column,) = PRIMARY_KEYS[table]
    hit = existing_keys(tables[table], parent_column, keys, key_column)
    return {table: _without_keys(tables[table], parent_column, hit)}, blockers


def key_mapping_problems(parent: DataFrame, parent_column: str, mapping: DataFrame) -> DataFrame:
    """Reasons a key mapping (old_key, new_key) cannot be applied, one row per problem.

    A mapping is refused when an old key repeats, a new key is NULL, or a new key
    equals another new key or a key that the mapping leaves unchanged.
    """
    old_repeats = (
        mapping.groupBy("old_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit("old_key_repeats").alias("problem"), F.col("old_key").alias("key"))
    )
    null_new = mapping.where(F.col("new_key").isNull()).select(
        F.lit("new_key_null").alias("problem"), F.col("old_key").alias("key")
    )
    new_repeats = (
        mapping.where(F.col("new_key").isNotNull()).groupBy("new_key").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("new_key_repeats").alias("problem"), F.col("new_key").alias("key"))
    )
    unchanged = parent.select(F.col(parent_column).alias("key")).join(
        mapping.select(F.col("old_key").alias("key")), "key", "left_anti"
    )
    collisions = (
        mapping.select(F.col("new_key").alias("key"))
        .join(unchanged, "key", "left_semi")
        .select(F.lit("new_key_taken").alias("problem"), "key")
    )
    return old_repeats.unionByName(null_new).unionByName(new_repeats).unionByName(collisions)


def applicable_mapping(parent: DataFrame, parent_column: str, mapping: DataFrame) -> DataFrame:
    """The mapping rows whose old key the parent holds (others are ignored)."""
    return mapping.join(
        parent.select(F.col(parent_column).alias("old_key")).distinct(), "old_key", "left_semi"
    )


def _rekeyed(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping, F.col(column) == F.col("old_key"), "left")
    return joined.withColumn(column, F.coalesce(F.col("new_key"), F.col(column))).select(*df.columns)


def update_key_cascade(
    tables: Mapping[str, DataFrame], table: str, mapping: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply (old_key, new_key) to the parent's key and every reference to it, all at once.

    Returns (changed tables, changes): one ``changes`` row per table and changed
    key with the number of rows carrying it. The mapping is expected to have
    passed ``key_mapping_problems``.
    """
    (parent_column,) = PRIMARY_KEYS[table]
    targets = [(table, parent_column)] + [(fk.child, fk.child_column) for fk in children_of(table)]
    changed, counts = {}, []
    for name, column in targets:
        changed[name] = _rekeyed(tables[name], column, mapping)
        counts.append(
            tables[name].select(F.col(column).alias("old_key"))
            .join(mapping, "old_key", "inner")
            .groupBy("old_key", "new_key")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "old_key", "new_key", "rows")
        )
    changes = counts[0]
    for c in counts[1:]:
        changes = changes.unionByName(c)
    return changed, changes


def merge_new_rows(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows unchanged plus, per key not yet stored, the batch row sorting first by all columns.

    Merging the same batch again adds nothing, since all its keys are then stored.
    """
    fresh = batch.join(stored.select(*keys).distinct(), keys, "left_anti")
    return stored.unionByName(first_row_per_key(fresh, keys))
