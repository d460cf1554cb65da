"""Columns that determine other columns of their table, with the rows that break the rule.

A table has many pairs of columns, and nearly all of them are far from any rule. Counting the
values of every pair would shuffle each row once per pair. So ``possible_pairs`` first proves for
most of them, from all rows, that they have too many exceptions; the others are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import distinct_rows
from emporium.workspace import ensure_checkpoint_dir

# Longer values are compared by their digest, so that no long text is shuffled once per column.
LONGEST_PLAIN_VALUE = 40

# Rows that are compared with each other at once within a task.
ROWS_TOGETHER = 100_000

# Pairs are ruled out by hashes of their values. So many exceptions more than allowed are asked
# for, since two different values may have the same hash.
SPARE_EXCEPTIONS = 10

# Up to so many values with exceptions are sent to all tasks, so that the rows need no shuffle.
MOST_SENT_VALUES = 500_000


def _value(df: DataFrame, column: str) -> Column:
    """A short text that is equal for equal values. NULL stays NULL."""
    c = F.col(f"`{column}`")
    if df.schema[column].dataType.typeName() in ("double", "float"):
        c = c + 0.0  # makes -0.0 equal to 0.0
    text = c.cast("string")
    return F.when(F.length(text) <= LONGEST_PLAIN_VALUE, F.concat(F.lit("="), text)).otherwise(F.concat(F.lit("#"), F.sha2(text, 256)))


def _column_pairs(tables: Mapping[str, DataFrame], pairs: Mapping[str, Sequence[tuple[str, str]]], *carried: str) -> DataFrame:
    """table_name, determinant, dependent, x, y for each distinct row and pair of columns whose x isn't NULL."""
    found = []
    for name, wanted in pairs.items():
        df = tables[name]
        rows = distinct_rows(df)
        used = sorted({c for pair in wanted for c in pair})
        values = rows.select(F.struct(*[_value(df, c).alias(c) for c in used]).alias("v"), *[
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias(c) for c in carried
        ])
        cells = F.array(*[
            F.struct(F.lit(x).alias("determinant"), F.lit(y).alias("dependent"), F.col("v")[x].alias("x"), F.col("v")[y].alias("y"))
            for x, y in wanted
        ])
        found.append(values.select(F.lit(name).alias("table_name"), F.explode(cells).alias("c"), *carried).select("table_name", "c.*", *carried))
    return reduce(DataFrame.unionByName, found).where(F.col("x").isNotNull())


PAIR = ["table_name", "determinant", "dependent"]
NO_DEPENDENCIES = "table_name string, determinant string, dependent string, row_count long, exceptions long, baseline long"


def _hashed_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A number per value of the ``columns``, 0 for NULL, of each distinct row."""
    def number(c: str) -> Column:
        value = F.col(f"`{c}`") + 0.0 if df.schema[c].dataType.typeName() in ("double", "float") else F.col(f"`{c}`")
        return F.when(value.isNull(), F.lit(0)).otherwise(F.xxhash64(value)).alias(c)

    return df.select(*[number(c) for c in df.columns]).dropDuplicates().select(*[f"`{c}`" for c in columns])


def _least_exceptions(pairs: Sequence[tuple[str, str]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per pair, the rows with a determinant and the exceptions among the rows that a task reads together."""
    def count(rows: pd.DataFrame) -> np.ndarray:
        codes = {c: np.unique(rows[c].to_numpy(), return_inverse=True)[1] for c in rows.columns}
        found = []
        for x, y in pairs:
            known = rows[x].to_numpy() != 0
            width = int(codes[y].max()) + 1
            both, n = np.unique(codes[x][known].astype(np.int64) * width + codes[y][known], return_counts=True)
            starts = np.unique(both // width, return_index=True)[1]
            found.append((n.sum(), n.sum() - np.maximum.reduceat(n, starts).sum() if len(n) else 0))
        return np.array(found, dtype=np.int64)

    def count_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, waiting = np.zeros((len(pairs), 2), dtype=np.int64), []
        for frame in frames:
            waiting.append(frame)
            if sum(map(len, waiting)) >= ROWS_TOGETHER:
                total += count(pd.concat(waiting))
                waiting = []
        if sum(map(len, waiting)):
            total += count(pd.concat(waiting))
        yield pd.DataFrame({"pair": np.arange(len(pairs)), "rows": total[:, 0], "exceptions": total[:, 1]})

    return count_all


def possible_pairs(tables: Mapping[str, DataFrame], pairs: Mapping[str, Sequence[tuple[str, str]]], percent: int) -> dict[str, list[tuple[str, str]]]:
    """The ``pairs`` that aren't proved to have more than ``percent`` hundredths of exceptions.

    Removing all exceptions of a table also removes those of each part of it. So the exceptions
    of separate parts add up to no more than those of the table. The first parts are the rows that a
    task reads together, which needs no shuffle and rules out pairs whose determinant has frequent
    values. For determinants with rare ones, the rows of each value are brought together; a value
    with more than one dependent value has at least one exception.
    """
    def too_many(exceptions: int, rows: int) -> bool:
        return (exceptions - SPARE_EXCEPTIONS) * 100 > rows * percent

    hashed = {name: _hashed_rows(tables[name], sorted({c for pair in own for c in pair})).checkpoint() for name, own in pairs.items()}
    parts = [
        hashed[name].mapInPandas(_least_exceptions(own), "pair long, rows long, exceptions long").withColumn("table_name", F.lit(name))
        for name, own in pairs.items()
    ]
    left: dict[tuple[str, str], list[str]] = {}
    for r in reduce(DataFrame.union, parts).groupBy("table_name", "pair").agg(F.sum("rows").alias("rows"), F.sum("exceptions").alias("exceptions")).collect():
        if not too_many(r["exceptions"], r["rows"]):
            x, y = pairs[r["table_name"]][r["pair"]]
            left.setdefault((r["table_name"], x), []).append(y)
    if not left:
        return {}
    by_value = []
    for (name, x), ys in left.items():
        ends = [f(F.col(f"`{y}`")).alias(f"{end}{i}") for i, y in enumerate(ys) for end, f in (("min", F.min), ("max", F.max))]
        values = hashed[name].where(F.col(f"`{x}`") != 0).groupBy(F.col(f"`{x}`").alias("x")).agg(F.count(F.lit(1)).alias("n"), *ends).where("n > 1")
        several = F.array(*[F.count_if(F.col(f"min{i}") != F.col(f"max{i}")) for i in range(len(ys))])
        by_value.append(values.agg(F.sum("n").alias("rows"), several.alias("exceptions")).select(F.lit(name).alias("table_name"), F.lit(x).alias("x"), "rows", "exceptions"))
    found: dict[str, list[tuple[str, str]]] = {}
    for r in reduce(DataFrame.union, by_value).where("rows > 0").collect():
        for y, exceptions in zip(left[r["table_name"], r["x"]], r["exceptions"]):
            if not too_many(exceptions, r["rows"]):
                found.setdefault(r["table_name"], []).append((r["x"], y))
    return found


def find_dependencies(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], percent: int = 5) -> DataFrame:
    """Pairs of columns outside the ``keys`` where one value of the first goes with one value of the second.

    Returns table_name, determinant, dependent, row_count, exceptions, baseline. Repeated rows
    count once and NULL is a dependent value like any other. Only rows whose determinant occurs
    at least twice count. ``exceptions`` are the fewest rows to remove until each determinant
    has a single dependent value, ``baseline`` the fewest until all rows have the same one. A
    pair is returned with at most ``percent`` hundredths of exceptions that are also fewer than
    half of the baseline.

    Pairs that can't hold are left out first, see ``possible_pairs``. The others are counted
    together, from one scan of each table. Equal values are summed up before they are shuffled,
    so that a value on very many rows is no burden to one task.
    """
    ensure_checkpoint_dir(next(iter(tables.values())).sparkSession)
    columns = {name: [c for c in df.columns if c not in keys.get(name, ())] for name, df in tables.items()}
    pairs = {name: [(x, y) for x in own for y in own if x != y] for name, own in columns.items()}
    pairs = possible_pairs(tables, {name: own for name, own in pairs.items() if own}, percent)
    if not pairs:
        return next(iter(tables.values())).sparkSession.createDataFrame([], NO_DEPENDENCIES)
    counts = _column_pairs(tables, pairs).groupBy(*PAIR, "x", "y").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    per_value = counts.groupBy(*PAIR, "x").agg(F.sum("n").alias("rows"), F.max("n").alias("most"), F.min("y").alias("y"))
    totals = per_value.where("rows > 1").groupBy(*PAIR).agg(F.sum("rows").alias("row_count"), F.sum(F.col("rows") - F.col("most")).alias("exceptions"))
    # Rows by dependent value, less those whose determinant occurs only once.
    single = per_value.where("rows = 1").select(*PAIR, "y", F.lit(-1).cast("long").alias("n"))
    common = counts.select(*PAIR, "y", "n").unionByName(single).groupBy(*PAIR, "y").agg(F.sum("n").alias("n")).groupBy(*PAIR).agg(F.max("n").alias("common"))
    return (
        totals.join(common, PAIR).withColumn("baseline", F.col("row_count") - F.col("common"))
        .where((F.col("exceptions") * 100 <= F.col("row_count") * percent) & (F.col("exceptions") * 2 < F.col("baseline")))
        .select(*PAIR, "row_count", "exceptions", "baseline")
    )


def breaking_rows(tables: Mapping[str, DataFrame], dependencies: DataFrame) -> DataFrame:
    """The rows to remove so that every one of the ``dependencies`` holds, as many as its exceptions.

    Returns table_name, determinant, dependent and the whole row as JSON. Of each determinant
    value, the rows with its most frequent dependent value stay; of equally frequent ones, those
    with the value that sorts first, NULL before others. ``dependencies`` is as
    ``find_dependencies`` returns it: at most one row per pair of columns.
    """
    pairs: dict[str, list[tuple[str, str]]] = {}
    for d in dependencies.where("exceptions > 0").select(*PAIR).collect():
        pairs.setdefault(d["table_name"], []).append((d["determinant"], d["dependent"]))
    if not pairs:
        return dependencies.limit(0).select(*PAIR, F.lit(None).cast("string").alias("row"))
    ensure_checkpoint_dir(dependencies.sparkSession)
    counts = _column_pairs(tables, pairs).groupBy(*PAIR, "x", "y").agg(F.count(F.lit(1)).alias("n"))
    # NULL gets a text of its own, since it takes part as a value.
    y = F.coalesce("y", F.lit(""))
    kept = (
        counts.groupBy(*PAIR, "x").agg(F.min(F.struct((-F.col("n")).alias("order"), y.alias("y"))).alias("first"), F.count(F.lit(1)).alias("values"))
        .where("values > 1").select(*PAIR, "x", F.col("first.y").alias("kept")).checkpoint()
    )
    if kept.count() <= MOST_SENT_VALUES:
        kept = F.broadcast(kept)
    return _column_pairs(tables, pairs, "row").join(kept, [*PAIR, "x"]).where(y != F.col("kept")).select(*PAIR, "row")
