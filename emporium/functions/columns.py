"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never move rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SECONDS_PER_DAY = 86400

# Money and other doubles are summed exactly as decimals and turned back into a
# double at the end, so that a sum does not depend on partitioning or row order.
EXACT_SUM_TYPE = "decimal(38,6)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    """Sum of non-NULL values, NULL if all are NULL, independent of summation order."""
    return F.sum(col_of(c).cast(EXACT_SUM_TYPE)).cast("double")


def exact_sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(exact_sum(c), F.lit(0.0))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact seconds (with microsecond fractions) from ``earlier`` to ``later`` as a decimal.

    Subtracting two timestamps without time zone gives an interval that no
    daylight-saving rule can shift; casting it to decimal gives its seconds.
    """
    return (col_of(later) - col_of(earlier)).cast("decimal(20,6)")


def mean_days(seconds: Column) -> Column:
    """Mean of decimal second spans, in days: exact sum, then divide by count and 86400."""
    return (F.sum(seconds).cast("double") / F.count(seconds)) / F.lit(float(SECONDS_PER_DAY))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Days with fractions from ``earlier`` to ``later`` (a double)."""
    return seconds_between(later, earlier).cast("double") / F.lit(float(SECONDS_PER_DAY))


def rounded_mean_2(total: Column, count: Column) -> Column:
    """Mean total/count rounded half up to two decimals, computed in integers.

    round(total / count, 2) half up equals floor((200 * total + count) / (2 * count)) / 100;
    doing it in integers avoids the binary error of rounding a double.
    """
    num = F.lit(200) * total.cast("long") + count.cast("long")
    den = F.lit(2) * count.cast("long")
    floored = (num - F.pmod(num, den)) / den
    return F.when(count > 0, floored.cast("long").cast("double") / F.lit(100.0))


def month_text(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp's calendar date."""
    return F.date_format(F.to_date(col_of(ts)), "yyyy-MM")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats over the columns the caller kept.

    Callers select only the columns they need first, so the shuffle carries
    those alone. Grouping on all kept columns plans as a hash aggregate with
    map-side combining; deduplicating on key columns only would need ``first()``
    over strings, which falls back to a sort-based aggregate.
    """
    return df.dropDuplicates()


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row. Each value is written with its length, a NULL as such."""
    values = [F.col(f"`{c}`").cast("string") for c in df.columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def distinct_rows_keeping(df: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each distinct whole row.

    Only these columns and a digest are shuffled, not the row's long texts.
    """
    return df.select(*columns, row_digest(df).alias("_row")).dropDuplicates().drop("_row")


def first_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row that sorts first by all its columns (ascending, NULLs last).

    A ``min`` over a struct of (is-NULL flag, value) pairs picks that row. Being an
    ordinary aggregate it combines map-side, so a key carried by a huge number of
    rows never lands whole in one task, unlike a window over the key.
    """
    fields = []
    for c in df.columns:
        fields.append(F.col(c).isNull().alias(f"n_{c}"))
        fields.append(F.col(c).alias(f"v_{c}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return best.select(*[F.col(f"_first.v_{c}").alias(c) for c in df.columns])


def distinct_estimate(c: str | Column, log_size: int = 12) -> Column:
    """Number of distinct non-NULL values by a theta sketch of 2**``log_size`` hashes.

    The sketch keeps every value's hash until it is full, so counts below its size are
    exact; above it they are off by about 1 / sqrt(size). Values are compared as text, with a
    character in front because the sketch leaves out empty strings.
    """
    text = F.concat(F.lit("="), col_of(c).cast("string"))
    return F.round(F.theta_sketch_estimate(F.theta_sketch_agg(text, log_size))).cast("long")
