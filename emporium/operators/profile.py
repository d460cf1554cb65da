"""Column profiles: row count and, per column, nulls, distinct values, minimum and maximum.

One aggregate pass per table computes every column's figures, with a theta sketch
for the distinct values. Only the profile itself, one row per column, is brought to
the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.columns import distinct_estimate

# Up to 2**14 distinct values are counted exactly, more within about 1 %.
SKETCH_LOG_SIZE = 14

PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("min_value", T.StringType()),
    T.StructField("max_value", T.StringType()),
])


def _as_text(col, dtype: T.DataType):
    """A value as text that parses back to it; timestamps as 'yyyy-MM-dd HH:mm:ss' plus any fraction."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        full = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.regexp_replace(F.regexp_replace(full, r"0+$", ""), r"\.$", "")
    return col.cast("string")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column of ``df``: row_count, null_count, estimated distinct_count, min_value, max_value."""
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        exprs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            distinct_estimate(c, SKETCH_LOG_SIZE).alias(f"d{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("null_count"),
            F.col(f"d{i}").cast("long").alias("distinct_count"),
            _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
            _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
        )
        for i, f in enumerate(fields)
    ])
    return df.agg(*exprs).select(F.col("_rows").alias("row_count"), F.explode(entries).alias("p")).select(
        F.lit(table).alias("table_name"), "p.column_name", F.col("row_count").cast("long"),
        "p.null_count", "p.distinct_count", "p.min_value", "p.max_value",
    )


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profiles of several tables in one report.

    Tables are profiled one at a time: each pass is one wide aggregate, and
    running them one after another keeps the generated code and the aggregation
    buffers of only one table in memory at once.
    """
    rows = [tuple(r) for name, df in tables.items() for r in column_profile(df, name).collect()]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
