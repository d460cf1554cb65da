"""Global ranking without a single-partition window.

A window with no PARTITION BY sorts all rows in one task. Here rows are range
partitioned on the ordering columns (so partition i holds only keys below those
of partition i+1), numbered inside each partition, and shifted by the row
counts of the partitions before it; only those counts, one row per partition,
are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.workspace import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` (which must end with a unique key), computed in parallel."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ensure_checkpoint_dir(df.sparkSession)
    # Range bounds come from a sample, so the partition assignment is materialized
    # once; the numbering and the partition sizes must both see that same one.
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return local.join(offsets, "_pid").withColumn(name, F.col("_offset") + F.col("_local")).drop(
        "_pid", "_local", "_offset"
    )


def equal_groups(position: Column, total: Column, groups: int) -> Column:
    """Group (1..groups) of a 1-based position when ``total`` rows are cut into consecutive groups
    whose sizes differ by at most one, the larger groups first (as SQL NTILE does)."""
    base = F.floor(total / groups)
    extra = total - base * groups
    head = extra * (base + 1)
    return F.when(
        position <= head, F.floor((position - 1) / (base + 1)) + 1
    ).otherwise(extra + F.floor((position - 1 - head) / F.greatest(base, F.lit(1))) + 1).cast("int")
