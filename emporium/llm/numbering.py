"""Gapless numbers within groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.workspace import ensure_checkpoint_dir


def number_within(rows: DataFrame, group: str, into: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, into column ``into``.

    The rows are checkpointed first, so that their partitions stay the same when a task
    runs again. Each partition numbers its own rows of a group; the counts of the earlier
    partitions are then added. A group of any size is thus spread over all its partitions.
    NULL is a group of its own.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.checkpoint().withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    own = Window.partitionBy("_part", group).orderBy("_row")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("_part", group).count()
        .withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .select(F.col("_part").alias("_p"), F.col(group).alias("_g"), "_before")
    )
    numbered = placed.withColumn("_own", F.row_number().over(own))
    same = (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g"))
    return (
        numbered.join(before, same)
        .withColumn(into, (F.col("_own") - 1 + F.col("_before")).cast("long"))
        .drop("_part", "_row", "_own", "_p", "_g", "_before")
    )
