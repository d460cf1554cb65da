"""Differences between two deliveries of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import row_digest


def compare_tables(old: DataFrame, new: DataFrame, row_id: str, line: str | None = None) -> DataFrame:
    """Groups of rows that differ between ``old`` and ``new``, which have the same columns.

    Rows are grouped by ``row_id`` and ``line``. Copies count, row order doesn't, and NULL equals
    NULL. Returns row_id, line, change (inserted, deleted or changed), old_rows, new_rows and the
    sorted ``changed_columns`` whose distinct values differ, empty unless the group is in both.
    No group is gathered in one place: rows are counted by digest, and only groups that differ
    are compared column by column.
    """
    keys = [F.col(row_id).alias("row_id"), (F.col(line) if line else F.lit(None)).cast("int").alias("line")]
    columns = old.columns
    sides = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    rows = sides.select(*keys, "is_new", row_digest(old).alias("row"))
    copies = rows.groupBy("row_id", "line", "row").agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    groups = (
        copies.groupBy("row_id", "line")
        .agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
        .where("differs").drop("differs")
        .withColumn("change", F.when(F.col("old_rows") == 0, "inserted").when(F.col("new_rows") == 0, "deleted").otherwise("changed"))
    )

    def same(left: str, right: str) -> Column:
        return F.col(f"{left}.row_id").eqNullSafe(F.col(f"{right}.row_id")) & F.col(f"{left}.line").eqNullSafe(F.col(f"{right}.line"))

    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns]))
    values = (
        sides.select(*keys, "is_new", cells.alias("cell")).alias("v").join(groups.where("change = 'changed'").alias("g"), same("v", "g"), "left_semi")
        .groupBy("row_id", "line", "cell").agg(F.bool_or("is_new").alias("in_new"), F.bool_and("is_new").alias("only_new"))
    )
    changed = values.where(~F.col("in_new") | F.col("only_new")).groupBy("row_id", "line").agg(
        F.array_sort(F.collect_set("cell.name")).alias("changed_columns")
    )
    return groups.alias("g").join(changed.alias("c"), same("g", "c"), "left").select(
        "g.row_id", "g.line", "change", "old_rows", "new_rows",
        F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"),
    )
