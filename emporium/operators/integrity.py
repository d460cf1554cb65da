"""Integrity and data-quality audits: keys, references, checks, lengths, cardinality.

Every rule comes from ``emporium.schemas``. Counting follows SQL constraint
semantics: a check is broken only when its predicate is false (NULL passes) and
a reference only by a non-NULL value that no parent row carries. Row-level
checks and length limits of one table are all counted in a single scan of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import distinct_rows, distinct_rows_keeping, seconds_between
from emporium.schemas import (
    CHECK_RULES,
    FOREIGN_KEYS,
    NUMERIC_CHECKS,
    ORDER_STATUSES,
    PRIMARY_KEYS,
    STRING_LIMITS,
    ForeignKey,
)
from emporium.workspace import ensure_checkpoint_dir


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def too_long(column: str, limit: int) -> Column:
    """True when the value, with trailing spaces dropped, has more than ``limit`` characters."""
    return F.length(F.rtrim(F.col(column))) > F.lit(limit)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values carried by more than one row: keys..., cnt."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups with a NULL part or more than one row: keys..., cnt (NULL parts group together)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(any_null | (F.col("cnt") > 1))
    )


def duplicate_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids on more than one row, with row count and distinct non-NULL orders."""
    return (
        reviews.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("cnt"), F.count_distinct("order_id").alias("orders"))
        .where(F.col("cnt") > 1)
    )


def missing_references(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Non-NULL child values no parent row carries, with the number of child rows holding each.

    Child values are counted first, so the anti join sees each value once.
    """
    values = (
        child.select(F.col(fk.child_column).alias("missing_value"))
        .where(F.col("missing_value").isNotNull())
        .groupBy("missing_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(fk.parent_column).alias("missing_value"))
    return values.join(parents, "missing_value", "left_anti")


def foreign_key_violations(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    parents = parent.select(F.col(fk.parent_column).alias("_parent_key"))
    return child.where(F.col(fk.child_column).isNotNull()).join(
        parents, F.col(fk.child_column) == F.col("_parent_key"), "left_anti"
    )


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """constraint_name, child_table, missing_value, rows for all nine references."""
    return union_all(
        missing_references(tables[fk.child], tables[fk.parent], fk).select(
            F.lit(fk.name).alias("constraint_name"),
            F.lit(fk.child).alias("child_table"),
            "missing_value",
            "rows",
        )
        for fk in FOREIGN_KEYS
    )


def check_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking the seven numeric checks, counted per rule and row key."""
    frames = []
    for rule in NUMERIC_CHECKS:
        keys = list(rule.key_columns)
        key_2 = F.col(keys[1]).cast("int") if len(keys) > 1 else F.lit(None).cast("int")
        frames.append(
            tables[rule.table]
            .where(rule.violated())
            .select(F.col(keys[0]).alias("key_1"), key_2.alias("key_2"))
            .groupBy("key_1", "key_2")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(rule.name).alias("constraint_name"),
                F.lit(rule.table).alias("table_name"),
                "key_1",
                "key_2",
                "rows",
            )
        )
    return union_all(frames)


def domain_violations(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Rows whose non-NULL value is not exactly one of ``allowed``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))


def order_status_violations(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, order_status) pairs whose status is not one of the eight allowed."""
    return domain_violations(orders.select("order_id", "order_status"), "order_status", ORDER_STATUSES).dropDuplicates()


def length_violations(df: DataFrame, table: str) -> DataFrame:
    """table_name, column_name, value, rows for values over their column's declared length.

    One scan of the table: each row yields a (column, value) pair per over-long
    column, and the pairs are counted.
    """
    limits = STRING_LIMITS[table]
    pairs = F.array(*[
        F.when(too_long(c, n), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, n in limits.items()
    ])
    return (
        df.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
    )


def string_length_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(length_violations(tables[t], t) for t in STRING_LIMITS)


def order_child_counts(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per distinct stored order_id: distinct item rows, distinct payment rows, distinct review ids.

    Each child is reduced to one row per order before the joins, so the joins are
    one-to-one on order_id and share its hash partitioning.
    """
    keys = orders.select("order_id").distinct()
    item_lines = distinct_rows_keeping(items, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("item_lines"))
    payment_rows = distinct_rows_keeping(payments, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_rows"))
    review_ids = reviews.groupBy("order_id").agg(F.count_distinct("review_id").alias("reviews"))
    return (
        keys.join(item_lines, "order_id", "left")
        .join(payment_rows, "order_id", "left")
        .join(review_ids, "order_id", "left")
        .select(
            "order_id",
            F.coalesce("item_lines", F.lit(0)).cast("long").alias("item_lines"),
            F.coalesce("payment_rows", F.lit(0)).cast("long").alias("payment_rows"),
            F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        )
    )


def cardinality_violations(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders with no item, no payment, or more than one review."""
    counts = order_child_counts(orders, items, payments, reviews)
    return counts.where((F.col("item_lines") == 0) | (F.col("payment_rows") == 0) | (F.col("reviews") > 1))


# Lifecycle steps that must not go backwards: (kind, later step, earlier step).
TIMELINE_RULES: tuple[tuple[str, str, str], ...] = (
    ("approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("carrier_before_approval", "order_delivered_carrier_date", "order_approved_at"),
    ("delivered_before_approval", "order_delivered_customer_date", "order_approved_at"),
    ("delivered_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
)


def timeline_anomalies(orders: DataFrame) -> DataFrame:
    """order_id, anomaly, gap_seconds for each later step that happened strictly earlier."""
    cols = {c for _, a, b in TIMELINE_RULES for c in (a, b)}
    found = F.array(*[
        F.when(
            F.col(later) < F.col(earlier),
            F.struct(
                F.lit(kind).alias("anomaly"),
                seconds_between(earlier, later).cast("long").alias("gap_seconds"),
            ),
        )
        for kind, later, earlier in TIMELINE_RULES
    ])
    return (
        distinct_rows(orders.select("order_id", *sorted(cols)))
        .select("order_id", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("a"))
        .select("order_id", "a.anomaly", "a.gap_seconds")
    )


# ---------------------------------------------------------------- rule counts


def _rule_rows(counts: DataFrame, table: str, names: list[str]) -> DataFrame:
    """Turn a one-row frame of per-rule counts into (table_name, rule_name, violations) rows."""
    entries = F.array(*[
        F.struct(F.lit(n).alias("rule_name"), F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("long").alias("violations"))
        for n in names
    ])
    return counts.select(F.explode(entries).alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule_name", "r.violations"
    )


def row_rule_counts(df: DataFrame, table: str) -> DataFrame:
    """All check and length rules of one table, counted in one scan."""
    exprs, names = [], []
    for rule in CHECK_RULES:
        if rule.table == table:
            exprs.append(F.count_if(rule.violated()).alias(rule.name))
            names.append(rule.name)
    for c, n in STRING_LIMITS.get(table, {}).items():
        name = f"len_{table}_{c}"
        exprs.append(F.count_if(F.coalesce(too_long(c, n), F.lit(False))).alias(name))
        names.append(name)
    return _rule_rows(df.agg(*exprs), table, names)


def key_violation_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, one column ``violations``: rows whose key has a NULL part or is shared."""
    return primary_key_violations(df, keys).agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("violations")
    )


def reference_violation_count(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """One row, one column ``violations``: child rows with a missing non-NULL reference."""
    return missing_references(child, parent, fk).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations")
    )


def key_facts(df: DataFrame, table: str) -> DataFrame:
    """parent, key, child, part: every value of a row that names a row of ``parent``, from one scan.

    A table's own key names its own row. Rows that belong to an order also carry the ``part`` of their
    key that tells them apart within it.
    """
    keys = PRIMARY_KEYS[table]
    named = [(table, keys[0], None)] if len(keys) == 1 else []
    named += [(fk.parent, fk.child_column, keys[-1] if fk.parent == "store_orders" else None)
              for fk in FOREIGN_KEYS if fk.child == table]
    facts = F.array(*[
        F.struct(F.lit(parent).alias("parent"), F.col(key).cast("string").alias("key"),
                 (F.col(part) if part else F.lit(None)).cast("string").alias("part"))
        for parent, key, part in named
    ])
    return df.select(F.explode(facts).alias("f"), F.lit(table).alias("child")).select("f.*", "child")


def key_rule_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, rule_name, violations of all keys, references and counts of an order's rows.

    Equal facts are counted first, partly before the shuffle, so that a seller or product with many
    items is one row afterwards. All rules that concern one parent row are then judged together.
    """
    facts = union_all(key_facts(tables[t], t) for t in PRIMARY_KEYS)
    counted = facts.groupBy("parent", "key", "child", "part").agg(F.count(F.lit(1)).alias("rows"))
    known = F.col("key").isNotNull()
    per_key: list[Column] = []
    rules: list[tuple[str, str, Column]] = []
    for table, keys in PRIMARY_KEYS.items():
        parent = table if len(keys) == 1 else "store_orders"
        own = (F.col("parent") == parent) & (F.col("child") == table)
        broken = ~known | (F.col("rows") > 1)
        if len(keys) > 1:
            broken = broken | F.col("part").isNull()
        per_key.append(F.sum(F.when(own & broken, F.col("rows"))).alias(f"pk_{table}"))
        rules.append((table, f"pk_{table}", F.col(f"pk_{table}")))
    for child in PRIMARY_KEYS:
        per_key.append(F.coalesce(F.sum(F.when(F.col("child") == child, F.col("rows"))), F.lit(0)).alias(f"rows_{child}"))
    several = (F.col("child") == "order_reviews") & F.col("part").isNotNull()
    per_key.append(F.count_if(several).alias("reviews"))

    def parent_rows(parent: str) -> Column:
        return F.when(F.col("parent") == parent, F.col(f"rows_{parent}"))

    for fk in FOREIGN_KEYS:
        missing = known & (parent_rows(fk.parent) == 0)
        rules.append((fk.child, fk.name, F.when(missing, F.col(f"rows_{fk.child}"))))
    order = parent_rows("store_orders") > 0
    for rule, broken in (
        ("orders_without_items", ~known | (F.col("rows_order_items") == 0)),
        ("orders_without_payments", ~known | (F.col("rows_order_payments") == 0)),
        ("orders_with_several_reviews", known & (F.col("reviews") > 1)),
    ):
        rules.append(("store_orders", rule, F.when(order & broken, F.lit(1))))
    totals = counted.groupBy("parent", "key").agg(*per_key).agg(*[F.sum(v).alias(rule) for _, rule, v in rules])
    rows = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"),
                 F.coalesce(F.col(rule), F.lit(0)).cast("long").alias("violations"))
        for table, rule, _ in rules
    ])
    return totals.select(F.inline(rows))


def integrity_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, rule_name, violations for every key, reference, check, length and cardinality rule.

    Each table is read twice: once for the rules on single rows, once for those on keys.
    An order without an id counts as one without items and payments.
    """
    return union_all([key_rule_counts(tables), *[row_rule_counts(tables[t], t) for t in PRIMARY_KEYS]])


# ------------------------------------------------------------ rule adoption

# Rules whose adoption is guarded: when existing rows break them they are skipped
# with a notice instead of failing.
GUARDED_RULES = frozenset({"pk_geolocation"} | {r.name for r in CHECK_RULES if r.guarded})

ADOPTABLE_RULES: tuple[str, ...] = (
    ("pk_geolocation",) + tuple(fk.name for fk in FOREIGN_KEYS) + tuple(r.name for r in CHECK_RULES)
)


def adoption_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, constraint_name, violations for the eighteen adoptable rules."""
    frames = [
        key_violation_count(tables["geolocation"], ["geolocation_zip_code_prefix"]).select(
            F.lit("geolocation").alias("table_name"), F.lit("pk_geolocation").alias("constraint_name"), "violations"
        )
    ]
    for fk in FOREIGN_KEYS:
        frames.append(
            reference_violation_count(tables[fk.child], tables[fk.parent], fk).select(
                F.lit(fk.child).alias("table_name"), F.lit(fk.name).alias("constraint_name"), "violations"
            )
        )
    by_table: dict[str, list] = {}
    for rule in CHECK_RULES:
        by_table.setdefault(rule.table, []).append(rule)
    for table, rules in by_table.items():
        counts = tables[table].agg(*[F.count_if(r.violated()).alias(r.name) for r in rules])
        frames.append(
            _rule_rows(counts, table, [r.name for r in rules]).withColumnRenamed("rule_name", "constraint_name")
        )
    return union_all(frames)


def adopt_constraints(tables: Mapping[str, DataFrame], in_force: Iterable[str] = ()) -> DataFrame:
    """table_name, constraint_name, violations, status for each rule.

    status: already_present when in force; skipped_violations for a guarded
    rule that existing rows break; skipped_dependency for a zip reference while
    the zip key is neither present nor adopted; failed for any other broken
    rule; adopted otherwise. The zip-key decision is joined back to the zip
    references; the tables are read once for both.
    """
    present = sorted(set(in_force))
    # Eighteen rows, used twice below.
    ensure_checkpoint_dir(tables["geolocation"].sparkSession)
    v = adoption_violations(tables).checkpoint()
    status_of = (
        F.when(F.col("constraint_name").isin(present) if present else F.lit(False), F.lit("already_present"))
        .when((F.col("violations") > 0) & F.col("constraint_name").isin(sorted(GUARDED_RULES)), F.lit("skipped_violations"))
        .when(F.col("requires").isNotNull() & ~F.col("requirement_holds"), F.lit("skipped_dependency"))
        .when(F.col("violations") > 0, F.lit("failed"))
        .otherwise(F.lit("adopted"))
    )
    requires = F.create_map(*[x for fk in FOREIGN_KEYS if fk.requires for x in (F.lit(fk.name), F.lit(fk.requires))])
    own = v.withColumn("requires", requires[F.col("constraint_name")])
    first_pass = own.withColumn("requirement_holds", F.lit(True)).withColumn("status", status_of)
    holds = first_pass.select(
        F.col("constraint_name").alias("requires"),
        F.col("status").isin("already_present", "adopted").alias("requirement_holds"),
    )
    return (
        own.join(holds, "requires", "left")
        .withColumn("requirement_holds", F.coalesce("requirement_holds", F.lit(False)))
        .withColumn("status", status_of)
        .select("table_name", "constraint_name", "violations", "status")
    )
