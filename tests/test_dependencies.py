"""Column dependencies equal those counted row by row."""

import json
from collections import Counter, defaultdict

import pytest

from emporium.operators.dependencies import breaking_rows, find_dependencies, possible_pairs
from emporium.plans.integrity import ROW_NAMES, all_tables, column_dependencies


def plainly(tables, keys, percent=5):
    found = {}
    for name, df in tables.items():
        rows = set(map(tuple, df.collect()))
        own = [i for i, c in enumerate(df.columns) if c not in keys.get(name, ())]
        for x in own:
            groups = defaultdict(Counter)
            for row in rows:
                if row[x] is not None:
                    groups[row[x]][row] += 1
            kept = [list(g) for g in groups.values() if len(g) > 1]
            total = sum(map(len, kept))
            for y in own:
                if x == y or not total:
                    continue
                exceptions = sum(len(g) - max(Counter(r[y] for r in g).values()) for g in kept)
                baseline = total - max(Counter(r[y] for g in kept for r in g).values())
                if exceptions * 100 <= total * percent and exceptions * 2 < baseline:
                    found[name, df.columns[x], df.columns[y]] = (total, exceptions, baseline)
    return found


def as_dict(df):
    return {tuple(r[:3]): tuple(r[3:]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_same_as_counting_row_by_row(spark, folder, request, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    found = as_dict(column_dependencies(spark, tables_dir, str(tmp_path / "out")))
    assert found == plainly(all_tables(spark, tables_dir), ROW_NAMES)
    written = Counter(tuple(r[:3]) for r in spark.read.parquet(str(tmp_path / "out" / "exceptions")).collect())
    assert written == {pair: counts[1] for pair, counts in found.items() if counts[1]}


def test_finds_a_planted_rule_and_the_row_that_breaks_it(spark):
    long = "street " * 100
    rows = [(i, f"zip{i % 10}", f"{long}{i % 10}" if i % 10 else None, i % 7) for i in range(100)]
    rows[42] = (42, "zip2", "elsewhere", 0)
    tables = {"places": spark.createDataFrame(rows + rows[:50], "id int, zip string, street string, other int")}
    found = find_dependencies(tables, {"places": ["id"]})
    assert as_dict(found) == plainly(tables, {"places": ["id"]})
    assert ("places", "zip", "street") in as_dict(found)
    broken = breaking_rows(tables, found).where("determinant = 'zip'").collect()
    assert [json.loads(r["row"])["id"] for r in broken] == [42]


def test_only_pairs_near_a_rule_are_counted(spark):
    # zip determines city; status has frequent values, moment occurs two or three times each.
    rows = [(i, f"zip{i % 50}", f"city{i % 50 // 5}", i * i % 7, (i * 7919) % 2000) for i in range(5000)]
    tables = {"places": spark.createDataFrame(rows + rows[:500], "id int, zip string, city string, status int, moment int")}
    columns = ["zip", "city", "status", "moment"]
    pairs = {"places": [(x, y) for x in columns for y in columns if x != y]}
    left = possible_pairs(tables, pairs, 5)["places"]
    assert ("zip", "city") in left
    assert {pair for pair in left if "status" in pair} == set()
    assert as_dict(find_dependencies(tables, {"places": ["id"]})) == plainly(tables, {"places": ["id"]})


def test_empty_tables(spark):
    tables = {"places": spark.createDataFrame([], "zip string, city string")}
    found = find_dependencies(tables, {})
    assert found.count() == 0 and breaking_rows(tables, found).count() == 0
