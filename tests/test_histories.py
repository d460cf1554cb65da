"""A stored table shows the latest known rows, in whatever order deliveries arrive."""

import itertools

import pytest

from emporium.sources import histories
from emporium.sources.table_sets import committed_paths

SCHEMA = "key string, known int, value string"
DELIVERIES = [[("a", 1, "x"), ("b", 1, None)], [("a", 3, None), ("a", 2, "w"), (None, 9, "n")], [("b", 2, "y"), ("c", 2, "z"), ("c", 2, "z")]]
LATEST = [("a", 3, None), ("b", 2, "y"), ("c", 2, "z")]


def latest(spark, root):
    return sorted(map(tuple, histories.current_rows(spark, root, "things", "key", "known").collect()))


def test_any_order_repeats_and_folding(spark, tmp_path):
    for number, order in enumerate(itertools.permutations(DELIVERIES)):
        root = str(tmp_path / str(number))
        for rows in order:
            histories.apply_delivery(spark, root, "things", spark.createDataFrame(rows, SCHEMA), "key", "known")
        assert latest(spark, root) == LATEST
    before = committed_paths(spark, root)
    assert not any(histories.apply_delivery(spark, root, "things", spark.createDataFrame(rows, SCHEMA), "key", "known") for rows in DELIVERIES)
    assert committed_paths(spark, root) == before
    histories.fold(spark, root, "things", "key", "known")
    assert latest(spark, root) == LATEST and len(committed_paths(spark, root)["things"]) == 1


def test_a_failed_delivery_leaves_the_table_as_it_was(spark, tmp_path):
    root = str(tmp_path)
    histories.apply_delivery(spark, root, "things", spark.createDataFrame(DELIVERIES[0], SCHEMA), "key", "known")
    before = latest(spark, root)
    broken = spark.createDataFrame(DELIVERIES[2], SCHEMA).selectExpr("key", "known", "raise_error('lost') AS value")
    with pytest.raises(Exception, match="lost"):
        histories.apply_delivery(spark, root, "things", broken, "key", "known")
    assert latest(spark, root) == before
