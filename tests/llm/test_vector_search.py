import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, score string"


def brute_force(rows, k=5, every=50):
    whole = {}
    for i, v, _ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole.setdefault(i, []).append([math.floor(256 * x) for x in v])
    found = []
    for q, own in whole.items():
        for vector in own if q % every == 0 else []:
            scores = [(-sum(a * b for a, b in zip(vector, other)), i) for i, many in whole.items() if i != q for other in many]
            found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def search(spark, rows, parts=3):
    table = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    return sorted(tuple(r) for r in vector_search.top_inner_products(table, F.col("vec_id") % 50 == 0).collect())


def test_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).round(1).tolist(), "x") for i in range(-60, 300)]
    # Made up for this test: equal vectors, missing parts, a repeated key and shorter vectors.
    rows += [(1000 + i, rows[60][1], None) for i in range(20)]
    rows += [(400, None, None), (450, [1.0, None], None), (500, [float("nan")] * 6, None), (550, [float("inf"), 0.0], None)]
    rows += [(None, [9.0] * 6, None), (600, [], None), (650, [2.0], None), (7, [3.0] * 6, None), (50, [0.5] * 6, None)]
    assert search(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("size", [1.0, 1e4, 1e6])
def test_scores_are_exact_at_any_size(spark, size):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=5) * size).tolist(), None) for i in range(120)]
    assert search(spark, rows) == brute_force(rows)


def test_few_and_no_vectors(spark):
    assert search(spark, []) == []
    assert search(spark, [(50, [1.0], None)]) == []
    assert search(spark, [(50, [1.0], None), (3, [-1.0], None)]) == [(50, 1, 3, -65536)]


def test_many_partitions_are_merged_as_a_tree(spark):
    rows = [(i, [float(i % 17), 1.0], None) for i in range(400)]
    assert search(spark, rows, parts=40) == brute_force(rows)
