"""The similarity join finds the same pairs as comparing every text with every other."""

import itertools
import re

import pytest

from emporium.operators import search
from emporium.operators.search import similar_texts


def grams(text):
    words = [f"  {w} " for w in re.split(r"[\W_]+", text.lower()) if w]
    return {w[i:i + 3] for w in words for i in range(len(w) - 2)}


def alike(texts, percent):
    found = {}
    for a, b in itertools.combinations(sorted({t for t in texts if t}), 2):
        shared, total = len(grams(a) & grams(b)), len(grams(a) | grams(b))
        if shared and shared * 100 >= total * percent:
            found[a, b] = shared / total
    return found


NAMES = ["sao paulo", "sao jose dos campos", "sao jose do rio preto", "santo andre", "rio de janeiro", "campinas", "a", "ab"]


@pytest.mark.parametrize("percent", [30, 60, 100])
def test_same_pairs_as_comparing_all(spark, percent):
    texts = [n[:i] + n[i + 1:] for n in NAMES for i in range(len(n) + 1)]
    texts += ["paulo sao", "sao-paulo", "--", "", None, "aa aa", "aa", "são paulo", "x" * 5000, "x" * 5001] * 2
    found = similar_texts(spark.createDataFrame([(t, 1) for t in texts], "city string, text int"), "city", percent).collect()
    assert len(found) == len({(r.text_a, r.text_b) for r in found})
    assert {(r.text_a, r.text_b): r.similarity for r in found} == pytest.approx(alike(texts, percent))


def test_no_texts_and_no_cross_join(spark):
    empty = similar_texts(spark.createDataFrame([], "city string"), "city")
    assert empty.count() == 0
    assert "CartesianProduct" not in empty._jdf.queryExecution().executedPlan().toString()


def test_same_pairs_from_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "TEXTS_PER_BLOCK", 40)
    texts = [n[:i] + n[i + 1:] for n in NAMES for i in range(len(n) + 1)]
    found = similar_texts(spark.createDataFrame([(t,) for t in texts], "city string"), "city")
    assert found.rdd.getNumPartitions() > 1
    assert {(r.text_a, r.text_b): r.similarity for r in found.collect()} == pytest.approx(alike(texts, 60))
