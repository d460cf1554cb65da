from collections import Counter

from pyspark.sql import functions as F

from emporium.llm import token_rollups as R

SCHEMA = "doc_id long, source string, lang string, deleted boolean, text string"


def held(spark, store):
    return {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in R.totals(spark, store).collect()}


def test_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    store = str(tmp_path)
    n_tokens = F.size(F.split("text", " ")) * F.col("text").isNotNull().cast("int")
    state = {}
    batches = [
        [(1, "a", "en", False, "x y"), (2, "a", "en", None, "x"), (3, "b", None, False, None), (None, "b", "de", False, "q q q"), (2, "a", "en", None, "x")],
        [(1, "b", "en", False, "x y z"), (2, "a", "en", True, None), (77, "a", "en", True, None), (4, None, "en", False, "w")],
        [(None, "b", "de", True, "q"), (1, "b", "en", False, "x")],
    ]
    for i, rows in enumerate(batches):
        changes = spark.createDataFrame(rows, SCHEMA)
        assert R.apply_batch(spark, store, f"b{i}", changes, n_tokens, "words")
        for key, source, lang, deleted, text in rows:
            state.pop(key, None)
            if not deleted:
                state[key] = (source, lang, len(text.split(" ")) if text else 0)
        expected = Counter(), Counter()
        for source, lang, n in state.values():
            expected[0][source, lang] += 1
            expected[1][source, lang] += n
        assert held(spark, store) == {g: (n, expected[1][g]) for g, n in expected[0].items()}
        assert not R.apply_batch(spark, store, f"b{i}", changes, n_tokens, "words")
        assert held(spark, store) == {g: (n, expected[1][g]) for g, n in expected[0].items()}


def test_batch_that_stopped_half_way_is_applied_once(spark, tmp_path):
    store = str(tmp_path)
    changes = spark.createDataFrame([(1, "a", "en", False, "x y")], SCHEMA)
    # What a job leaves behind that is stopped between its tables and its commit.
    changes.select("doc_id").write.parquet(f"{store}/rows/batch=b")
    changes.select("doc_id").write.parquet(f"{store}/totals/batch=b")
    assert held(spark, store) == {}
    assert R.apply_batch(spark, store, "b", changes, F.length("text"), "chars")
    assert R.apply_batch(spark, store, "c", changes.limit(0), F.length("text"), "chars")
    assert held(spark, store) == {("a", "en"): (1, 3)}
