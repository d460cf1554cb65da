import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import toxicity


def test_held_out_documents_are_judged_well(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.xxhash64("doc_id") % 4 == 0
    texts, toxic = toxicity.labelled_sample(docs, labels.filter(~held_out))
    model = toxicity.fit(texts, toxic=toxic)
    rows = toxicity.score_documents(docs, model).join(labels.filter(held_out).select("doc_id", F.col("toxic").alias("flag")), "doc_id").collect()
    caught = [r["toxic"] for r in rows if r["flag"] == 1]
    wrong = [r["toxic"] for r in rows if r["flag"] == 0]
    assert np.mean(caught) > 0.85 and np.mean(wrong) < 0.01


def test_toxic_text_inside_long_clean_one_is_found(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.xxhash64("doc_id") % 4 == 0
    texts, toxic = toxicity.labelled_sample(docs, labels.filter(~held_out))
    model = toxicity.fit(texts, toxic=toxic)
    texts, toxic = toxicity.labelled_sample(docs, labels.filter(held_out))
    clean, rude = ([t for t, flag in zip(texts, toxic) if flag == kind] for kind in (0, 1))
    long_clean = ["\n".join(clean[i:i + 30]) for i in range(0, len(clean) - 29, 15)]
    hidden = ["\n".join([*clean[i:i + 15], text, *clean[i + 15:i + 30]]) for i, text in enumerate(rude)]
    rows = [(kind, text) for kind, group in enumerate((long_clean, rude, hidden)) for text in group]
    judged = toxicity.score_documents(spark.createDataFrame(rows, "kind int, text string"), model)
    flagged = {r["kind"]: r["share"] for r in judged.groupBy("kind").agg(F.avg(F.col("toxic").cast("int")).alias("share")).collect()}
    assert flagged[0] < 0.1 and flagged[2] > 0.85 and flagged[2] > 0.95 * flagged[1]


def test_severity_grows_with_ordered_grades():
    # Word lists made up for this test.
    rng = np.random.default_rng(3)
    plain, rude = [f"word{chr(97 + i)}" for i in range(20)], ["grumbly", "snarky", "vicious"]
    grades = rng.integers(0, 4, 900)
    texts = [" ".join([*rng.choice(plain, 12), *rude[:g]]) for g in grades]
    model = toxicity.fit(texts[:700], grades[:700])
    odds = model.grade_probabilities(toxicity.scores(model, texts[700:]))
    assert list(model.cuts) == sorted(model.cuts) and len(model.cuts) == 3
    assert np.allclose(odds.sum(axis=1), 1)
    assert np.abs(odds @ np.arange(4) - grades[700:]).mean() < 0.3


def test_odd_texts_and_samples(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "word " * 50000, "x"), (2, "", "x")], "doc_id long, text string, severity string")
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    texts, toxic = toxicity.labelled_sample(docs, empty)
    scored = toxicity.score_documents(docs, toxicity.fit(texts, toxic=toxic))
    assert [r["toxic"] for r in scored.collect()] == [False] * 4
    one_kind = toxicity.fit(["a b c"] * 9, toxic=np.ones(9))
    assert toxicity.score_documents(docs.limit(0), one_kind).count() == 0
    assert one_kind.grade_probabilities(toxicity.scores(one_kind, ["a b c"]))[0, 1] > 0.5


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    now, before = docs, {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, sf001).checkpoint()
        ids = [r["doc_id"] for r in now.collect()]
        assert now.dtypes == docs.dtypes, name
        assert len(ids) == len(set(ids)) and set(ids) <= before and len(ids) > 0.8 * len(before)
        before = set(ids)
    packed = corpus_pipeline.STAGES[-1][1](spark, now, sf001)
    assert {r["doc_id"] for r in packed.collect()} == before
    assert not now.filter(F.regexp_like("text", F.lit(r"\+1 \(\d{3}\) 555-\d{4}"))).count()


def test_stages_take_odd_documents(spark, sf001):
    # Rows made up for this test: NULLs in every column, repeats and an extra column.
    rows = [(None, None, None, None, None, 1), (5, "a b c", "en", "s", 5, None), (5, "a b c", "en", "s", 5, None), (6, "x " * 60000, "en", None, None, 2)]
    for docs in (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, text_hash int"),):
        for case in (docs, docs.limit(0)):
            now = case
            for _, stage in corpus_pipeline.STAGES:
                now = stage(spark, now, sf001).checkpoint()
            assert now.select("doc_id").distinct().count() == case.select("doc_id").distinct().count()
