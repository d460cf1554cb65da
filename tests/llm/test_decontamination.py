from pyspark.sql import functions as F

from emporium.llm import decontamination as D

# Questions and documents invented for this test.
ITEM = "Anna walks 12 km in 3 hours while Ben cycles 40 km in 2 hours, how far apart are Anna and Ben then?"
OTHER = "Clara walks 15 km in 5 hours while David cycles 60 km in 4 hours, how far apart are Clara and David then?"
MIXED = "Clara walks 15 km in 5 hours while Clara cycles 15 km in 5 hours, how far apart are Eve and Finn then?"
BEFORE, AFTER = "so we were told the following thing today. ", " and that is what nobody in the room could answer at all."


def test_exact_and_changed_questions_are_found(spark):
    docs = spark.createDataFrame(
        [(1, BEFORE + ITEM + AFTER, "x"), (2, BEFORE + OTHER + AFTER, "x"), (3, BEFORE + MIXED + AFTER, "x"), (4, BEFORE + AFTER, "x"),
         (5, None, "x"), (6, "", None), (1, BEFORE + ITEM + AFTER, "x"), (2**60 + 1, (OTHER + " ") * 500, "x"), (None, ITEM, "x")],
        "doc_id long, text string, item_id string",
    )
    bench = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, "too short"), (9, None), (None, "")], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["share"], r["exact"]) for r in D.find_leaks(docs, bench).collect()}
    assert found == {1: (7, 1.0, True), 2: (7, 1.0, False), 2**60 + 1: (7, 1.0, False), None: (7, 1.0, True)}
    kept = D.drop_leaks(docs, bench)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6] and kept.columns == docs.columns
    assert D.find_leaks(docs.limit(0), bench).count() == 0
    assert D.drop_leaks(docs, bench.limit(0)).count() == docs.count()


def test_numbers_may_coincide_or_part(spark):
    same = ITEM.replace("2 hours", "3 hours")
    texts = [ITEM.replace("3 hours", "4 hours").replace("2 hours", "4 hours"), OTHER.replace("5 hours", "4 hours"), same.replace("3 hours", "9 hours", 1)]
    docs = spark.createDataFrame([(i, BEFORE + t + AFTER) for i, t in enumerate(texts)], "doc_id int, text string")
    bench = spark.createDataFrame([(7, ITEM), (8, same)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): (r["share"], r["exact"]) for r in D.find_leaks(docs, bench).collect()}
    assert found == {(i, item): (1.0, False) for i in range(3) for item in (7, 8)}


def test_units_may_change_between_word_and_sign(spark):
    item = "A train covers 60 miles in 2 hours at a cost of $5, how far does it get for 20 percent more?"
    texts = [
        "A train covers 90 km in 45 minutes at a cost of 7 dollars, how far does it get for 30% more?",
        "A train covers 1 mile in 50 s at a cost of 8 €, how far does it get for 5 per cent more?",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame([(7, item)], "item_id int, text string")
    assert {r["doc_id"]: (r["share"], r["exact"]) for r in D.find_leaks(docs, bench).collect()} == {0: (1.0, False), 1: (1.0, False)}
    assert D.TOKEN.findall("60 miles per hour, 90 km/h, 3 minutely, 4 5") == ["60 miles per hour", "90 km/h", "3", "minutely", "4", "5"]


def test_one_other_name_costs_only_its_windows(spark):
    long_item = ITEM + " Anna rests while the others go on along the river until the sun is down and the road gets dark."
    changed = long_item.replace("are Anna", "are Eve")
    docs = spark.createDataFrame([(1, changed)], "doc_id int, text string")
    bench = spark.createDataFrame([(7, long_item)], "item_id int, text string")
    assert [0.5 < r["share"] < 1 for r in D.find_leaks(docs, bench).collect()] == [True]


def test_texts_in_one_case_are_found(spark):
    texts = [(BEFORE + ITEM + AFTER).upper(), (BEFORE + ITEM + AFTER).lower(), (BEFORE + AFTER).upper(), ITEM.upper().replace("12 KM", "17 KM")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame([(7, ITEM)], "item_id int, text string")
    found = {r["doc_id"]: (r["share"], r["exact"]) for r in D.find_leaks(docs, bench).collect()}
    assert found == {0: (1.0, True), 1: (1.0, True), 3: (1.0, False)}


def test_passages_of_stored_benchmark(spark, sf001):
    docs, bench = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    items = {r["item_id"]: r["text"] for r in bench.collect() if len(D.TOKEN.findall(r["text"])) >= D.WINDOW}
    verbatim = {(r["doc_id"], i) for r in docs.collect() for i, text in items.items() if text in (r["text"] or "")}
    found = {(r["doc_id"], r["item_id"]) for r in D.find_leaks(docs, bench).filter(F.col("exact")).collect()}
    assert verbatim and verbatim <= found and len(found) <= len(verbatim) * 1.2 + 2


def test_filter_bits_keep_every_hash(spark):
    values = [0, 1, -1, 63, 64, -(2**63), 2**63 - 1, 123456789012345]
    bits = D.hash_filter(spark.createDataFrame([(v,) for v in values], "hash long"))
    places = {v % D.FILTER_BITS for v in values}
    assert {i * 64 + b for i in bits.nonzero()[0].tolist() for b in range(64) if int(bits[i]) >> b & 1} == places


def test_only_leaking_texts_go(spark):
    # Rows without an id, or with a repeated one, are told apart by their text.
    rows = [(None, BEFORE + ITEM + AFTER), (None, BEFORE), (3, ITEM), (3, AFTER), (4, None), (5, "")]
    bench = spark.createDataFrame([(7, ITEM)], "item_id int, text string")
    kept = D.drop_leaks(spark.createDataFrame(rows, "doc_id int, text string"), bench).collect()
    assert {tuple(r) for r in kept} == {rows[1], *rows[3:]} and len(kept) == 4


def test_numbered_tokens_survive_a_full_table(monkeypatch):
    known, small = D.TemplateHashes(), D.TemplateHashes()
    monkeypatch.setattr(D.TemplateHashes, "LIMIT", 3)
    for text in (ITEM, BEFORE, ITEM.upper(), ITEM):
        assert all((a == b).all() for a, b in zip(D.windows_of(text, small)[1:], D.windows_of(text, D.TemplateHashes())[1:]))
    assert len(D.windows_of(ITEM, known)[1])
