import zlib
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from emporium.llm import packing, sharding, tokens

ODD_TEXTS = [None, "", " ", "äöü 漢字 🙂", "a", "a", "word " * 3000]


def odd_documents(spark, extra: str = "shard"):
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(5, "a", "x")] * 2
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra} string")


def test_added_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"))
    rows = sharding.assign_shards(docs, 16).collect()
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    moved = sum(r["grown_shard"] == 16 for r in rows)
    assert 200 < moved < 400
    assert all(220 < n < 410 for n in Counter(r["shard"] for r in rows).values())


def test_slots_have_no_gaps_and_sizes_are_bytes(spark):
    rows = sharding.assign_shards(odd_documents(spark), 3).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    got = {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows}
    raw = [(i if i != 3 else None, (t or "").encode()) for i, t in enumerate(ODD_TEXTS)]
    assert got == {(i, len(b) + 1, zlib.crc32(b)) for i, b in raw}


def test_weights_share_out_keys(spark):
    keys = spark.range(20000)
    shard = sharding.rendezvous_shard(F.col("id"), {0: 1.0, 1: 3.0})
    share = keys.select((shard == 1).cast("int").alias("s")).agg(F.avg("s")).first()[0]
    assert 0.73 < share < 0.77


def test_empty_table_stays_empty(spark):
    none = odd_documents(spark).limit(0)
    assert sharding.assign_shards(none, 4).count() == 0
    assert packing.pack_batches(none, F.length("text")).count() == 0


def padding(histogram, ends):
    return sum(n * (min(e for e in ends if e >= length) - length) for length, n in histogram.items())


def test_buckets_need_the_least_padding():
    histogram = {1: 5, 2: 1, 3: 9, 7: 2, 8: 4, 20: 1, 21: 3, 40: 1}
    for k in (1, 2, 3, 4, 8, 20):
        ends = packing.bucket_lengths(histogram, k)
        assert len(ends) <= k and max(ends) == 40
        below = [n for n in histogram if n != 40]
        best = min(padding(histogram, [*c, 40]) for r in range(min(k, 8)) for c in combinations(below, r))
        assert padding(histogram, ends) == best


def test_batches_hold_every_token_once_within_budget(spark):
    docs = odd_documents(spark, "batch")
    rows = packing.pack_batches(docs, F.length(F.coalesce("text", F.lit(""))), max_length=1000, buckets=3, batch_tokens=3000).collect()
    total = sum(len(t or "") for t in ODD_TEXTS) + 2
    assert sum(r["n_tokens"] for r in rows) == total
    assert all(r["n_tokens"] <= r["bucket_length"] <= 1000 for r in rows)
    batches = Counter((r["bucket_length"], r["batch"]) for r in rows)
    assert all(length * n <= 3000 for (length, _), n in batches.items())
    places = Counter((r["bucket_length"], r["batch"], r["place"]) for r in rows)
    assert max(places.values()) == 1
    long = sorted((r["piece"], r["first_token"]) for r in rows if r["doc_id"] == 6)
    assert long == [(i, 1000 * i) for i in range(15)]


def test_batches_give_back_the_tokens_of_every_text(spark):
    docs = odd_documents(spark, "batch")
    packed = packing.pack_tokens(docs, tokens.token_ids(F.col("text")), max_length=100, buckets=3, batch_tokens=300)
    rows = packed.collect()
    assert packed.columns == [*packing.pack_batches(docs, F.length("text")).columns, "tokens"]
    assert all(len(r["tokens"]) == r["n_tokens"] <= r["bucket_length"] for r in rows)
    assert max(Counter((r["bucket_length"], r["batch"], r["place"]) for r in rows).values()) == 1
    size = Counter((r["bucket_length"], r["batch"]) for r in rows)
    assert all(length * n <= 300 for (length, _), n in size.items())
    with open(tokens.vocabulary_file(), "rb") as file:
        words = tokens.TokenCounter(file.read()).encoder.words
    pieces = {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        pieces.setdefault((r["doc_id"], r["piece"]), []).append(r["tokens"])
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for doc, n in Counter(r["doc_id"] for r in docs.collect()).items():
        if n == 1:
            assert words.decode([t for (d, _), found in pieces.items() if d == doc for t in found[0]]) == texts[doc]
    assert packing.pack_tokens(docs.limit(0), tokens.token_ids(F.col("text"))).count() == 0


def test_remembered_word_counts_equal_whole_counts():
    with open(tokens.vocabulary_file(), "rb") as file:
        counter = tokens.TokenCounter(file.read())
    texts = ["a b", " a  b", "a   b", "a\n b", "a \n b", "a \n \n b ", "x\t y", "it's 12 'll  ", "ñ 漢字 🙂  z\n\n q", "\u00a0 a \u00a0b", "  ", " ", "a ", "a\n "]
    for text in texts + [a + b for a in texts for b in texts]:
        assert counter.count(text) == counter.whole(text), repr(text)
    assert counter.count(None) == 0
