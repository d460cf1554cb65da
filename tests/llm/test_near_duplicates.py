import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from emporium.functions.graph import connected_components
from emporium.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_fingerprint_equals_bit_by_bit_version():
    texts = [None, "", " \t", "One", "one two", "one two three", "A b C d e F g" * 9, "ä Ö x y ä Ö x y", "a\u00a0b c d e"]
    for text in texts:
        assert simhash.fingerprint_of(text) == plain_fingerprint(text)


def test_every_word_is_near_exactly_one_anchor():
    words = np.arange(1 << 23, dtype=np.int64)[:: 997]
    flips = simhash.flips_to_anchors(0)[0][simhash.checks_of(words)]
    assert flips.shape[1] == 1
    assert not simhash.checks_of(words ^ flips[:, 0]).any()
    assert max(int(f).bit_count() for f in flips[:, 0]) <= 3


def test_close_pairs_equal_all_pairs_compared(spark):
    # Fingerprints around a few centres, made up for this test.
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(30):
        centre = rng.getrandbits(64)
        for _ in range(12):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    near = {tuple(sorted((a, b))) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    for blocks in (1, 2, 3):
        found = [(r["a"], r["b"]) for r in simhash.close_pairs(table, 2, blocks).collect()]
        assert len(found) == len(set(found)) and set(found) == near


def test_groups_equal_brute_force_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    # Odd rows made up for this test: blank texts link to each other, ids repeat or are missing.
    odd = spark.createDataFrame([(10**17 + 1, None), (10**17 + 2, ""), (10**17 + 3, " "), (10**17 + 3, " "), (None, "x y")], "doc_id long, text string")
    rows = simhash.near_duplicates(docs.union(odd)).collect()
    texts = [(r["doc_id"], r["text"]) for r in docs.union(odd).collect()]
    prints = {(i, plain_fingerprint(t)) for i, t in texts}
    values = sorted({p for _, p in prints})
    group = components(values, [(a, b) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= 2])
    lowest = {}
    for i, p in prints:
        if i is not None:
            lowest[group[p]] = min(i, lowest.get(group[p], i))
    expected = sorted((str(i), p, lowest.get(group[p])) for i, p in ((i, plain_fingerprint(t)) for i, t in texts))
    assert sorted((str(r["doc_id"]), r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows) == expected


def test_components_of_chain_star_and_ring(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(5, i) for i in range(1000, 1300)]
    ring = [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)]
    links = chain + star + ring + [(7, 7), (None, 3), (100, 101)]
    found = connected_components(spark.createDataFrame(links, "x long, y long").repartition(4), "x", "y").collect()
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert {r["node"]: r["component"] for r in found} == components({n for pair in real for n in pair}, real)
    assert len(found) == len({r["node"] for r in found})


def test_no_links_and_no_documents(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    one = spark.createDataFrame([(4, "a b c d", "x")], "doc_id long, text string, fingerprint string")
    assert simhash.near_duplicates(one).select(F.col("component_id")).first()[0] == 4
