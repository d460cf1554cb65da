import random
import re
from collections import Counter, defaultdict

import pytest

from emporium.llm import collocations as mining


def brute_force(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if a >= min_count and len(p) > 1}
        kept = []
        for p, a in frequent.items():
            score, k = min((2000000 * a // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            longer = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                kept.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def mined(spark, rows, **options):
    table = spark.createDataFrame([(t, x, 0) for t, x in rows], "text string, lang string, n int").repartition(5)
    return sorted(tuple(r) for r in mining.collocations(table, **options).collect())


@pytest.fixture(scope="module")
def rows():
    # Made up for this test: few words, so that phrases repeat, with odd separators, cases and languages.
    rng = random.Random(11)
    words = ["New", "york", "a", "É", "été", " x", "the", "of", "$5", "(b)", "\U0001f600", "￮"]
    marks = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "!", "\x0b"]
    made = ["".join(rng.choice(words[:rng.choice([3, 12])]) + rng.choice(marks) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts = [(t, rng.choice(["en", "en", "en", "fr", None, "und"])) for t in made]
    return texts + [(None, "en"), ("", None), (" \t", "de"), ("one Two three four five", "de")] + [("one two three four FIVE", "de")] * 7


def test_equals_brute_force(spark, rows):
    for min_count, top, shards in ((8, 2000, 3), (4, 15, 10), (1, 40, 1)):
        assert mined(spark, rows, min_count=min_count, top=top, shards=shards) == brute_force(rows, min_count, top)


def test_long_text_is_taken_in_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(mining, "BYTES_AT_ONCE", 50)
    text = " ".join(t for t, _ in rows if t)
    whole = [w for part in mining.split_words(text) for w in part]
    monkeypatch.setattr(mining, "BYTES_AT_ONCE", 10**9)
    assert [whole] == list(mining.split_words(text))


def test_real_texts_and_no_texts(spark, sf0001):
    docs = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert mined(spark, docs, min_count=30) == brute_force(docs, 30, 2000)
    assert mined(spark, []) == []
