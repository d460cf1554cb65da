import hashlib
import random
import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from emporium.llm import personal_data, quality, url_rules

# The formats as plain expressions, without the guards that make them fast.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        double = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(double) % 10 == 0
    return True


def plain_spans(text):
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "", re.ASCII) if valid(kind, m[0])
    ]


# Addresses and numbers below are invented for the test.
ODD = [
    None, "", "a@b.c_d@e.f x@y.z.@q", "🙂 a.b@c-d.ef 1.2.3.4.5.6.7.8 300.1.1.1.2.3.4", "000255.0.0.1 1.1.1.256 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1111", "4111111111111111 2", "x4111111111111111x", "41111111111111111111111",
    "+1 (555) 010-9999. +49 30 1234567 +1 2 +1234567890123456", "+12 345 67890-", "1" * 3000, "a.b@" * 500, "a@b" + ".c" * 4000,
    "1 " * 3000, "user@mail.example, user@mail.example", "+1.2.3.4.5.6.7.8.9 10.0.0.1",
]


def test_spans_equal_plain_expressions(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(ODD)] + [(None, "q@r.st"), (10**6, None)], "doc_id long, text string")
    texts = docs.union(odd).collect()
    rows = personal_data.span_report(docs.union(odd)).collect()
    expected = []
    for row in texts:
        spans = plain_spans(row["text"])
        kinds = Counter(s.split(":")[0] for s in spans)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append((str(row["doc_id"]), *(kinds[k] for k in PLAIN), digest))
    assert sorted((str(r["doc_id"]), *r[1:6]) for r in rows) == sorted(expected)
    base = {str(r["doc_id"]): plain_spans(r["text"]) for r in texts}
    assert all(r["spans"].startswith(",".join(base[str(r["doc_id"])])) for r in rows)


def test_long_texts_are_searched_and_masked_as_wholes(spark):
    pieces = ["10.0.0.1", "4111 1111 1111 1111", "+1 555.010.9999", "ann@mail.example", "12.5", "word", "é🙂", "7", "-", "\n", ", ", "(3)"]
    mixes = [pieces, pieces[:5] + pieces[7:9], ["10.0.0.1", "12.5", "7"], ["+1", "10.0", "5.25"]]
    pick = random.Random(5)
    texts = [pick.choice(["", " "]).join(pick.choices(mix, k=4000)) + end for mix in mixes * 3 for end in ("", " a@b.cd")]
    texts += [" ".join(pick.choices(mix, k=4000)) for mix in mixes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.span_report(docs).collect():
        spans = plain_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        found = [(int(a), int(b), k) for k, a, b in (s.split(":") for s in row["spans"].split(",") if s)]
        want, at = "", 0
        for start, end, kind in sorted(found):
            if start >= at:
                want += texts[row["doc_id"]][at:start] + f"<{kind}>"
            at = max(at, end)
        texts[row["doc_id"]] = want + texts[row["doc_id"]][at:]
    assert {r["doc_id"]: r["text"] for r in personal_data.mask_identifiers(docs).collect()} == dict(enumerate(texts))


def test_patterns_discover_identifiers_without_format(spark):
    # Support messages invented for the test: the account line introduces cards and other codes.
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000990139424"]
    rows = [(i, f"Hello. My account number is {c} thanks") for i, c in enumerate(cards)]
    rows += [(10, "so my account number is KX-99812-Q today"), (11, "see chapter AB-12345 of the manual"), (12, "no numbers")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in personal_data.span_report(docs).collect()}
    assert spans[10] == "context:24:34"
    assert spans[11] == spans[12] == ""
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_identifiers(docs).collect()}
    assert masked[10] == "so my account number is <context> today"
    assert masked[0] == "Hello. My account number is <card> thanks"
    assert masked[11] == rows[6][1]


def test_patterns_with_more_codes_than_seeds(spark):
    # Messages, addresses and codes invented for the test. Release names mostly stand elsewhere.
    seeds = [f"Hello. My customer login is user{i}@example.com thanks" for i in range(5)]
    codes = [f"Hello. My customer login is KX-{i}99812-Q thanks" for i in range(100)]
    hosts = [f"we moved over to 10.0.0.{i} today" for i in range(3)]
    releases = [f"we moved over to release-{i} today" for i in range(9)]
    elsewhere = [f"{lead} release-{i} is out" for i in range(9) for lead in ("the new", "our latest")]
    docs = spark.createDataFrame(list(enumerate(seeds + codes + hosts + releases + elsewhere)), "doc_id long, text string")
    masked = [r["text"] for r in personal_data.mask_identifiers(docs).orderBy("doc_id").collect()]
    assert masked[5:105] == ["Hello. My customer login is <context> thanks"] * 100
    assert masked[108:] == releases + elsewhere


def test_masking_keeps_rows_columns_and_clean_texts(spark):
    rows = [(1, "a@b.cd 1.2.3.4", "k"), (1, "a@b.cd 1.2.3.4", "k"), (2, None, None), (None, "🙂 z@y.xw!", "k"), (3, "", "k"), (1, "other", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    masked = personal_data.mask_identifiers(docs)
    assert masked.columns == docs.columns
    got = sorted((str(r["doc_id"]), str(r["text"])) for r in masked.collect())
    assert got == sorted([("1", "<email> <ip>")] * 2 + [("2", "None"), ("None", "🙂 <email>!"), ("3", ""), ("1", "other")])
    assert personal_data.mask_identifiers(docs.limit(0)).count() == 0


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.com", "/de/x", "block"), ("org", None, "block"), ("a.org", "/", "allow"), (None, "/", "block")]
URLS = [
    None, "", "no-scheme.net/", "http://a.net", "http://a.net/", "HTTPS://Shop.Example.NET/en/1?x#y", "http://example.net/enx/", "http://badexample.net/en/",
    "http://b.com/de/xyz", "http://b.com/de/", "http://x.b.com/de/x/y/z", "http://a.org/q", "http://x.a.org/", "ftp://q.org/a://b.net/", "http:///net/",
    "http://" + "l." * 400 + "net/" + "p/" * 400, "http://net./", "x://ÄÖ.net/ü", "http://a.net?/", "http://a.net/\nb",
]


def plain_verdict(host, path):
    best = (0, 0, "allow", None)
    for rule_host, rule_path, verdict in RULES:
        rule_path = rule_path or "/"
        if rule_host and ("." + host).endswith("." + rule_host) and path.startswith(rule_path):
            best = max(best, (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path))
    return best[3], best[2]


def test_url_verdicts_equal_rule_by_rule_check(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(None, URLS[4], "x")] * 2, "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(map(str, (tuple(r) for r in url_rules.judge_urls(pages, rules).collect())))
    expected = []
    for page, url, _ in pages.collect():
        _, found, rest = (url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        expected.append((page, host, path, *plain_verdict(host, path)))
    assert got == sorted(map(str, expected))
    assert url_rules.judge_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(URLS) + 2


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    hit = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_text_counts_equal_plain_version(spark, sf0001):
    texts = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    texts += [None, "", "a\u00a0b c\x0bd", "x\n x\nx\n\n \nx", "a b c d e f g h " * 4, "a " * 9, "a " * 8, "q r s t u v w x y q r s t u v w x", "🙂 #|é\r\n"]
    for text in texts:
        assert quality.counts_of(text)[:5] == plain_counts(text)


def test_binomial_tail_is_exact():
    for n, k, p in ((10, 0, 0.1), (50, 2, 0.2), (400, 3, 0.02), (30, 29, 0.97)):
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert k >= n * p or abs(quality.chance_of_at_most(k, n, p) - exact) < 1e-12


def test_cutoffs_spare_good_documents(spark):
    # Labelled texts made up for the test: bad ones in language "a" are full of symbols.
    clean, junk = " ".join(f"w{i}" for i in range(30)), " ".join(f"w{i}%%%" for i in range(30))
    rows = [(i, junk if i % 4 == 0 else clean, "a") for i in range(4000)] + [(9000 + i, junk, "b") for i in range(50)]
    rows += [(9900, None, None), (9901, clean, None), (9901, clean, None), (None, junk, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(4000)] + [(9000, 1), (5, None), (None, 1)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, labels)
    assert judged.count() == len(rows)
    kept = {r["doc_id"]: r["kept"] for r in judged.collect()}
    assert not any(kept[i] for i in range(0, 4000, 4)) and all(kept[i] for i in range(1, 4000, 4))
    assert kept[9001] and kept[9901] and not kept[9900] and not kept[None]
    assert quality.judge_quality(docs.limit(0), labels).count() == 0
    unlabelled = quality.judge_quality(docs, labels.limit(0))
    assert unlabelled.filter(F.col("kept") == F.col("base_failed")).count() == 0
