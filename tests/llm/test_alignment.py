import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from emporium.llm import alignment
from emporium.llm.tokens import TokenCounter, vocabulary_file


def test_common_ends_equal_set_intersection():
    rng = random.Random(1)
    for _ in range(500):
        size = rng.randint(1, 200)
        share = rng.choice([0.1, 0.5, 0.97])
        a, b = ([x for x in range(1, size) if rng.random() < share] + [size] for _ in range(2))
        at_a, at_b = alignment.common_ends(a, b)
        shared = sorted(set(a) & set(b))
        assert [a[i] for i in at_a] == shared == [b[j] for j in at_b]
    assert [len(x) for x in alignment.common_ends([], [])] == [0, 0]


def plain_alignment(texts):
    """Groups found by comparing every offset, with both public tokenizer libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL))
    byte_of = alignment.byte_of_character()
    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        names = [second.id_to_piece(i) for i in b]
        parts_b = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            rows.append(([], []))
            continue
        ends = []
        for parts in (parts_a, parts_b):
            total, own = 0, []
            for part in parts:
                total += len(part)
                own.append(total)
            ends.append(own)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        rows.append((groups, [(g[0][-1], g[1][-1]) for g in groups]))
    counts = Counter(link for _, links in rows for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    found = []
    for groups, links in rows:
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        found.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return found


# Made up for this test: text that tokenizers treat in special ways.
ODD = [
    None, "", " ", "\n\n  \n x", "<|endoftext|> <s></s> <0x41> A", "a▁b", "naïve café \U0001f600‍\U0001f525 你好",
    "tab\tand  two   spaces ", "it's 12345 o'clock!!!", "x" * 3000, "  wide", "\x00zero", "é combining", "\r\nline",
]


def test_report_equals_plain_version(spark, sf0001):
    texts = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()] + ODD
    rows = [(i % 150, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    found = sorted(tuple(r) for r in alignment.alignment_report(table).collect())
    assert found == sorted((r[0], *e) for r, e in zip(rows, plain_alignment(texts)))


def test_no_documents(spark):
    assert alignment.alignment_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.fixture(scope="module")
def counter():
    with open(vocabulary_file(), "rb") as file:
        return TokenCounter(file.read())


def test_long_white_space_is_counted(counter):
    for space in ("\n", " ", "\r\n", " "):
        for text in (space * 12000, f"a{space * 12000}b c", f"{space * 11000}x {space * 11000}\n"):
            assert counter.encoder.encode(text) == counter.encoder.words.encode_ordinary(text)
    # Longer than the split pattern could take in one go; two line feeds make one token.
    assert counter.count("a" + "\n" * 1_000_000 + "b") == 500_003
    assert counter.count("\n" * 1_000_000) == 500_000
    assert counter.count("x" + " " * 1_000_000 + "x") == 1_000_001
