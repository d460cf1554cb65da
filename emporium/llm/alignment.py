"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences are compared by the byte offsets where their tokens end. As long as the
tokens match one to one, the ends agree at a fixed shift between the two positions, and such
stretches are jumped over in steps that double. Elsewhere the group is closed by walking on
to the next common end, which also gives the new shift.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from emporium.llm.tokens import ByteEncoder
from emporium.workspace import new_run_dir

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHARACTERS_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 500


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both ascending lists of the offsets that they share. Their last offsets must be equal."""
    skipped_a: list[int] = []
    skipped_b: list[int] = []
    i = j = 0
    step, n = 1, len(a)
    while i < n:
        if a[i:i + step] == b[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        elif step > 1:
            step //= 2
        else:
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    skipped_a.append(i)
                    i += 1
                    x = a[i]
                else:
                    skipped_b.append(j)
                    j += 1
                    y = b[j]
            i, j = i + 1, j + 1
    return np.delete(np.arange(len(a)), skipped_a), np.delete(np.arange(len(b)), skipped_b)


def byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        byte_of = byte_of_character()
        vocabulary = json.loads(byte_vocabulary)["model"]["vocab"]
        merges = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
        self.a = ByteEncoder(merges)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (max(merges.values()) + 1)
        for token, i in merges.items():
            self.bytes_a[i] = token
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.IsByte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.IdToPiece, range(self.b.GetPieceSize())))
        ]
        self.length_a, self.length_b = (np.array([len(t) for t in many]) for many in (self.bytes_a, self.bytes_b))
        # Each id as text, inside a group and at its end.
        self.written = [b"%d%c" % (i, end) for ends, many in ((b",|", self.bytes_a), (b",;", self.bytes_b))
                        for i in range(len(many)) for end in ends]

    def align(self, text: str | None) -> tuple[int, int, np.ndarray, bytes]:
        """Number of tokens in both, linked pairs as a * (size of b) + b, and the groups written out."""
        nothing = 0, 0, np.empty(0, dtype=np.int64), b""
        if not text:
            return nothing
        whole = (" " + text).encode("utf-8", "surrogatepass")
        a, b = self.a.encode(" " + text), self.b.Encode(text)
        # A byte-level vocabulary gives every text back, a piece model need not.
        if b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return nothing
        a, b = np.array(a), np.array(b)
        at_a, at_b = common_ends(np.cumsum(self.length_a[a]).tolist(), np.cumsum(self.length_b[b]).tolist())
        return len(a), len(b), a[at_a] * len(self.bytes_b) + b[at_b], self.write_groups(a, b, at_a, at_b)

    def write_groups(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> bytes:
        """Groups as ``a1,a2|b1;a3|b2,b3``."""
        size_a, size_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        codes_a, codes_b = 2 * a, 2 * (b + len(self.bytes_a))
        codes_a[at_a] += 1
        codes_b[at_b] += 1
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(at_b + 1 - size_b, size_a)] = codes_a
        order[np.arange(len(b)) + np.repeat(at_a + 1, size_b)] = codes_b
        return b"".join(map(self.written.__getitem__, order.tolist()))[:-1]


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def align_tokens(documents: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of each text by a byte-level BPE (a) and a piece model with byte fallback (b), in groups.

    Returns the key, ``n_a``, ``n_b``, ``groups`` (token ids as ``a1,a2|b1;a3|b2,b3``) and
    ``links``, one number for every pair of tokens that end at the same byte, which is
    a * (number of pieces) + b. A space is put before the text, as the piece model does.
    NULL and empty texts, and texts that the piece model doesn't give back byte by byte, have no
    tokens. Every row gives one row, repeated keys included. The files are read here and sent
    along; without a path they are taken from the folder that TOKENIZER_DIR names.
    """
    files = []
    for path, name in ((byte_vocabulary, BYTE_VOCABULARY), (piece_model, PIECE_MODEL)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for batch in batches:
            start, size, found = 0, 0, []
            for row, value in enumerate(batch.column(1)):
                value = value.as_py()
                found.append(aligner.align(value))
                size += len(value or "")
                if size >= CHARACTERS_AT_ONCE or row + 1 == batch.num_rows:
                    n_a, n_b, links, groups = zip(*found)
                    ends = np.concatenate([[0], np.cumsum([len(x) for x in links])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(start, len(found)), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links))),
                        pa.array(groups, pa.binary()).cast(pa.string()),
                    ], ["key", "n_a", "n_b", "links", "groups"])
                    start, size, found = row + 1, 0, []

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(align, f"key {kind}, n_a long, n_b long, links array<long>, groups string").withColumnRenamed("key", key)


def count_pairs(aligned: DataFrame, pieces: int) -> DataFrame:
    """How many links hold each pair of tokens, and whether no other partner of token b has more."""
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count()
    highest = counts.groupBy((F.col("pair") % pieces).alias("b")).agg(F.max("count").alias("most"))
    return counts.join(highest, F.col("pair") % pieces == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_report(documents: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """How well the tokens of both tokenizers match in each document.

    Returns the key, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that are the
    most frequent of their token b in the whole corpus, ties included), ``count_sum`` (the
    corpus-wide counts of its links added up) and ``groups_sha256``. Documents without tokens,
    as ``align_tokens`` defines them, have zeros and an empty digest.

    The aligned documents are stored once without their groups. Two linked tokens end with the same
    bytes, so the shorter one is a suffix of the longer: the table of pairs can't outgrow the two
    vocabularies' total length in bytes, and every task gets a copy of it.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(documents, byte_vocabulary, piece_model, key, text)
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(folder)
    aligned = spark.read.parquet(folder)
    path = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    pieces = SentencePieceProcessor(model_file=path).GetPieceSize()
    counts = count_pairs(aligned, pieces).toPandas().sort_values("pair")
    pair, count, best = (counts[c].to_numpy() for c in ("pair", "count", "best"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                links = rows.column("links")
                n_links = np.asarray(links.value_lengths(), dtype=np.int64)
                places = np.searchsorted(pair, np.asarray(links.flatten()))
                ends = np.cumsum(n_links)
                n_best, count_sum = (
                    np.diff(np.concatenate([[0], np.cumsum(of[places], dtype=np.int64)])[ends], prepend=0) for of in (best, count)
                )
                yield pa.RecordBatch.from_pydict({
                    key: rows.column(key), "n_a": rows.column("n_a"), "n_b": rows.column("n_b"), "n_groups": n_links,
                    "n_links": n_links, "n_best": n_best, "count_sum": count_sum, "groups_sha256": rows.column("groups_sha256"),
                })

    kind = documents.schema[key].dataType.simpleString()
    return aligned.mapInArrow(summed, (
        f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    ))
