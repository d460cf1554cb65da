"""Phrases whose words occur together more often than their parts do elsewhere.

The documents are split into shards. A phrase that occurs ``min_count`` times in all must reach
its share of that number in at least one shard, so each shard is mined with the lower number, the
phrases found are united, and these alone are counted in all documents. A shard may span any
number of tasks. Phrases are mined by 64-bit hashes, where a collision can only let one more
phrase through to the count, which goes by the words themselves.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.workspace import ensure_checkpoint_dir

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TO_WORDS = bytes.maketrans(PIECE_ENDS + b"\t", b"." * len(PIECE_ENDS) + b" ")
WORDS_AT_ONCE = 2_000_000
BYTES_AT_ONCE = 4_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Known phrases are marked by hash in 2^27 bits, 16 MB at any size of the corpus.
MARK_BITS, PART_BITS = 27, 15
RANKED_PARTS = 64


def split_words(text: str) -> Iterator[list[bytes]]:
    """Words of the text with A-Z lower-cased, in lists of bounded size; ``.`` stands between pieces."""
    data = text.encode("utf-8", "surrogatepass").lower().translate(TO_WORDS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + BYTES_AT_ONCE) if len(data) - start > BYTES_AT_ONCE else len(data)
        end = len(data) if end < 0 else end
        yield data[start:end].replace(b".", b" . ").split()
        start = end


class Words:
    """A stretch of texts in one language as word numbers; 0 parts pieces."""

    def __init__(self, language: str, words: list[bytes], numbers: np.ndarray):
        self.language, self.words, self.numbers = language, words, numbers

    def hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 2 to ``longest`` words: length, whether a phrase starts at each place, and its hash."""
        seed = xxhash.xxh32_intdigest(self.language.encode("utf-8", "surrogatepass"))
        of_word = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.words], dtype=np.uint64)[self.numbers]
        whole, value = self.numbers > 0, of_word
        for length in range(2, longest + 1):
            whole = whole[:-1] & (self.numbers[length - 1:] > 0)
            value = value[:-1] * MULTIPLIER + of_word[length - 1:]
            yield length, whole, value


def in_stretches(count: Callable[[Words], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``count`` over the texts of a task, some million words of a language at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = defaultdict(list)
        number_of: dict[bytes, int] = defaultdict(lambda: len(number_of))
        size = number_of[b"."]

        def counted() -> Iterator[pa.RecordBatch]:
            words = list(number_of)
            for language, parts in held.items():
                yield from count(Words(language, words, np.concatenate(parts)))
            held.clear()
            number_of.clear()
            number_of[b"."] = 0

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for words in split_words(text.as_py()):
                    held[language].append(np.fromiter(map(number_of.__getitem__, words), dtype=np.int32, count=len(words)))
                    size += len(words)
                held[language].append(np.zeros(1, dtype=np.int32))
                if size >= WORDS_AT_ONCE:
                    yield from counted()
                    size = 0
        yield from counted()

    return run


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64((1 << MARK_BITS) - 1)).astype(np.int64)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def mark(phrases: DataFrame) -> np.ndarray:
    """The bits of all ``hash`` values, put together from parts of 4 KB."""
    place = F.col("hash").bitwiseAND((1 << MARK_BITS) - 1)
    parts = phrases.groupBy(F.shiftright(place, PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << PART_BITS) - 1)).alias("bits")
    )
    marks = np.zeros((1 << MARK_BITS - PART_BITS, 1 << PART_BITS - 3), dtype=np.uint8)
    for row in parts.toLocalIterator():
        marks[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return marks.reshape(-1)


def mine_shards(texts: DataFrame, lengths: range, pairs: np.ndarray | None, min_count: int, shards: int) -> DataFrame:
    """Hashes of the phrases that reach their share of ``min_count`` in a shard.

    Phrases of three or more words are made of word pairs that are marked in ``pairs``.
    """
    def count(words: Words) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for length, whole, hashes in words.hashes(lengths[-1]):
            if length == 2:
                known = is_marked(pairs, hashes) if pairs is not None else None
            if pairs is not None:
                for i in range(length - 1):
                    whole = whole & known[i:i + len(whole)]
            if length in lengths:
                found, n = np.unique(hashes[whole], return_counts=True)
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(n), shard, dtype=np.int32), "hash": found.view(np.int64), "n": n})

    counted = texts.mapInArrow(in_stretches(count), "shard int, hash long, n long")
    return counted.groupBy("shard", "hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= math.ceil(min_count / shards))


def count_phrases(texts: DataFrame, marks: np.ndarray, longest: int) -> DataFrame:
    """Exact counts of all single words and marked phrases per language, and of all words as phrase of length 0."""
    marks = texts.sparkSession.sparkContext.broadcast(marks)

    def batch(language: str, length: int, phrases: list[bytes], n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([language]).take(pa.array(np.zeros(len(n), dtype=np.int32))),
            "length": np.full(len(n), length, dtype=np.int32), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "n": n,
        })

    def count(words: Words) -> Iterator[pa.RecordBatch]:
        numbers, text = words.numbers, words.words
        n = np.bincount(numbers, minlength=len(text))
        n[0] = 0
        yield batch(words.language, 0, [b""], n.sum(keepdims=True))
        seen = np.flatnonzero(n)
        yield batch(words.language, 1, [text[i] for i in seen], n[seen])
        # Equal phrases get equal numbers at each length, so that one more word makes a pair of numbers.
        before = numbers.astype(np.int64)
        for length, whole, hashes in words.hashes(longest):
            places = np.flatnonzero(whole & (before[:-1] >= 0) & is_marked(marks.value, hashes))
            pairs = before[places] * len(text) + numbers[places + length - 1]
            _, first, number, n = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
            starts = places[first].tolist()
            yield batch(words.language, length, [b" ".join([text[i] for i in numbers[s:s + length]]) for s in starts], n)
            before = np.full(len(hashes), -1, dtype=np.int64)
            before[places] = number

    return texts.mapInArrow(in_stretches(count), "lang string, length int, phrase string, n long").groupBy(
        "lang", "length", "phrase"
    ).agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, min_count: int = 30, longest: int = 4, shards: int = 3,
                     text: str = "text", language: str = "lang") -> DataFrame:
    """``lang``, ``length`` in words, ``phrase`` and exact count ``n`` of all words and phrases that
    occur ``min_count`` times or more. The empty phrase of length 0 counts all words of the language."""
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.filter(F.col(text).isNotNull()).select(F.coalesce(language, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    marks = mark(mine_shards(texts, range(2, 3), None, min_count, shards))
    if longest > 2:
        marks = marks | mark(mine_shards(texts, range(3, longest + 1), marks, min_count, shards))
    counts = count_phrases(texts, marks, longest)
    return counts.filter((F.col("n") >= min_count) | (F.col("length") == 0)).checkpoint()


def collocations(documents: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000, shards: int = 3,
                 text: str = "text", language: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language whose parts hold together most.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces
    and tabs; A-Z count as a-z. A phrase that occurs ``a`` times is cut into two parts that occur
    ``l`` and ``r`` times; its score is floor(2,000,000 a / (l + r)) for the cut that makes it
    lowest, the first one of equals. Phrases are left out if a longer phrase holds them and has
    at least 80 % of their count. ``n`` counts all words of the language. Equal scores are ranked
    by ``a``, then by phrase. NULL texts have no words, and a NULL language counts as ``und``.
    Repeated rows count as often as they occur.
    """
    counts = frequent_phrases(documents, min_count, longest, shards, text, language)
    phrases = counts.filter("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    known = counts.filter("length > 0").select("lang", "phrase", "n")

    def part(start: Column | int, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("length") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: part(start, size)),
    ))
    held = phrases.filter("length > 2").select("lang", F.explode(inside).alias("phrase"), "a")
    held = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = F.expr("longer is null or 100 * cast(longer as decimal(20, 0)) < 80 * cast(a as decimal(20, 0))")

    # A language may hold most phrases, so the best of each of its parts are ranked first.
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    own = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    parts = scored.join(held, ["lang", "phrase"], "left").filter(free).withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= top)
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = counts.filter("length = 0").select("lang", "n")
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
