"""Near-duplicate documents by SimHash fingerprints and anchor points.

Anchors are the words of a product of perfect [23, 12] Golay codes, laid over the first 46
(or all 64) bits of a fingerprint. Every fingerprint lies within 3 bits per block of exactly
one anchor, its home. Copies of it go to all anchors within 3 bits plus the distance
threshold, so each close pair meets at the home of its smaller fingerprint and is compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.graph import connected_components
from emporium.workspace import ensure_checkpoint_dir

# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the Golay code.
GOLAY = 0b101011100011
BLOCK_BITS, CHECK_BITS, COVERING_RADIUS = 23, 11, 3
SHINGLES_AT_ONCE = 100_000


def fingerprint_of(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    A-Z count as a-z and words are split at ASCII white space. A text with fewer words than
    a shingle is hashed as a whole; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, n, SHINGLES_AT_ONCE):
        own = words[first:min(first + SHINGLES_AT_ONCE, n) + shingle_words - 1]
        shingles = zip(*(own[i:] for i in range(min(shingle_words, len(words)))))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint's 64 bits as a long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


def checks_of(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator: 0 for code words."""
    rest = words.astype(np.int64)
    for bit in range(BLOCK_BITS - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ GOLAY << bit - CHECK_BITS, rest)
    return rest


@lru_cache
def flips_to_anchors(threshold: int) -> list[np.ndarray]:
    """For each t up to the threshold, bit flips that lead to an anchor COVERING_RADIUS + t away.

    Row r holds the flips for words with remainder r, padded with -1; t = 0 also has the
    anchors that are nearer.
    """
    tables = []
    for t in range(threshold + 1):
        weights = range(COVERING_RADIUS + 1) if t == 0 else [COVERING_RADIUS + t]
        flips = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(BLOCK_BITS), w)], dtype=np.int64)
        rest = checks_of(flips)
        order = np.argsort(rest, kind="stable")
        rest, flips = rest[order], flips[order]
        place = np.arange(len(rest)) - np.searchsorted(rest, rest)
        table = np.full((1 << CHECK_BITS, place.max() + 1), -1, dtype=np.int64)
        table[rest, place] = flips
        tables.append(table)
    return tables


def anchors_near(fingerprints: np.ndarray, threshold: int, blocks: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints, and anchors whose distances in all blocks exceed the radius by ``threshold`` at most."""
    tables = flips_to_anchors(threshold)
    bits = fingerprints.view(np.uint64)
    parts = [(bits >> np.uint64(BLOCK_BITS * b) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64) for b in range(blocks)]
    rests = [checks_of(p) for p in parts]
    for over in product(range(threshold + 1), repeat=blocks):
        if sum(over) > threshold:
            continue
        for columns in product(*(range(tables[t].shape[1]) for t in over)):
            flips = [tables[t][r, c] for t, r, c in zip(over, rests, columns)]
            there = np.flatnonzero(np.all([f >= 0 for f in flips], axis=0))
            if len(there):
                # Code words are told apart by their upper 12 bits.
                words = [(p[there] ^ f[there]) >> CHECK_BITS for p, f in zip(parts, flips)]
                yield there, sum(w << 12 * b for b, w in enumerate(words))


def at_anchors(fingerprints: DataFrame, threshold: int, blocks: int) -> DataFrame:
    """One row (anchor, fingerprint) for each anchor within the covering radius plus ``threshold``."""

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64)
            found = list(anchors_near(values, threshold, blocks))
            if found:
                yield pd.DataFrame({
                    "anchor": np.concatenate([a for _, a in found]),
                    "fingerprint": values[np.concatenate([i for i, _ in found])],
                })

    return fingerprints.select("fingerprint").mapInPandas(spread, "anchor long, fingerprint long")


def close_pairs(fingerprints: DataFrame, threshold: int = 2, blocks: int = 2) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in at most ``threshold`` bits.

    ``fingerprints`` holds each value once. With 3 ``blocks`` there are 4,096 times as many
    anchors for about twice the copies, which pays from some hundred million fingerprints on.
    """
    homes = at_anchors(fingerprints, 0, blocks).withColumnRenamed("fingerprint", "a")
    copies = at_anchors(fingerprints, threshold, blocks).withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= threshold
    return homes.join(copies, (homes.anchor == copies.anchor) & (F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    threshold: int = 2, blocks: int = 2) -> DataFrame:
    """Key, ``fingerprint`` (long) and ``component_id`` of every row.

    Rows are linked when their fingerprints differ in at most ``threshold`` bits; the
    component is named by the smallest key that can be reached. NULL, empty and blank texts
    share fingerprint 0. Rows with a NULL key take part but never name a component.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = documents.select(F.col(key), fingerprint(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min(key).alias("lowest")).checkpoint()
    joined = connected_components(close_pairs(groups, threshold, blocks))
    rooted = groups.join(joined, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("component", "fingerprint")
    )
    names = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
