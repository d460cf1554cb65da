"""Fuzzy and pattern search over category names.

Trigram similarity is computed as a join on shared trigrams: both sides are
exploded to (text, trigram) rows and joined on the trigram, so only pairs that
share at least one trigram are ever formed (never a cross join). Pairs sharing
none have similarity 0 and cannot reach a positive threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import trigrams
from emporium.workspace import ensure_checkpoint_dir

# Texts of a block, as long as there are no more than MOST_BLOCKS, and neighbours that are compared together.
TEXTS_PER_BLOCK = 2000
MOST_BLOCKS = 64
TEXTS_TOGETHER = 32


def trigram_matches(terms: DataFrame, term_col: str, texts: DataFrame, text_col: str, threshold: float = 0.3) -> DataFrame:
    """term, text, similarity for every distinct (term, text) with similarity >= threshold."""
    if threshold <= 0:
        raise ValueError("threshold must be above 0")
    t = terms.select(F.col(term_col).alias("term")).where(F.col("term").isNotNull()).distinct()
    t = t.select("term", trigrams(F.col("term")).alias("tg"))
    x = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    x = x.select("text", trigrams(F.col("text")).alias("xg"))
    t_sizes = t.select("term", F.size("tg").alias("n_term"))
    x_sizes = x.select("text", F.size("xg").alias("n_text"))
    shared = (
        t.select("term", F.explode("tg").alias("g"))
        .join(x.select("text", F.explode("xg").alias("g")), "g")
        .groupBy("term", "text")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return (
        shared.join(t_sizes, "term").join(x_sizes, "text")
        .select(
            "term",
            "text",
            (F.col("shared") / (F.col("n_term") + F.col("n_text") - F.col("shared"))).alias("similarity"),
        )
        .where(F.col("similarity") >= F.lit(threshold))
    )


def category_trigram_search(terms: DataFrame, categories: DataFrame, threshold: float = 0.3) -> DataFrame:
    """term, product_category_name, product_category_name_english, similarity."""
    matches = trigram_matches(terms, "term", categories, "product_category_name", threshold)
    return matches.join(
        categories.select(F.col("product_category_name").alias("text"), "product_category_name_english"),
        "text",
    ).select(
        "term",
        F.col("text").alias("product_category_name"),
        "product_category_name_english",
        "similarity",
    )


def substring_search(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose whole value matches a case-insensitive LIKE pattern ('%' any run, '_' one character)."""
    return df.where(F.col(column).ilike(pattern))


def _alike(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Compares the texts of two blocks, or of one with itself."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("text").combine_chunks()
        texts = rows["text"].combine_chunks()
        lists = rows["grams"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        known, grams = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        blocks, lower = rows["block"].to_numpy(), rows["lower"][0].as_py()
        alone = rows["lower"][0].as_py() == rows["upper"][0].as_py()
        firsts = len(texts) if alone else int((blocks == lower).sum())
        found = []
        for start in range(0 if alone else firsts, len(texts), TEXTS_TOGETHER):
            stop = min(start + TEXTS_TOGETHER, len(texts))
            own = grams[ends[start]:ends[stop]]
            used = np.unique(own)
            place = np.full(len(known), -1)
            place[used] = np.arange(len(used))
            # Texts before these ones (the blocks are in order) that share enough with all of them together.
            last = min(firsts, stop)
            columns, holders = place[grams[:ends[last]]], owner[:ends[last]]
            holders, columns = holders[columns >= 0], columns[columns >= 0]
            enough = np.bincount(holders, minlength=last) * 100 >= np.maximum(sizes[:last], sizes[start:stop].min()) * percent
            candidates = np.flatnonzero(enough)
            row = np.cumsum(enough) - 1
            left = np.zeros((len(candidates), len(used)), dtype=np.float32)
            left[row[holders[enough[holders]]], columns[enough[holders]]] = 1
            right = np.zeros((len(used), stop - start), dtype=np.float32)
            right[place[own], owner[ends[start]:ends[stop]] - start] = 1
            shared = (left @ right).astype(np.int64)
            total = sizes[candidates][:, None] + sizes[start:stop][None, :] - shared
            a, b = np.nonzero((shared * 100 >= total * percent) & (candidates[:, None] < np.arange(start, stop)[None, :]))
            found.append((candidates[a], b + start, shared[a, b] / total[a, b]))
        a, b, similarity = (np.concatenate(part) if found else np.array([], dtype=np.int64) for part in (zip(*found) if found else [[]] * 3))
        return pa.table({"text_a": texts.take(pa.array(a)), "text_b": texts.take(pa.array(b)), "similarity": pa.array(similarity, pa.float64())})

    return compare


def similar_texts(texts: DataFrame, column: str, percent: int = 60) -> DataFrame:
    """text_a, text_b, similarity for all pairs of different texts that share enough trigrams.

    Similarity is the number of shared trigrams divided by that of all trigrams of both texts;
    pairs of at least ``percent`` hundredths are returned, text_a sorting first. NULL, empty and
    repeated texts add nothing, and texts without a letter or digit are like no other.

    The distinct texts are cut into blocks in their sorting order, and every two blocks are
    compared in a task of their own. There, a text is compared with a few neighbours one by one only
    if it shares enough trigrams with all of them together. Names made of the same few words share
    even their rarest trigrams with many others, so an index of trigrams would save little. The
    time still grows with the square of the number of distinct texts, the memory of a task doesn't.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    ensure_checkpoint_dir(texts.sparkSession)
    # A trigram as one number, made of its characters' code points.
    code = lambda g: reduce(lambda n, i: n * 2_097_152 + F.ascii(F.substring(g, i, 1)), (2, 3), F.ascii(g).cast("long"))
    sets = (
        texts.select(F.col(column).alias("text")).where(F.col("text").isNotNull()).distinct()
        .select("text", F.transform(trigrams(F.col("text")), code).alias("grams")).where(F.size("grams") > 0).checkpoint()
    )
    count = sets.count()
    blocks = max(1, min(MOST_BLOCKS, -(-count // TEXTS_PER_BLOCK)))
    placed = sets.repartitionByRange(blocks, "text").withColumn("block", F.spark_partition_id()).checkpoint()
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    meeting = placed.withColumn("other", other).select(
        "text", "grams", "block", F.least("block", "other").alias("lower"), F.greatest("block", "other").alias("upper")
    )
    # Few bytes can mean many comparisons, so every two blocks get a task whatever their size.
    return (
        meeting.repartition(blocks * (blocks + 1) // 2, "lower", "upper").groupBy("lower", "upper")
        .applyInArrow(_alike(percent), "text_a string, text_b string, similarity double")
    )
