"""Length buckets with the least padding, and token-budget batches within them."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.numbering import number_within
from emporium.workspace import ensure_checkpoint_dir, new_run_dir


def bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that need the fewest padding tokens.

    Dynamic programming over the distinct lengths: the best split of the first j lengths
    into k buckets extends the best split of the first i < j lengths into k - 1.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], dtype=np.int64)
    rows = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    m = len(lengths)
    best = lengths * rows[1:] - tokens[1:]
    cuts = [np.zeros(m, dtype=np.int64)]
    for _ in range(1, min(buckets, m)):
        now, cut = best.copy(), np.zeros(m, dtype=np.int64)
        for j in range(1, m):
            padded = best[:j] + lengths[j] * (rows[j + 1] - rows[1:j + 1]) - (tokens[j + 1] - tokens[1:j + 1])
            i = int(padded.argmin())
            if padded[i] < now[j]:
                now[j], cut[j] = padded[i], i + 1
        best = now
        cuts.append(cut)
    ends, j = [], m
    for cut in reversed(cuts):
        if j:
            ends.append(int(lengths[j - 1]))
            j = int(cut[j - 1])
    return sorted(ends)


def pack_batches(documents: DataFrame, n_tokens: Column, key: str = "doc_id", max_length: int = 4096,
                 buckets: int = 16, batch_tokens: int = 65536) -> DataFrame:
    """Put every document into batches of like length that hold ``batch_tokens`` with padding.

    Documents over ``max_length`` tokens are cut into pieces of that length, so the histogram
    has at most ``max_length`` + 1 entries; nothing is dropped. Returns the key, ``piece``,
    ``first_token``, ``n_tokens`` of the piece, ``bucket_length`` to pad to, ``batch`` (number
    within the bucket) and ``place`` in the batch. Texts without tokens make a piece of
    length 0, and repeated rows are packed each on their own.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must have room for the longest piece")
    ensure_checkpoint_dir(documents.sparkSession)
    counted = documents.select(F.col(key), n_tokens.cast("long").alias("_all")).checkpoint()
    last = F.greatest(F.ceil(F.col("_all") / max_length) - 1, F.lit(0)).cast("int")
    pieces = (
        counted.select(key, "_all", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
        .withColumn("first_token", F.col("piece").cast("long") * max_length)
        .withColumn("n_tokens", F.least(F.col("_all") - F.col("first_token"), F.lit(max_length)))
        .drop("_all")
    )
    return fill_batches(pieces, max_length, buckets, batch_tokens).select(
        key, "piece", "first_token", "n_tokens", "bucket_length", "batch", "place"
    )


def fill_batches(pieces: DataFrame, max_length: int, buckets: int, batch_tokens: int) -> DataFrame:
    """Add ``bucket_length``, ``batch`` and ``place`` to pieces of ``n_tokens``, at most ``max_length`` each."""
    histogram = {r["n_tokens"]: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    ends = bucket_lengths(histogram, buckets)
    if not ends:
        ends = [max_length]
    length = F.array_min(F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("n_tokens"))).cast("int")
    room = F.floor(F.lit(batch_tokens) / F.greatest("bucket_length", F.lit(1)))
    placed = number_within(pieces.withColumn("bucket_length", length), "bucket_length", "_slot")
    return placed.withColumns({
        "batch": F.floor(F.col("_slot") / room).cast("long"), "place": (F.col("_slot") % room).cast("int"),
    }).drop("_slot")


def pack_tokens(documents: DataFrame, token_ids: Column, key: str = "doc_id", max_length: int = 4096,
                buckets: int = 16, batch_tokens: int = 65536) -> DataFrame:
    """As ``pack_batches``, with the ``tokens`` of each piece, so that batches can be trained on as they are.

    The pieces are written once, under the shared folder. Batches are made from their lengths alone
    and then joined to the tokens by a number of their own, so ids may be NULL or repeated.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must have room for the longest piece")
    spark = documents.sparkSession
    folder = new_run_dir(spark, "token_pieces")
    last = F.greatest(F.ceil(F.size("_ids") / max_length) - 1, F.lit(0)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("_ids", i * max_length + 1, F.lit(max_length)))
    documents.select(F.col(key), token_ids.alias("_ids")).select(key, F.posexplode(cut).alias("piece", "tokens")).select(
        F.monotonically_increasing_id().alias("_piece_id"), key, "piece", F.size("tokens").cast("long").alias("n_tokens"), "tokens"
    ).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    placed = fill_batches(pieces.select("_piece_id", "n_tokens"), max_length, buckets, batch_tokens).drop("n_tokens")
    return pieces.join(placed, "_piece_id").select(
        key, "piece", (F.col("piece").cast("long") * max_length).alias("first_token"), "n_tokens", "bucket_length", "batch", "place", "tokens"
    )
