"""Exact search for the vectors with the highest inner products.

Queries and candidates are packed into tiles of some thousand vectors. Every candidate tile
meets every query tile in one matrix product, a task keeps the best of its own tiles for each
query, and the tasks' lists are merged as a tree. No vector travels through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.workspace import ensure_checkpoint_dir

# Scores worked out at once, which bounds a task's memory at some ten bytes for each.
SCORES_AT_ONCE = 4_000_000
# Marks places of a list that hold no candidate; no real score is this low.
NONE = np.iinfo(np.int64).min
TILE = "tile long, ids binary, width int, exact_bits int, matrix binary"
LISTS = "tile long, place int, query_id long, part int, best array<struct<loss: long, vec_id: long>>"


def to_matrix(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Whole numbers floor(scale * x), one row a vector; shorter vectors are filled up with zeros."""
    lengths = np.asarray(vectors.value_lengths())
    values = np.floor(np.asarray(vectors.flatten(), dtype=np.float64) * scale)
    matrix = np.zeros((len(lengths), int(lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pack_tiles(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """One row for each Arrow batch of vectors, sorted by key."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            ids = np.asarray(batch.column(0), dtype=np.int64)
            order = np.argsort(ids, kind="stable")
            matrix = to_matrix(batch.column(1), scale)[order]
            with np.errstate(over="ignore"):
                short = matrix.astype(np.float32)
            bits = 32 if (short == matrix).all() else 64
            yield pa.RecordBatch.from_pydict({
                "tile": [first + number], "ids": [ids[order].tobytes()],
                "width": pa.array([matrix.shape[1]], pa.int32()), "exact_bits": pa.array([bits], pa.int32()),
                "matrix": [(short if bits == 32 else matrix).tobytes()],
            })

    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
    return usable.select(F.col(key).cast("long"), vector).mapInArrow(pack, TILE)


def wrapped(values: np.ndarray) -> np.ndarray:
    """Whole numbers of any size as 64-bit integers, modulo 2^64."""
    rest = np.fmod(values, 2.0**64)
    return np.where(rest >= 2.0**63, rest - 2.0**64, np.where(rest < -(2.0**63), rest + 2.0**64, rest)).astype(np.int64)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, in the smallest number type that holds every sum."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    bound = np.abs(queries).sum(axis=1, dtype=np.float64).max() * float(np.abs(vectors).max(initial=0))
    if bound < 2**24:
        return queries.astype(np.float32) @ vectors.astype(np.float32).T
    if bound < 2**53:
        return queries.astype(np.float64) @ vectors.astype(np.float64).T
    return wrapped(queries.astype(np.float64)) @ wrapped(vectors.astype(np.float64)).T


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best rows of one tile, ties to the smaller id.

    ``ids`` ascend. Rows with the query's own id don't count; their places hold NONE.
    """
    scores = inner_products(queries, vectors)
    lowest = -np.inf if scores.dtype.kind == "f" else NONE
    start, end = np.searchsorted(ids, query_ids, "left"), np.searchsorted(ids, query_ids, "right")
    for row in np.flatnonzero(end > start):
        scores[row, start[row]:end[row]] = lowest
    k = min(k, len(ids))
    limit = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
    above, level = scores > limit, scores == limit
    room = k - above.sum(axis=1, keepdims=True)
    chosen = np.nonzero(above | (level & (np.cumsum(level, axis=1, dtype=np.int32) <= room)))[1].reshape(-1, k)
    found = np.take_along_axis(scores, chosen, axis=1)
    missing = found == lowest
    return np.where(missing, NONE, np.where(missing, 0, found).astype(np.int64)), ids[chosen]


def search_tiles(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """For each query and each partition of candidate tiles, the k best as a list."""

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row["ids"], dtype=np.int64)
        values = np.frombuffer(row["matrix"], dtype=np.float32 if row["exact_bits"] == 32 else np.float64)
        return ids, values.reshape(len(ids), row["width"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1).to_pylist()[0]
                (query_ids, wanted), (ids, vectors) = unpack(pair["query"]), unpack(pair["candidate"])
                step = max(1, SCORES_AT_ONCE // len(ids))
                parts = [
                    best_of_tile(wanted[j:j + step], query_ids[j:j + step], vectors, ids, k)
                    for j in range(0, len(query_ids), step)
                ]
                scores, found = (np.concatenate(p) for p in zip(*parts))
                place = pair["query"]["tile"], pair["candidate"]["tile"] >> 32
                if place in best:
                    scores = np.concatenate([best[place][1], scores], axis=1)
                    found = np.concatenate([best[place][2], found], axis=1)
                    order = np.lexsort((found, -scores), axis=1)[:, :k]
                    scores, found = np.take_along_axis(scores, order, axis=1), np.take_along_axis(found, order, axis=1)
                best[place] = query_ids, scores, found
        for (tile, part), (query_ids, scores, found) in best.items():
            real = scores != NONE
            ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(-scores[real]), pa.array(found[real])], ["loss", "vec_id"])
            n = len(query_ids)
            yield pa.RecordBatch.from_pydict({
                "tile": np.full(n, tile), "place": np.arange(n, dtype=np.int32), "query_id": query_ids,
                "part": np.full(n, part, dtype=np.int32), "best": pa.ListArray.from_arrays(ends, pairs),
            })

    # Every tile of queries must meet every tile of candidates: the pairs are of tiles, not of rows.
    # The hint keeps tables of any size from being broadcast.
    pairs = candidates.select(F.struct("*").alias("candidate")).hint("shuffle_replicate_nl").crossJoin(
        queries.select(F.struct("*").alias("query"))
    )
    return pairs.mapInArrow(search, LISTS)


def merge_lists(lists: DataFrame, parts: int, k: int, fan_in: int = 16) -> DataFrame:
    """Merge the lists of each query, ``fan_in`` at a time, until one is left."""
    while parts > 1:
        lists = lists.groupBy("tile", "place", "query_id", F.floor(F.col("part") / fan_in).cast("int").alias("part")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
        parts = math.ceil(parts / fan_in)
    return lists.withColumn("best", F.array_sort("best"))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding", scale: int = 256, query_tile: int = 4096) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every row that ``is_query`` marks.

    Components are turned into the whole numbers floor(``scale`` * x) first, so scores are exact
    longs (larger ones wrap around). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller key, and there are fewer rows if fewer vectors exist.
    Rows without a key, without a vector or with a NULL, NaN or infinite component take no part.
    Shorter vectors count as filled up with zeros. A repeated query row gets rows of its own, and
    rows with the query's own key are never found.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    wanted = vectors.filter(is_query)
    tiles = max(1, math.ceil(wanted.count() / query_tile))
    queries = pack_tiles(wanted.repartition(tiles), key, vector, scale).checkpoint()
    candidates = pack_tiles(vectors, key, vector, scale).checkpoint()
    last = candidates.agg(F.max(F.shiftright("tile", 32))).first()[0]
    merged = merge_lists(search_tiles(queries, candidates, k), (last or 0) + 1, k)
    return merged.select("query_id", F.posexplode("best").alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", (-F.col("found.loss")).alias("score")
    )
