"""Weighted rendezvous hashing of record keys over shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.numbering import number_within


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that scores highest for the key.

    Each shard scores -weight / ln(u), u being a hash of key and shard in (0, 1). A shard
    wins a share of keys in proportion to its weight, and its score for a key depends on
    nothing else: a shard that is added takes keys only into itself, one that is removed
    gives up only its own. Equal scores go to the higher shard number. A NULL key is
    hashed like any other key, so all NULL keys share one shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("give at least one shard, with weights above 0")
    shards = F.array(*[
        F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in sorted(weights.items())
    ])

    def scored(s: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-s["weight"] / F.log(u)).alias("score"), s["shard"].alias("shard"))

    return F.array_max(F.transform(shards, scored))["shard"]


def assign_shards(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` equal shards by its key, with a gapless slot there.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``law``
    ("key": key and shard count alone decide), ``shard``, ``slot`` and ``grown_shard``, the
    shard after one more was added. A NULL text counts as empty. Rows with a repeated key
    share its shard and have slots of their own.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    grown = {s: 1.0 for s in range(shards + 1)}
    equal = {s: 1.0 for s in range(shards)}
    placed = documents.select(
        F.col(key),
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), equal).alias("shard"),
        rendezvous_shard(F.col(key), grown).alias("grown_shard"),
    )
    return number_within(placed, "shard").select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
