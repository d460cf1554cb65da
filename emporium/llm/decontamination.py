"""Benchmark questions in a corpus, re-parameterised ones included.

Numbers with their units, other numbers and capitalised words become typed placeholders.
Windows of such templates are hash-joined with those of the benchmark. Along each passage that
lines up, only windows whose names follow the passage's prevailing one-to-one mapping count: a
question with other names and numbers still matches, a chance likeness of form does not. Numbers
may map in any way, as equal ones often stand for different things. Names show by their capital
letter only, so every window has a second template that ignores case and keeps names as words;
it finds questions in texts written in capitals or in small letters throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
# Words in a window that must not be placeholders.
MIN_LITERALS = 3
# Share of an item's windows that a document must hold.
MIN_SHARE = 0.5
UNITS = "mm cm m km in ft mi mg g kg lb oz ml l s ms min h hr hz khz mhz ghz kb mb gb tb usd eur gbp".split()
# Written-out units, which also have a plural in s.
UNIT_WORDS = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch yard mile "
    "milligram gram kilogram kilo tonne ton ounce pound milliliter millilitre liter litre gallon pint "
    "millisecond second sec minute hour day week month year hertz kilohertz megahertz gigahertz "
    "kilobyte megabyte gigabyte terabyte byte dollar cent euro degree"
).split()
OTHER_UNITS = "inches foot feet lbs hrs mins yd mph kph kmh percent pence per\\scent".split()
CURRENCIES = "$€£¥"
_UNIT = "(?:" + "|".join([*UNITS, *OTHER_UNITS]) + "|(?:" + "|".join(UNIT_WORDS) + r")s?|%|°[CF]?)(?!\w)"
# A speed or rate, such as km/h or miles per hour, is one unit.
TOKEN = re.compile(
    rf"[{CURRENCIES}]\s?\d[\d.,]*|\d[\d.,]*(?:[\s-]?(?i:{_UNIT}(?:(?:\s?/\s?|\sper\s){_UNIT})?)|\s?[{CURRENCIES}])?|[^\W\d_]+"
)
NUMBER, QUANTITY, NAME = "<number>", "<quantity>", "<name>"
FILTER_BITS = 1 << 24


def template_of(token: str, cased: bool = True) -> str:
    """The placeholder for a number, quantity or name; other words as they are.

    Unless ``cased``, names are words like any other and all words are in lower case.
    """
    if token[0] in CURRENCIES:
        return QUANTITY
    if token[0].isdigit():
        return NUMBER if token[-1] in "0123456789.," else QUANTITY
    if not cased:
        return token.lower()
    return NAME if token[0].isupper() else token


def hash_of(template: str) -> int:
    return xxhash.xxh64_intdigest(template.encode("utf-8", "surrogatepass"))


class TemplateHashes(dict):
    """Numbers the tokens seen so far, and keeps the hashes of their two templates, without and with case."""

    LIMIT = 500_000

    def __init__(self) -> None:
        self.hashes = np.zeros((1 << 16, 2), dtype=np.uint64)
        self.is_slot = np.zeros((1 << 16, 2), dtype=bool)

    def __missing__(self, token: str) -> int:
        number = len(self)
        if number == len(self.hashes):
            self.hashes = np.concatenate([self.hashes, np.zeros_like(self.hashes)])
            self.is_slot = np.concatenate([self.is_slot, np.zeros_like(self.is_slot)])
        templates = template_of(token, False), template_of(token)
        self.hashes[number] = [hash_of(t) for t in templates]
        self.is_slot[number] = [t in (NUMBER, QUANTITY, NAME) for t in templates]
        self[token] = number
        return number

    def number(self, tokens: list[str]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, tokens), dtype=np.int32, count=len(tokens))


def windows_of(text: str | None, known: TemplateHashes) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, and start, case (0 or 1) and hash of each window with enough literal words."""
    tokens = TOKEN.findall(text or "")
    n = len(tokens) - WINDOW + 1
    if n < 1:
        none = np.zeros(0, dtype=np.int64)
        return tokens, none, none, none.view(np.uint64)
    numbers = known.number(tokens)
    hashes = known.hashes[numbers]
    slots = np.zeros((len(tokens) + 1, 2), dtype=np.int64)
    np.cumsum(known.is_slot[numbers], axis=0, out=slots[1:])
    mixed = np.zeros((n, 2), dtype=np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    starts, cased = np.nonzero(slots[WINDOW:] - slots[:-WINDOW] <= WINDOW - MIN_LITERALS)
    return tokens, starts, cased, mixed[starts, cased]


WINDOW_COLUMNS = "at long, cased boolean, hash long, template string, slots array<string>, names array<int>"


def template_windows(texts: DataFrame, key: str, text: str, bits: np.ndarray | None = None) -> DataFrame:
    """Rows (key, at, cased, hash, template, slots, names) for the windows of each text.

    ``slots`` are the values behind the placeholders, ``names`` their places in the text or -1 for numbers.
    ``bits`` drops windows whose hash is surely not in the set it was made from. Keys travel as
    text, so that large integers beside NULLs keep their digits.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = TemplateHashes()
        for frame in frames:
            rows = []
            for name, whole in zip(frame["key"], frame["text"]):
                tokens, starts, cased, hashes = windows_of(whole, known)
                if bits is not None:
                    place = hashes % np.uint64(FILTER_BITS)
                    likely = bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) == 1
                    starts, cased, hashes = starts[likely], cased[likely], hashes[likely]
                for at, case, value in zip(starts.tolist(), cased.astype(bool).tolist(), hashes.view(np.int64).tolist()):
                    own = tokens[at:at + WINDOW]
                    forms = [template_of(t, case) for t in own]
                    slots = [t if case else t.lower() for t, f in zip(own, forms) if f in (NUMBER, QUANTITY, NAME)]
                    names = [i if f == NAME else -1 for i, f in enumerate(forms, at) if f in (NUMBER, QUANTITY, NAME)]
                    rows.append((name, at, case, value, " ".join(forms), slots, names))
            yield pd.DataFrame(rows, columns=["key", "at", "cased", "hash", "template", "slots", "names"])

    named = texts.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return named.mapInPandas(cut, f"key string, {WINDOW_COLUMNS}").withColumn("key", F.col("key").cast(texts.schema[key].dataType))


def hash_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each hash modulo FILTER_BITS. Its size is fixed, whatever the benchmark's."""
    place = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (
        windows.select(place.alias("place")).distinct()
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).collect()
    )
    bits = np.zeros(FILTER_BITS >> 6, dtype=np.int64)
    for word in words:
        bits[word["word"]] = word["bits"]
    return bits.view(np.uint64)


def prevailing_names(windows: Column) -> Column:
    """The pairs of an item's name and the document's that map one to one.

    Of pairs that share a name, the one with the most places counts, then the one that comes first.
    """
    def pair(v: Column) -> Column:
        return F.struct(v["theirs"].alias("theirs"), v["ours"].alias("ours"))

    places = F.array_distinct(F.filter(F.flatten(F.transform(windows, lambda w: w["values"])), lambda v: v["name"] >= 0))

    def ranked(p: Column) -> Column:
        own = F.filter(places, lambda v: pair(v) == p)
        return F.struct(F.size(own).alias("count"), (-F.array_min(F.transform(own, lambda v: v["name"]))).alias("first"), p.alias("pair"))

    def best(pairs: Column) -> Column:
        def beaten(p: Column) -> Column:
            return F.exists(pairs, lambda o: (
                ((o["pair"]["theirs"] == p["pair"]["theirs"]) | (o["pair"]["ours"] == p["pair"]["ours"]))
                & (F.struct(o["count"], o["first"]) > F.struct(p["count"], p["first"]))
            ))

        return F.transform(F.filter(pairs, lambda p: ~beaten(p)), lambda p: p["pair"])

    # As a single element, the ranked pairs are computed once and not for each comparison.
    return F.flatten(F.transform(F.array(F.transform(F.array_distinct(F.transform(places, pair)), ranked)), best))


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id",
               text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item it holds, with the ``share`` of the item's windows.

    The share is that of the better template, with or without case. ``exact`` says whether all
    values behind placeholders are the item's own. Items under
    WINDOW tokens are too short to tell from chance and never match; NULL and empty texts hold
    nothing. Repeated rows count once, and so do rows with a repeated key and equal text.
    """
    items = template_windows(benchmark.select(item, text).distinct(), item, text).distinct().checkpoint()
    sizes = items.groupBy(F.col("key").alias("item"), "cased").agg(F.count_distinct("at").alias("windows"))
    found = template_windows(documents, key, text, hash_filter(items))
    theirs = items.select(F.col("key").alias("item"), F.col("at").alias("item_at"), "cased", "hash", "template", F.col("slots").alias("item_slots"), F.col("names").alias("item_names"))
    lined_up = found.join(theirs, ["cased", "hash", "template"]).select(
        "key", "item", "cased", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
        F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours"), F.col("item_names").alias("name")).alias("values"),
    )

    def places_kept(pairs: Column) -> Column:
        def follows(window: Column) -> Column:
            return F.forall(window["values"], lambda v: (v["name"] < 0) | F.array_contains(pairs, F.struct(v["theirs"].alias("theirs"), v["ours"].alias("ours"))))

        return F.transform(F.filter("windows", follows), lambda w: w["item_at"])

    # One row per passage: documents may hold an item several times, each with other values.
    passages = (
        lined_up.groupBy("key", "item", "cased", "shift")
        .agg(F.collect_set(F.struct("item_at", "values")).alias("windows"))
        .select(
            "key", "item", "cased",
            # As a single element, the pairs are computed once and not for each window.
            F.flatten(F.transform(F.array(prevailing_names(F.col("windows"))), places_kept)).alias("places"),
            F.forall("windows", lambda w: F.forall(w["values"], lambda v: v["theirs"] == v["ours"])).alias("exact"),
        )
        .filter(F.size("places") > 0)
    )
    return (
        passages.groupBy("key", "item", "cased")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("held"), F.bool_and("exact").alias("exact"))
        .join(sizes, ["item", "cased"]).withColumn("share", F.col("held") / F.col("windows"))
        .filter(F.col("share") >= MIN_SHARE)
        .groupBy("key", "item").agg(F.max("share").alias("share"), F.bool_and("exact").alias("exact"))
        .select(F.col("key").alias(key), F.col("item").alias(item), "share", "exact")
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item.

    Only the text decides, so equal texts go together, whatever their keys; NULL texts stay.
    """
    texts = documents.select(F.md5(F.col(text)).alias("_digest"), text)
    leaked = find_leaks(texts, benchmark, "_digest", text=text).select("_digest").distinct()
    return documents.join(leaked, F.md5(F.col(text)) == F.col("_digest"), "left_anti")
