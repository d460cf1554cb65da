"""Personal identifiers in whole texts, found by format and by bootstrapped context.

Formats find e-mail addresses, IP addresses, card and phone numbers. The words in front of
these seeds form lexical patterns. Patterns, their seeds and the identifier-like words that
speak against them make a graph, scored over a few rounds: a pattern is as good as what it
introduces, and a word as good as its best pattern. Words behind confident patterns are identifiers that no format
describes. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.workspace import ensure_checkpoint_dir

# Every pattern can start once per run of its characters and takes runs without backtracking,
# so that long texts of digits or letters are read in one pass.
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A word of at least six characters with a digit in it.
IDENTIFIER = r"(?<![A-Za-z0-9@._+/-])(?=[A-Za-z@._+/-]*+[0-9])[A-Za-z0-9@._+/-]{6,}+"
CONTEXT_CHARS = 60
SPAN = "array<struct<start:int,end:int,value:string>>"
# Segments of some thousand characters end behind a character that no identifier can hold, behind
# a letter and a space or, where no phone number can have begun, between two decimal numbers.
_APART = r"[^A-Za-z0-9@._%+/ ()-]|(?<=[A-Za-z]) "
_DECIMALS = r"(?<=\.[0-9]{1,6}) (?=[0-9]{1,6}\.)"
SEGMENT = rf"(?s)[^+]{{4000}}[^+]*?(?:{_APART}|{_DECIMALS})|.{{0,4000}}.*?(?:{_APART}|\z)"
SEGMENTS = "array<struct<start:int,end:int,lead:string,text:string>>"

MIN_SEEDS = 3
CONFIDENCE = 0.7
ROUNDS = 3


def segments_of(text: Column) -> Column:
    """The text in segments that no identifier crosses, each with its place and what stands before it.

    Searching them one by one keeps the time for a text in proportion to its length.
    """
    def add(done: Column, part: Column) -> Column:
        end = done["at"] + F.length(part)
        segment = F.struct(done["at"].alias("start"), end.alias("end"), done["lead"].alias("lead"), part.alias("text"))
        return F.struct(
            end.alias("at"), F.right(part, F.lit(CONTEXT_CHARS)).alias("lead"),
            F.concat(done["segments"], F.array(segment)).alias("segments"),
        )

    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("lead"), F.array().cast(SEGMENTS).alias("segments"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(SEGMENT), F.lit(0)), none, add, lambda done: done["segments"])


def spans_of(text: Column, pattern: str) -> Column:
    """Start, end and value of all matches from left to right, in characters, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(gaps, matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    walked = F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), none, add, lambda done: done["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(F.array().cast(SPAN))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits satisfy the checksum of card numbers."""
    backwards = F.reverse(digits_of(value))

    def share(i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    places = F.sequence(F.lit(1), F.length(backwards))
    return F.aggregate(F.transform(places, share), F.lit(0), lambda a, b: a + b) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.regexp_like(value, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    "card": passes_luhn,
    "phone": lambda value: F.length(digits_of(value)).between(9, 15),
}


def by_format(text: Column) -> dict[str, Column]:
    """Valid spans per kind. Matches that fail the kind's check are dropped, not tried again."""
    def valid(kind: str):
        return lambda span: VALID[kind](span["value"])

    return {kind: F.filter(spans_of(text, pattern), valid(kind)) for kind, pattern in FORMATS.items()}


def context_of(text: Column, start: Column) -> Column:
    """What stands before a position: up to two words and the beginning of the next, with digits masked."""
    before = F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
    near = F.regexp_extract(before, r"(?:\S++\s++){0,2}\S*+$", 0)
    return F.regexp_replace(F.regexp_replace(F.lower(near), "[0-9]", "0"), r"\s+", " ")


def scan(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Key, text hash, spans per kind, and ``words``: seeds and identifier-like words with their context."""

    def search(segment: Column) -> Column:
        return F.struct(
            segment["start"].alias("at"), F.length(segment["lead"]).alias("shift"),
            F.concat(segment["lead"], segment["text"]).alias("wide"),
            *(spans.alias(kind) for kind, spans in by_format(segment["text"]).items()),
            spans_of(segment["text"], IDENTIFIER).alias("other"),
        )

    def placed(kind: str):
        return lambda f: F.transform(
            f[kind], lambda s: F.struct((s["start"] + f["at"]).alias("start"), (s["end"] + f["at"]).alias("end"), s["value"].alias("value"))
        )

    def words_in(f: Column) -> Column:
        def in_context(seed: bool):
            return lambda s: F.struct(
                (s["start"] + f["at"]).alias("start"), (s["end"] + f["at"]).alias("end"), s["value"].alias("value"),
                context_of(f["wide"], s["start"] + f["shift"]).alias("context"), F.lit(seed).alias("seed"),
            )

        def is_apart(w: Column) -> Column:
            return ~reduce(or_, (F.exists(f[kind], lambda s: (w["start"] < s["end"]) & (s["start"] < w["end"])) for kind in FORMATS))

        seeds = F.flatten(F.array(*(f[kind] for kind in FORMATS)))
        return F.concat(F.transform(seeds, in_context(True)), F.transform(F.filter(f["other"], is_apart), in_context(False)))

    whole = F.coalesce(F.col(text), F.lit(""))
    return (
        documents.select(F.col(key).alias("key"), F.xxhash64(whole).alias("text_hash"), F.transform(segments_of(whole), search).alias("found"))
        .select(
            "key", "text_hash", *(F.flatten(F.transform("found", placed(kind))).alias(kind) for kind in FORMATS),
            F.flatten(F.transform("found", words_in)).alias("words"),
        )
    )


def confident_patterns(words: DataFrame) -> DataFrame:
    """Contexts that introduce identifiers, from rows (context, value, seed).

    Unseen words are what patterns are there to find, so they do not count, except stray ones,
    which mostly follow patterns without seeds. Seeds keep score 1 and stray words begin at 0.
    In each round a pattern scores the mean of its words, with one unknown word added, and a
    word the best of its patterns. Only patterns with MIN_SEEDS different seeds count, and only
    those with a letter in them.
    """
    links = (
        words.filter(F.regexp_like("context", F.lit(r"\p{L}")))
        .groupBy("context", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("times"))
    )
    links = links.join(links.groupBy("context").agg(F.count_if("seed").alias("seeds")), "context")
    astray = F.sum(F.when(F.col("seeds") == 0, F.col("times")).otherwise(-F.col("times"))) > 0
    stray = (
        links.filter(~F.col("seed")).groupBy("value").agg(astray.alias("stray"), F.max("seeds").alias("most"))
        .filter(F.col("stray") & (F.col("most") >= MIN_SEEDS)).select("value", "stray")
    )
    links = (
        links.filter(F.col("seeds") >= MIN_SEEDS).join(stray, "value", "left")
        .filter(F.col("seed") | F.col("stray")).select("context", "value", "seed").checkpoint()
    )
    scored = links.withColumn("score", F.col("seed").cast("double"))
    for turn in range(ROUNDS):
        patterns = scored.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("pattern_score"))
        if turn == ROUNDS - 1:
            return patterns.filter(F.col("pattern_score") >= CONFIDENCE).select("context")
        words_now = links.filter(~F.col("seed")).join(patterns, "context").groupBy("value").agg(F.max("pattern_score").alias("word_score"))
        scored = links.join(words_now, "value", "left").select(
            "context", "value", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("word_score", F.lit(0.0))).alias("score")
        )


def find_identifiers(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row ``key``, ``text_hash``, the spans of each kind, and ``context``: spans found by pattern.

    NULL and empty texts have no spans. Rows that repeat both key and text have equal spans.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    scanned = scan(documents, key, text).checkpoint()
    words = scanned.select("key", "text_hash", F.explode("words").alias("w")).select("key", "text_hash", "w.*")
    patterns = confident_patterns(words)
    discovered = (
        words.filter(~F.col("seed")).join(patterns, "context", "left_semi")
        .groupBy(F.col("key").alias("_key"), F.col("text_hash").alias("_hash"))
        .agg(F.array_sort(F.collect_set(F.struct("start", "end", "value"))).alias("context"))
    )
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash"))
    return scanned.drop("words").join(discovered, same, "left").select(
        "key", "text_hash", *FORMATS, F.coalesce("context", F.array().cast(SPAN)).alias("context")
    )


def as_text(kind: str) -> Column:
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def span_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per kind, a digest of the spans found by format, and all spans as kind:start:end."""
    by_kind = F.array_join(F.flatten(F.array(*map(as_text, FORMATS))), ",")
    every = F.array_join(F.flatten(F.array(*map(as_text, [*FORMATS, "context"]))), ",")
    return find_identifiers(documents, key, text).select(
        F.col("key").alias(key), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(by_kind, 256).alias("base_sha256"), every.alias("spans"),
    )


def mask_identifiers(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every identifier replaced by its kind in angle brackets.

    Texts without identifiers, NULL ones included, stay as they are.
    """
    def with_mask(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"], s["end"], F.lit(f"<{kind}>").alias("mask")))

    marked = F.flatten(F.array(*map(with_mask, [*FORMATS, "context"])))
    spans = (
        find_identifiers(documents, key, text)
        .select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash"), F.array_sort(marked).alias("_spans"))
        .filter(F.size("_spans") > 0).dropDuplicates(["_key", "_hash"])
    )
    whole = F.col(text)

    def mask_segment(segment: Column) -> Column:
        def cut(done: Column, span: Column) -> Column:
            fresh = span["start"] >= done["at"]
            gap = F.substring(segment["text"], done["at"] - segment["start"] + 1, span["start"] - done["at"])
            return F.struct(
                F.greatest(done["at"], span["end"]).alias("at"),
                F.when(fresh, F.concat(done["text"], gap, span["mask"])).otherwise(done["text"]).alias("text"),
            )

        own = F.filter("_spans", lambda s: (s["start"] >= segment["start"]) & (s["start"] < segment["end"]))
        return F.aggregate(
            own, F.struct(segment["start"].alias("at"), F.lit("").alias("text")), cut,
            lambda done: F.concat(done["text"], F.substring(segment["text"], done["at"] - segment["start"] + 1, segment["end"] - done["at"])),
        )

    masked = F.array_join(F.transform(segments_of(whole), mask_segment), "")
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(F.coalesce(whole, F.lit(""))) == F.col("_hash"))
    return (
        documents.join(spans, same, "left")
        .withColumn(text, F.when(F.col("_spans").isNull(), whole).otherwise(masked))
        .select(*documents.columns)
    )
