"""Text helpers: place-name normalization and trigram sets.

Trigram sets are built from built-in array expressions. Accent stripping needs
Unicode decomposition, which Spark has no expression for, so it is a small
Arrow-batched pandas function; everything around it stays in built-ins.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strip_marks(text: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents(texts: pd.Series) -> pd.Series:
    """Decompose each text and drop its combining marks (NULL stays NULL)."""
    return texts.map(lambda t: None if t is None else _strip_marks(t))


def normalize_place(c: Column) -> Column:
    """Lowercase, accents stripped, trimmed, inner runs of white space collapsed to one space."""
    lowered = F.lower(c)
    return F.when(
        lowered.isNotNull(),
        F.trim(F.regexp_replace(strip_accents(lowered), r"\s+", " ")),
    )


def trigrams(c: Column) -> Column:
    """Set of word trigrams of a text.

    The text is lowercased and split into words at every character that is not a
    letter or digit; each word is padded with two spaces before and one after,
    and all three-character substrings are taken. NULL text gives an empty set.
    """
    words = F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def packed_text(c: str | Column) -> Column:
    """Text as bytes, with lower-case hex digits two to a byte: ids take half the space in a shuffle.

    Different texts have different bytes. ``unpacked_text`` gives the text again.
    """
    text = F.col(c) if isinstance(c, str) else c
    digits = F.unhex(text)
    return F.when(F.lower(F.hex(digits)) == text, F.concat(F.unhex(F.lit("01")), digits)).otherwise(
        F.concat(F.unhex(F.lit("00")), text.cast("binary"))
    )


def unpacked_text(c: str | Column) -> Column:
    """The text that ``packed_text`` made the bytes of."""
    packed = F.col(c) if isinstance(c, str) else c
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.unhex(F.lit("01")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
