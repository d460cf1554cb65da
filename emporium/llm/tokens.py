"""Token counts of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space that the split pattern can't take in one go; the characters are those it calls white space.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
# White space that the split pattern joins with a following space.
JOINED_SPACE = re.compile(r"\s (?!\S)")


def vocabulary_file(path: str | None = None) -> str:
    """The given rank file, or the default one in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class ByteEncoder:
    """Encodes texts by a byte-level BPE vocabulary, white space of any length included."""

    def __init__(self, merges: dict[bytes, int]):
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.merges = merges

    @cached_property
    def piece(self) -> tiktoken.Encoding:
        """Takes a whole text as one piece."""
        return tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=self.merges, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The token ids. The split pattern takes a run of white space but for its last character
        as one piece, so long runs are handed over as such."""
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.words.encode_ordinary(text[start:run.start()])
            ids += self.piece.encode_ordinary(text[run.start():end])
            start = end
        return ids + self.words.encode_ordinary(text[start:])


class TokenCounter:
    """Counts tokens, remembering the counts of words seen before."""

    LIMIT = 400_000

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoder = ByteEncoder({base64.b64decode(token): int(rank) for token, rank in pairs})
        self.known: dict[str, int] = {}

    def whole(self, text: str) -> int:
        return len(self.encoder.encode(text))

    def count(self, text: str | None) -> int:
        """Tokens of the text. The split pattern never joins a word with the one before it,
        so counts of words with their leading space add up, unless white space piles up."""
        if not text:
            return 0
        if JOINED_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        known, total = self.known, self.whole(first)
        for word in rest:
            n = known.get(word)
            if n is None:
                n = self.whole(" " + word)
                if len(word) < 50:
                    if len(known) >= self.LIMIT:
                        known.clear()
                    known[word] = n
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(ranks: bytes) -> TokenCounter:
    return TokenCounter(ranks)


def token_count(text: Column, vocabulary: str | None = None) -> Column:
    """Number of tokens as a long; 0 for NULL and empty texts.

    The rank file is read here and sent along, so executors need no copy of it.
    """
    with open(vocabulary_file(vocabulary), "rb") as file:
        ranks = file.read()

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counter = _counter(ranks)
        return pd.Series(np.array([counter.count(t) for t in texts], dtype=np.int64))

    return counted(text)


def token_ids(text: Column, vocabulary: str | None = None) -> Column:
    """The token ids of a text as an array of int; empty for NULL and empty texts."""
    with open(vocabulary_file(vocabulary), "rb") as file:
        ranks = file.read()

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        encoder = _counter(ranks).encoder
        return pd.Series([np.array(encoder.encode(t) if t else [], dtype=np.int32) for t in texts], dtype=object)

    return encoded(text)
