"""Quality rules whose cutoffs keep the share of wrongly rejected documents in check.

Cutoffs are learned per stratum from labelled documents. One is admitted only when an exact
binomial test shows that the rule rejects no more than the allowed share of good documents.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.workspace import ensure_checkpoint_dir

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rules reject documents above a cutoff. Cutoffs are tried from the mildest on.
RULES = {
    "symbols_per_word": [2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1],
    "upper_case_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "duplicate_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "repeated_word_share": [0.29, 0.25, 0.2, 0.15, 0.1],
}


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found at least twice."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    hashes = np.fromiter((hash(w) for w in words), dtype=np.int64, count=len(words)).view(np.uint64)
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    likely = np.zeros(n, dtype=bool)
    likely[order[1:][same]] = likely[order[:-1][same]] = True
    # Equal hashes are only a hint: the windows themselves are compared.
    places = np.flatnonzero(likely)
    found = Counter(tuple(words[i:i + size]) for i in places)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for i in places:
        if found[tuple(words[i:i + size])] > 1:
            covered[i] += 1
            covered[i + size] -= 1
    return int((np.cumsum(covered) > 0).sum())


def counts_of(text: str | None) -> tuple[int, ...]:
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    spaces = sum(map(text.count, " \t\n\x0b\x0c\r"))
    return (
        len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), len(raw) - len(raw.translate(None, UPPER)),
    )


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]


def text_counts(text: Column) -> Column:
    """Struct of COUNTS over the whole text; a NULL text counts as empty."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counts_of(t) for t in texts], columns=COUNTS, dtype="int64")

    return counted(text)


def rule_values() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "upper_case_share": share("n_upper", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial over n trials with chance p, summed from the largest term down."""
    if k >= n * p:
        return 1.0
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log(1 - p))
    total = 0.0
    while k >= 0 and term > total * 1e-15:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(total, 1.0)


@dataclass(frozen=True)
class Risk:
    """Of the good documents in a stratum, all rules together may reject ``share``,
    and with chance ``doubt`` at most is this wrong for any stratum."""

    share: float = 0.04
    doubt: float = 0.05
    good_weight: float = 20.0


def pick_cutoff(cutoffs: list[float], good_above: list[int], bad_above: list[int], good: int, bad: int,
                share: float, doubt: float, good_weight: float) -> float | None:
    """The most useful cutoff among those admitted by the exact test, or None.

    Cutoffs are tested in their fixed order until one fails, which needs no correction for
    their number. Useful is the share of bad documents rejected, less the weighted share of good ones.
    """
    best, gain = None, 0.0
    for cutoff, wrong, right in zip(cutoffs, good_above, bad_above):
        if good == 0 or chance_of_at_most(wrong, good, share) > doubt:
            break
        now = right / max(bad, 1) - good_weight * wrong / good
        if now > gain:
            best, gain = cutoff, now
    return best


def learn_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str, key: str = "doc_id", label: str = "quality",
                  risk: Risk = Risk()) -> dict[tuple[str | None, str], float]:
    """Cutoffs by (stratum, rule), from labels 1 (good) and 0 (bad).

    The allowed share is divided among the rules, the doubt among all tests of rules in strata.
    ``stratum`` must be a column of few values, such as the language: only counts per value,
    rule and cutoff reach the driver. Of different labels for one key the smaller one counts.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).dropna().groupBy("_key").agg(F.min("_label").alias("_label"))
    good, bad = (F.col("_label") == 1).cast("long"), (F.col("_label") != 1).cast("long")
    above = [
        F.sum(F.when(value > cutoff, kind).otherwise(0)).alias(f"{rule}:{i}:{name}")
        for rule, value in rule_values().items()
        for i, cutoff in enumerate(RULES[rule])
        for name, kind in (("good", good), ("bad", bad))
    ]
    rows = (
        counted.filter(~F.col("base_failed")).join(known, F.col(key) == F.col("_key"))
        .groupBy(stratum).agg(F.sum(good).alias("good"), F.sum(bad).alias("bad"), *above).collect()
    )
    cutoffs = {}
    for row in rows:
        for rule, tried in RULES.items():
            seen = {name: [row[f"{rule}:{i}:{name}"] for i in range(len(tried))] for name in ("good", "bad")}
            cutoff = pick_cutoff(tried, seen["good"], seen["bad"], row["good"], row["bad"],
                                 risk.share / len(RULES), risk.doubt / (len(RULES) * len(rows)), risk.good_weight)
            if cutoff is not None:
                cutoffs[row[stratum], rule] = cutoff
    return cutoffs


def judge_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """Counts and verdict of every row: key, COUNTS, ``base_failed`` and ``kept``.

    Base rules reject texts under 20 words or with over 30 % of their words in repeated
    windows. The others are judged by the learned cutoffs of their stratum; a stratum with too
    few labels to prove a cutoff rejects nothing more.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    counted = (
        documents.select(F.col(key), F.col(stratum).alias("_stratum"), text_counts(F.col(text)).alias("_c"))
        .select(key, "_stratum", "_c.*")
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .checkpoint()
    )
    cutoffs = learn_cutoffs(counted, labels, "_stratum", key, risk=risk)
    values = rule_values()
    rejected = F.lit(False)
    for (where, rule), cutoff in cutoffs.items():
        rejected = rejected | (F.col("_stratum").eqNullSafe(F.lit(where)) & (values[rule] > cutoff))
    return counted.select(key, *COUNTS[:5], "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))
