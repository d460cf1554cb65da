"""Severity of toxic text by cumulative-link ordinal regression.

One weight vector over sparse word features is shared by all severity thresholds:
P(grade <= k) = sigmoid(cut[k] - score). The model is fitted on a bounded sample of
labelled documents. Every document is then scored over its whole text, passage by passage:
the worst passage decides, so that clean text around it does not hide it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
# A word also counts under its first letters, so that unseen endings are recognised.
STEM_LENGTH = 4
# Labelled documents used for fitting, their longest text, and features kept, at most.
MAX_SAMPLE = 6000
MAX_SAMPLE_CHARS = 200_000
MAX_FEATURES = 4000
MIN_DOCUMENTS = 4
# A document is toxic when grades above 0 have at least this probability together.
TOXIC_FROM = 0.3
# Words in a passage. The next passage starts halfway through it.
PASSAGE = 100
# Every so many clean documents, one is kept from the fit. Joined to texts of LONG words,
# at least this share of them must be judged clean.
HELD_OUT = 4
LONG = 10_000
SPARED = 0.95


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def features_of(word: str) -> list[str]:
    return [word, word[:STEM_LENGTH] + "*"] if len(word) > STEM_LENGTH else [word]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def damping(distinct_words: int) -> float:
    """Scores are damped in long texts, where rare words turn up by chance."""
    return 1.0 / np.sqrt(max(distinct_words, 25))


@dataclass(frozen=True)
class SeverityModel:
    """Weights of features and the ordered cuts between grades 0, 1, 2, ..."""

    weights: dict[str, float]
    cuts: tuple[float, ...]

    def grade_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """One row per score, one column per grade."""
        below = sigmoid(np.asarray(self.cuts)[None, :] - scores[:, None])
        edge = np.ones((len(scores), 1))
        return np.diff(np.hstack([0 * edge, below, edge]), axis=1)


class WordWeights(dict):
    """Weight of a whole word, summed over its features when first asked for."""

    LIMIT = 500_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= self.LIMIT:
            self.clear()
        value = sum(self.weights.get(f, 0.0) for f in features_of(word))
        self[word] = value
        return value


@dataclass
class Incidence:
    """Features of a sample as a sparse matrix: in how many distinct words each one occurs."""

    names: list[str]
    rows: np.ndarray
    cols: np.ndarray
    values: np.ndarray


def incidence(texts: list[str]) -> Incidence:
    place: dict[str, int] = {}
    cols, values, sizes = [], [], []
    for text in texts:
        ids = [place.setdefault(f, len(place)) for w in set(words_of(text)) for f in features_of(w)]
        found, times = np.unique(np.array(ids, dtype=np.int32), return_counts=True)
        cols.append(found)
        values.append(times.astype(np.float32))
        sizes.append(len(found))
    rows = np.repeat(np.arange(len(texts)), sizes)
    none = np.zeros(0, dtype=np.int32)
    return Incidence(list(place), rows, np.concatenate([none, *cols]), np.concatenate([none, *values]))


def presence(found: Incidence, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per feature, the number of clean and of toxic documents that have it."""
    of_toxic = toxic[found.rows]
    width = len(found.names)
    return np.bincount(found.cols[~of_toxic], minlength=width), np.bincount(found.cols[of_toxic], minlength=width)


def grades_of_flags(found: Incidence, toxic: np.ndarray) -> np.ndarray:
    """Severity grades for labels that only say toxic or not: 0 clean, 1 toxic, 2 densely toxic.

    A toxic document gets grade 2 when the share of its features that are typical of toxic
    documents is above the median share among them.
    """
    grades = toxic.astype(int)
    if not toxic.any() or toxic.all():
        return grades
    clean_in, toxic_in = presence(found, toxic)
    typical = (toxic_in >= MIN_DOCUMENTS) & (toxic_in / toxic.sum() > 10 * (clean_in + 0.5) / (~toxic).sum())
    size = np.bincount(found.rows, minlength=len(toxic))
    share = np.bincount(found.rows, typical[found.cols], minlength=len(toxic)) / np.maximum(size, 1)
    grades[toxic & (share > np.median(share[toxic]))] = 2
    return grades


def telling_features(found: Incidence, toxic: np.ndarray) -> np.ndarray:
    """The features whose presence differs most surely between clean and toxic documents."""
    clean_in, toxic_in = (n + 0.5 for n in presence(found, toxic))
    odds = np.log(toxic_in / (toxic.sum() + 1 - toxic_in + 0.5)) - np.log(clean_in / ((~toxic).sum() + 1 - clean_in + 0.5))
    surety = np.abs(odds) / np.sqrt(1 / clean_in + 1 / toxic_in)
    surety[clean_in + toxic_in <= MIN_DOCUMENTS] = 0
    best = np.argsort(-surety, kind="stable")[:MAX_FEATURES]
    return best[surety[best] > 0]


def fit(texts: list[str], grades: np.ndarray | None = None, toxic: np.ndarray | None = None,
        rounds: int = 200, ridge: float = 3e-6) -> SeverityModel:
    """Weights fitted on the sample, and cuts that spare long clean texts.

    Give ordinal ``grades`` from 0, or ``toxic`` flags from which grades are derived.
    Without texts, or with grade 0 alone, the model says grade 0 for every text.
    """
    given = np.asarray(grades if grades is not None else toxic, dtype=int)
    apart = np.flatnonzero(given == 0)[HELD_OUT - 1::HELD_OUT]
    rest = np.delete(np.arange(len(texts)), apart)
    flags = {"grades": given[rest]} if grades is not None else {"toxic": given[rest]}
    return spare_long_texts(fit_sample([texts[i] for i in rest], **flags, rounds=rounds, ridge=ridge), [texts[i] for i in apart])


def fit_sample(texts: list[str], grades: np.ndarray | None = None, toxic: np.ndarray | None = None,
               rounds: int = 200, ridge: float = 3e-6) -> SeverityModel:
    """Maximum-likelihood cumulative-link fit by Adam on all the texts."""
    found = incidence(texts)
    grades = np.asarray(grades, dtype=int) if grades is not None else grades_of_flags(found, np.asarray(toxic, dtype=bool))
    top = int(grades.max()) if len(grades) else 0
    if top == 0:
        return SeverityModel({}, (35.0,))
    kept = telling_features(found, grades > 0)
    m, n = len(kept), len(texts)
    column = np.full(len(found.names), -1)
    column[kept] = np.arange(m)
    used = column[found.cols] >= 0
    rows, cols = found.rows[used], column[found.cols[used]]
    scale = np.array([damping(len(set(words_of(t)))) for t in texts])
    values = found.values[used] * scale[rows]
    share = np.array([(grades <= k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    # The first cut is free; the others are positive steps up from the one before.
    theta = np.concatenate([np.zeros(m), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        steps = np.exp(theta[m + 1:])
        cuts = theta[m] + np.concatenate([[0.0], np.cumsum(steps)])
        score = np.bincount(rows, values * theta[cols], minlength=n)
        around = np.concatenate([[-np.inf], cuts, [np.inf]])
        low, high = sigmoid(around[grades] - score), sigmoid(around[grades + 1] - score)
        low[grades == 0], high[grades == top] = 0.0, 1.0
        likely = np.maximum(high - low, 1e-12) * n
        d_low, d_high = low * (1 - low) / likely, high * (1 - high) / likely
        d_cut = np.bincount(grades, d_low, minlength=top + 1)[1:] - np.bincount(grades, d_high, minlength=top + 1)[:top]
        slope = np.empty_like(theta)
        slope[:m] = np.bincount(cols, values * (d_high - d_low)[rows], minlength=m) + ridge * theta[:m]
        slope[m] = d_cut.sum()
        slope[m + 1:] = np.cumsum(d_cut[::-1])[::-1][1:] * steps
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        theta -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    cuts = theta[m] + np.concatenate([[0.0], np.cumsum(np.exp(theta[m + 1:]))])
    names = [found.names[i] for i in kept]
    return SeverityModel({f: float(w) for f, w in zip(names, theta[:m])}, tuple(float(c) for c in cuts))


def passages_of(words: list[str]) -> Iterator[list[str]]:
    """The whole text, where thinly spread words add up, and the overlapping passages of a longer one."""
    yield words
    if len(words) > PASSAGE:
        for start in range(0, len(words) - PASSAGE // 2, PASSAGE // 2):
            yield words[start:start + PASSAGE]


def scores(model: SeverityModel, texts: Iterable[str | None], known: WordWeights | None = None) -> np.ndarray:
    """The score of each text's worst passage."""
    known = WordWeights(model.weights) if known is None else known

    def score(words: list[str]) -> float:
        distinct = set(words)
        return sum(map(known.__getitem__, distinct)) * damping(len(distinct))

    return np.array([max(map(score, passages_of(words_of(text)))) for text in texts], dtype=float)


def spare_long_texts(model: SeverityModel, clean: list[str]) -> SeverityModel:
    """The model with all cuts raised as far as long clean texts need it.

    The more passages a text has, the higher its worst one scores by chance. Clean texts the
    model was not fitted on are joined to long ones, which show how high that is.
    """
    long_texts, part, size = [], [], 0
    for text in clean:
        part.append(text)
        size += len(words_of(text))
        if size >= LONG or text is clean[-1]:
            long_texts.append("\n".join(part))
            part, size = [], 0
    if not long_texts:
        return model
    highest = np.quantile(scores(model, long_texts), SPARED, method="higher")
    toxic_from = model.cuts[0] + np.log(TOXIC_FROM / (1 - TOXIC_FROM))
    lift = max(0.0, float(highest - toxic_from) + 1e-6)
    return SeverityModel(model.weights, tuple(c + lift for c in model.cuts))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                    text: str = "text", limit: int = MAX_SAMPLE) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``limit`` labelled documents, chosen by a hash of their key.

    Labels without a value and texts over MAX_SAMPLE_CHARS are left out, so what reaches
    the driver is bounded whatever the size of the corpus.
    """
    chosen = (
        labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
        .dropna()
        .orderBy(F.xxhash64("_key"), "_key", "_label")
        .limit(limit)
    )
    texts = documents.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = (
        texts.join(chosen, "_key")
        .filter(F.length("_text") <= MAX_SAMPLE_CHARS)
        .orderBy("_key", "_text").limit(limit).collect()
    )
    return [r["_text"] for r in rows], np.array([r["_label"] for r in rows], dtype=int)


def severity(text: Column, model: SeverityModel) -> Column:
    """Struct of ``grade``, ``expected`` severity and the ``chance`` of any toxicity, all of the worst passage.

    The grade is 0 below a chance of TOXIC_FROM, else the likeliest one above 0. NULL and empty texts score like a text without any known word.
    """

    @F.pandas_udf("grade int, expected double, chance double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        odds = model.grade_probabilities(scores(model, texts, known))
        return pd.DataFrame({
            "grade": np.where(odds[:, 0] > 1 - TOXIC_FROM, 0, 1 + odds[:, 1:].argmax(axis=1)).astype("int32"),
            "expected": odds @ np.arange(odds.shape[1]),
            "chance": 1 - odds[:, 0],
        })

    known = WordWeights(model.weights)
    return judge(text)


def score_documents(documents: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """The documents with columns ``severity`` (grade), ``expected_severity``, ``toxic_chance`` and ``toxic``."""
    return (
        documents.withColumn("_judged", severity(F.col(text), model))
        .withColumns({
            "severity": F.col("_judged.grade"),
            "expected_severity": F.col("_judged.expected"),
            "toxic_chance": F.col("_judged.chance"),
            "toxic": F.col("_judged.grade") > 0,
        })
        .drop("_judged")
    )
