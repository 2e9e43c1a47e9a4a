"""Text quality classifier: a linear support vector machine on naive Bayes features.

A text is described by which byte trigrams it holds, plus how often a word
repeats the one before it, in steps.  Each indicator is scaled by the log ratio
of its frequency in good and bad texts, and a hinge-loss model is fitted to the
scaled indicators by dual coordinate descent.  A logistic curve turns margins
into scores from 0 to 1.

The model is fitted on a bounded sample of labelled texts; scoring reads every
text in full, in batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import chunks, per_text, split_words

TRIGRAM_SLOTS = 1 << 16
REPEAT_STEPS = 8
FEATURES = TRIGRAM_SLOTS + REPEAT_STEPS
#: At most this many labelled texts of each class are fitted.
SAMPLE_PER_CLASS = 4000


def text_features(texts) -> Iterator[np.ndarray]:
    """Indexes of the indicators that hold for each text; none for an empty or null text."""
    seen = np.zeros(TRIGRAM_SLOTS, bool)
    for part in chunks(texts):
        group = texts[part]
        words = split_words(group)
        repeats = np.zeros(len(words.hashes), np.int64)
        repeats[1:] = words.hashes[1:] == words.hashes[:-1]
        counts = np.diff(words.first)
        share = per_text(words.first, repeats) / np.maximum(counts, 1)
        step = np.ceil(share * REPEAT_STEPS - 0.4).clip(0, REPEAT_STEPS - 1).astype(np.int64)
        for text, repeat, n in zip(group, step, counts, strict=True):
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
            if not n:
                yield np.zeros(0, np.int64)
                continue
            slots = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(16)
            seen[slots] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield np.append(found, TRIGRAM_SLOTS + repeat)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` already hold the naive Bayes scaling; ``scaling`` is needed for a text's length norm."""

    weights: np.ndarray
    scaling: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, found: np.ndarray) -> float:
        norm = np.sqrt(self.scaling[found] @ self.scaling[found]) or 1.0
        margin = self.weights[found].sum() / norm + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def _descend(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, cost: float, passes: int) -> np.ndarray:
    """Weights of the hinge-loss model, one dual variable at a time; the last weight is the bias."""
    w = np.zeros(FEATURES + 1)
    alpha = np.zeros(len(y))
    order = np.random.default_rng(0)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(y)):
            gradient = y[i] * (values[i] @ w[rows[i]] + w[-1]) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cost)  # scaled rows and the bias have length 1 each
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[rows[i]] += step * values[i]
                w[-1] += step
                largest = max(largest, abs(step))
                alpha[i] = new
        if largest < 1e-3:
            break
    return w


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins (Newton's method, lightly regularised)."""
    x = np.column_stack([margins, np.ones(len(margins))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * theta)
        theta = theta - step
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])


def fit_features(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 20) -> QualityModel:
    """Fit a model to the texts' indicators; with a single class, every score is near that class."""
    if not len(rows) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        flat = np.zeros(FEATURES)
        return QualityModel(flat, flat, 0.0, 1.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, FEATURES))
    for found, label in zip(rows, good, strict=True):
        counts[int(label), found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[r] / (np.sqrt(ratio[r] @ ratio[r]) or 1.0) for r in rows]
    w = _descend(rows, values, np.where(good, 1.0, -1.0), cost, passes)
    margins = np.array([v @ w[r] + w[-1] for r, v in zip(rows, values, strict=True)])
    return QualityModel(w[:-1] * ratio, ratio, float(w[-1]), *_calibrate(margins, good))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on up to ``sample_per_class`` labelled texts of each class, chosen by a hash of their ids.

    Labels are 1 for good and 0 for bad; null labels and labels without a text are ignored.
    """
    known = labels.select(F.col(id_column).alias("_id"), F.col(label_column).alias("_good"))
    chosen = [known.where(F.col("_good") == c).orderBy(F.xxhash64("_id"), "_id").limit(sample_per_class) for c in (0, 1)]
    # Two bounded samples of ids, whatever the number of labels.
    sample = F.broadcast(chosen[0].unionAll(chosen[1]))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(sample, "_id")

    def describe(batches):
        for batch in batches:
            found = [f.astype("<i4").tobytes() for f in text_features(batch["_text"].tolist())]
            yield pd.DataFrame({"id": batch["_id"], "good": batch["_good"], "found": found})

    kind = docs.schema[id_column].dataType.simpleString()
    rows = texts.mapInPandas(describe, f"id {kind}, good int, found binary").toPandas().sort_values(["id", "good"])
    return fit_features([np.frombuffer(f, "<i4").astype(np.int64) for f in rows["found"]], rows["good"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """The documents' rows with a column ``score`` from 0 (bad) to 1 (good).

    A null text scores as an empty one: what the model gives a text without any indicator.
    """
    score = F.pandas_udf(_scorer(docs, model), "double")
    return docs.withColumn("score", score(F.coalesce(F.col(text_column), F.lit(""))))


def _scorer(docs: DataFrame, model: QualityModel):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(f) for f in text_features(texts.tolist())], dtype="float64")

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return score
