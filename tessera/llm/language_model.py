"""Scoring text with a hashed maximum-entropy language model.

The probability of a word is factored: first its class, given by its last two
bytes, then the word within the class, by binary choices that each halve the
class's words by one bit of their hashes.  The class is predicted by a softmax
and every choice by a logistic function over hashed features: pairs of
preceding words' classes, the preceding word, and the word before that (a skip
feature).  So context also tells words of one class apart.  Where the choices
end, few words are left, and these follow their smoothed counts.  With all
weights at zero the model equals the smoothed unigram model, so training starts
from there.

Training makes rounds over disjoint parts of the training texts.  In a round
every task descends on its own texts from the common weights; the tasks'
weights are then averaged with Spark.  Word counts are a distributed table:
words that make up at least ``1/COMMON_SHARE`` of all tokens are sent to the scoring tasks, all
others are looked up by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import chunks, mix, per_text, split_words

CLASSES = 32
SLOTS = 1 << 13
BATCH_TOKENS = 1 << 13
#: Choices within a class and weights for them grow with the counted vocabulary, up to 1 MB in all,
#: as the driver averages them and every task holds them.
WORDS_PER_LEAF = 32
MOST_CHOICES = 12
WORD_SLOTS = (1 << 14, 1 << 17)
#: No more words than this can each make up 1/COMMON_SHARE of the tokens.
COMMON_SHARE = 1_000_000
_END = np.uint64(0x5EED0E0F7E47)
_END_CLASS = 0
_FLUSH_WORDS = 1 << 21


def text_tokens(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with one end token per text, their classes, and where each text begins."""
    words = split_words(texts)
    last = words.data[words.ends - 1].astype(np.uint64) << np.uint64(8) | words.data[np.maximum(words.ends - 2, 0)]
    classes = (mix(last) % np.uint64(CLASSES)).astype(np.int64)
    stops = words.first[1:]
    first = words.first + np.arange(len(words.first))
    return (np.insert(words.hashes, stops, _END).view(np.int64), np.insert(classes, stops, _END_CLASS), first)


def context_features(tokens: np.ndarray, classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What stands before each token within its own text: slots of four features, and the two preceding words."""
    n = len(tokens)
    place = np.arange(n) - np.repeat(first[:-1], np.diff(first))

    def before(values: np.ndarray, k: int, outside: int) -> np.ndarray:
        moved = np.full(n, outside, np.int64)
        moved[k:] = values[:-k] if k < n else values[:0]
        return np.where(place >= k, moved, outside)

    c1, c2, c3 = (before(classes, k, CLASSES) for k in (1, 2, 3))
    w1, w2 = before(tokens, 1, 1), before(tokens, 2, 2) ^ (1 << 40)
    keys = (c1 * 64 + c2 + (1 << 20), (c1 * 64 + c2) * 64 + c3 + (1 << 21), w1, w2)
    return np.stack([(mix(k.view(np.uint64)) >> np.uint64(51)).astype(np.int64) for k in keys], axis=1), np.stack([w1, w2], axis=1)


def _log_classes(weights: np.ndarray, prior: np.ndarray, slots: np.ndarray) -> np.ndarray:
    logits = prior + weights[slots[:, 0]]
    for k in range(1, slots.shape[1]):
        logits += weights[slots[:, k]]
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return logits


@dataclass
class Priors:
    """The unigram model in the factors of the full one.

    ``classes`` holds log probabilities, ``leaves`` those of all choices together within each class, and
    ``odds`` the log odds of each choice, for each class as a heap.
    """

    classes: np.ndarray
    leaves: np.ndarray
    odds: np.ndarray
    word_slots: int

    @classmethod
    def from_masses(cls, masses: np.ndarray, words: int) -> Priors:
        """``masses`` has a row for each class and in it the smoothed counts behind each outcome of the choices."""
        total = masses.sum(axis=1)
        leaves = np.log(masses / total[:, None]).astype(np.float32).ravel()
        odds = np.zeros(masses.shape, np.float32)
        while masses.shape[1] > 1:
            halves = masses.reshape(len(masses), -1, 2)
            nodes = halves.shape[1]
            odds[:, nodes:2 * nodes] = np.log(halves[:, :, 1] / halves[:, :, 0])
            masses = halves.sum(axis=2)
        least, most = WORD_SLOTS
        return cls(np.log(total / total.sum()).astype(np.float32), leaves, odds.ravel(), min(most, max(least, 1 << (words // 16).bit_length())))

    @property
    def choices(self) -> int:
        return (len(self.odds) // CLASSES).bit_length() - 1

    def way(self, tokens: np.ndarray, classes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every token and choice the node and which way the token goes (0 or 1); and the same for each context feature's slots."""
        levels = np.arange(self.choices)
        leaf = (tokens & ((1 << self.choices) - 1))[:, None]
        node = (classes[:, None] << self.choices) + (1 << levels) + (leaf >> (self.choices - levels))
        bit = (leaf >> (self.choices - 1 - levels)) & 1
        keys = (words.T[:, :, None] ^ (node * 0x9E3779B97F4A7)).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return node, bit, (keys >> np.uint64(65 - self.word_slots.bit_length())).astype(np.int64)


def context_gain(weights: np.ndarray, priors: Priors, tokens: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How much likelier context makes each token than its count alone, as a natural logarithm."""
    slots, words = context_features(tokens, classes, first)
    by_class, by_word = weights[:SLOTS * CLASSES].reshape(SLOTS, CLASSES), weights[SLOTS * CLASSES:]
    gain = np.zeros(len(tokens))
    for i in range(0, len(tokens), BATCH_TOKENS):
        part = slice(i, i + BATCH_TOKENS)
        y = classes[part]
        node, bit, cells = priors.way(tokens[part], y, words[part])
        odds = priors.odds[node] + by_word[cells[0]] + by_word[cells[1]]
        against = 1 + np.exp(np.clip(np.where(bit == 1, -odds, odds), -40, 40))  # so that the product stays finite
        leaf = (y << priors.choices) + (tokens[part] & ((1 << priors.choices) - 1))
        gain[part] = (_log_classes(by_class, priors.classes, slots[part])[np.arange(len(y)), y] - priors.classes[y]
                      - np.log(against.prod(axis=1, dtype=float)) - priors.leaves[leaf])
    return gain


@dataclass
class Descent:
    """One task's gradient descent with a step size per weight; weights of classes come first, then those of choices."""

    weights: np.ndarray
    priors: Priors
    rate: float = 0.3
    tokens: int = 0

    def __post_init__(self):
        self.by_class, self.by_word = self.weights[:SLOTS * CLASSES].reshape(SLOTS, CLASSES), self.weights[SLOTS * CLASSES:]
        self.class_squares = np.full_like(self.by_class, 1e-6)
        self.word_squares = np.full_like(self.by_word, 4.0)

    def learn(self, tokens: np.ndarray, classes: np.ndarray, first: np.ndarray) -> None:
        slots, words = context_features(tokens, classes, first)
        columns = np.arange(CLASSES)
        for i in range(0, len(classes), BATCH_TOKENS):
            part, y = slots[i:i + BATCH_TOKENS], classes[i:i + BATCH_TOKENS]
            error = np.exp(_log_classes(self.by_class, self.priors.classes, part))
            error[np.arange(len(y)), y] -= 1
            cells = (part[:, :, None] * CLASSES + columns).ravel()
            spread = np.broadcast_to(error[:, None, :], (*part.shape, CLASSES)).ravel()
            gradient = np.bincount(cells, spread, SLOTS * CLASSES).reshape(SLOTS, CLASSES) / len(y)
            self.class_squares += gradient ** 2
            self.by_class -= (self.rate * gradient / np.sqrt(self.class_squares)).astype(np.float32)
            self._learn_choices(tokens[i:i + BATCH_TOKENS], y, words[i:i + BATCH_TOKENS])
            self.tokens += len(y)

    def _learn_choices(self, tokens: np.ndarray, classes: np.ndarray, words: np.ndarray) -> None:
        node, bit, cells = self.priors.way(tokens, classes, words)
        odds = self.priors.odds[node] + self.by_word[cells[0]] + self.by_word[cells[1]]
        error = 1 / (1 + np.exp(-odds)) - bit
        gradient = np.bincount(cells.ravel(), np.tile(error.ravel(), 2), len(self.by_word)).astype(np.float32)
        self.word_squares += gradient ** 2
        self.by_word -= self.rate * gradient / np.sqrt(self.word_squares)


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(word, class, n)`` over all texts, the end of each text counted as a word."""
    def count(batches):
        held, size = [], 0

        def merged() -> pd.DataFrame:
            word, at = np.unique(np.concatenate([h[0] for h in held]), return_index=True)
            where = np.searchsorted(word, np.concatenate([h[0] for h in held]))
            n = np.bincount(where, np.concatenate([h[2] for h in held]), len(word)).astype(np.int64)
            return pd.DataFrame({"word": word, "class": np.concatenate([h[1] for h in held])[at], "n": n})

        for batch in batches:
            column = batch["text"].tolist()
            for part in chunks(column):
                tokens, classes, _ = text_tokens(column[part])
                word, at, n = np.unique(tokens, return_index=True, return_counts=True)
                held.append((word, classes[at], n))
                size += len(word)
                if size > _FLUSH_WORDS:
                    yield merged()
                    held, size = [], 0
        if held:
            yield merged()

    return (texts.mapInPandas(count, "word long, class long, n long")
            .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")))


def train_rounds(texts: DataFrame, priors: Priors, rounds: int) -> np.ndarray:
    """Average of the tasks' weights after ``rounds`` rounds, each over its own part of the texts."""
    weights = np.zeros(SLOTS * CLASSES + priors.word_slots, np.float32)
    for number in range(rounds):
        start = texts.sparkSession.sparkContext.broadcast(weights)

        def descend(batches, start=start):
            task = Descent(start.value.copy(), priors)
            for batch in batches:
                column = batch["text"].tolist()
                for part in chunks(column):
                    task.learn(*text_tokens(column[part]))
            if task.tokens:
                moved = task.weights - start.value
                cells = np.flatnonzero(moved)
                yield pd.DataFrame({"cell": np.append(cells, -1), "moved": np.append(moved[cells] * task.tokens, task.tokens)})

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number)
        total = part.mapInPandas(descend, "cell long, moved double").groupBy("cell").agg(F.sum("moved").alias("moved")).toPandas()
        cells, moved = total["cell"].to_numpy(), total["moved"].to_numpy()
        if (cells < 0).any():
            step = np.zeros(len(weights), np.float32)
            step[cells[cells >= 0]] = moved[cells >= 0] / moved[cells < 0][0]
            weights = weights + step
    return weights


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                rounds: int = 2) -> DataFrame:
    """Train on the rows where ``training`` holds and score every row.

    Returns ``(id, n_tokens, n_known, train_tokens, base_score, score)``:
    the number of tokens (words and one end), those seen in training, the
    training tokens in all, and the text's log10 probability under the
    smoothed unigram model and under the full model.  A null text is an empty
    one and has the end token only.  Without training rows every word is
    unknown and both scores are 0.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        training.alias("training"))
    learned = texts.where("training").select("text")
    counts = count_tokens(learned).checkpoint()
    tokens, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    outcomes = 1 << min(MOST_CHOICES, (different // (CLASSES * WORDS_PER_LEAF)).bit_length() + 1)
    leaf = F.col("class") * outcomes + F.col("word").bitwiseAND(F.lit(outcomes - 1))
    found = counts.groupBy(leaf.alias("leaf")).agg((F.sum("n") + F.count("n")).alias("mass")).toPandas()
    masses = np.full(CLASSES * outcomes, 1.0 / (CLASSES * outcomes))
    masses[found["leaf"].to_numpy(np.int64)] += found["mass"].to_numpy(float)
    priors = Priors.from_masses(masses.reshape(CLASSES, outcomes), different)
    weights = train_rounds(learned, priors, rounds)

    common = counts.where(F.col("n") * COMMON_SHARE >= tokens).select("word", "n").toPandas().sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast(
        (common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64), weights, priors))

    def score(batches):
        words, seen, weights, priors = shared.value
        for batch in batches:
            column = batch["text"].tolist()
            for part in chunks(column):
                tokens, classes, first = text_tokens(column[part])
                gain = context_gain(weights, priors, tokens, classes, first)
                at = np.searchsorted(words, tokens).clip(0, max(len(words) - 1, 0))
                known = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
                n = np.where(known, seen[at], 0) if len(words) else np.zeros(len(tokens), np.int64)
                rare = np.flatnonzero(~known)
                bounds = np.searchsorted(rare, first)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[part], "n_tokens": np.diff(first), "common": per_text(first, known.astype(np.int64)),
                    "base": per_text(first, np.log10(n + 1.0)), "gain": per_text(first, gain) / np.log(10),
                    "rare": [tokens[rare[a:b]] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]})

    kind = docs.schema[id_column].dataType.simpleString()
    scored = texts.select("id", "text").mapInPandas(
        score, f"id {kind}, n_tokens long, common long, base double, gain double, rare array<long>").checkpoint()
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    looked_up = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
                 .groupBy("row").agg(F.count(F.lit(1)).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base")))
    every = float(np.log10(tokens + different + 1))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * F.lit(every)
    return scored.join(looked_up, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("common") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
