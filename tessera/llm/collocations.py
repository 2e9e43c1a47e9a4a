"""Phrases whose words occur together more often than their parts suggest.

A phrase of words that occur together by rule scores high however it is cut in two,
so ``score = least over all cuts of 1000 * a * n / (l * r)``, with ``a``, ``l`` and ``r`` the counts
of the phrase and of its two parts among ``n`` words.  As ``a`` is never above ``r``, no phrase
that begins with a word found ``f`` times scores above ``1000 * n / f``.

Phrases therefore grow best first: words with the highest bound are opened, and the
phrases that begin with them are counted one word longer at a time, as long as they
are frequent.  The score that the last wanted phrase of a language reaches then tells
which of the other words must be opened too; all the rest are settled by their bound.

Texts are kept as streams of word hashes, in which each count is one pass.  Passes choose
what to count with bit sets of fixed size; what these let through by chance is counted right
as well, so every count is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.llm.id_filter import hash_set, maybe_in
from tessera.llm.words import CHUNK_CHARS, EXACT_BYTES, chunks, encode, hash_runs, mix

NO_LANGUAGE = "und"
#: Words up to so many times as frequent as the rarest ones are opened first.
FIRST_OPENED = 16
WORDS_AT_ONCE = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAKS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_IS_BREAK, _IS_GAP = np.zeros(256, bool), np.zeros(256, bool)
_IS_BREAK[list(_BREAKS)] = True
_IS_GAP[list(_BREAKS + _BLANKS)] = True
_BYTE = EXACT_BYTES.copy()
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_IS_GAP] = 0
_GAP = re.compile(r"[\x20\x09.,;:!?\x0A-\x0D]")


def _parts(texts: list[str]) -> Iterator[np.ndarray]:
    """The texts' bytes in parts of bounded size; a long text is cut between words."""
    for part in chunks(texts):
        if part.stop - part.start > 1 or len(texts[part.start]) <= CHUNK_CHARS:
            yield encode(texts[part])[0]
            continue
        text, begin = texts[part.start], 0
        while begin < len(text):
            cut = _GAP.search(text, begin + CHUNK_CHARS)
            end = cut.end() if cut else len(text)
            yield np.frombuffer(text[begin:end].encode("utf-8", "replace"), np.uint8)
            begin = end
        yield np.frombuffer(b"\n", np.uint8)


def _shrink(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def word_streams(docs: DataFrame) -> DataFrame:
    """Many texts of one language a row: their words in order, as places in the row's vocabulary, where 0 parts pieces."""
    def flush(lang: str, held: list[np.ndarray], spelling: dict[int, str]) -> pd.DataFrame:
        words, places, counts = np.unique(np.concatenate([[np.uint64(0)], *held]), return_inverse=True, return_counts=True)
        spelled = " ".join(spelling[w] for w in words[1:].tolist())
        return pd.DataFrame({"lang": [lang], "stream": [_shrink(places[1:].astype("<u4").tobytes())], "n": [int(counts[1:].sum())],
                             "words": [words.tobytes()], "counts": [_shrink(counts.astype("<u4").tobytes())], "spelling": [_shrink(spelled.encode())]})

    def read(batches):
        held: dict[str, tuple[list, dict]] = {}
        size = 0
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                streams, spelling = held.setdefault(lang, ([], {}))
                salt = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "replace"), digest_size=8).digest(), "big"))
                for data in _parts(texts.tolist()):
                    gap = _IS_GAP[data]
                    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
                    words = np.maximum(mix(hash_runs(data, starts, _BYTE) ^ salt), np.uint64(1))
                    breaks = np.cumsum(_IS_BREAK[data])
                    streams.append(np.insert(words, np.flatnonzero(np.diff(np.concatenate([[0], breaks[starts], breaks[-1:]]))), 0))
                    size += len(words)
                    raw, ends = data.tobytes().lower(), np.append(np.flatnonzero(gap), len(data))
                    known, first = np.unique(words, return_index=True)
                    stops = ends[np.searchsorted(ends, starts[first])]
                    for word, a, b in zip(known.tolist(), starts[first].tolist(), stops.tolist(), strict=True):
                        if word not in spelling:
                            spelling[word] = raw[a:b].decode("utf-8")
                    if sum(map(len, streams)) > WORDS_AT_ONCE and _IS_BREAK[data[-1]]:
                        yield flush(lang, streams, spelling)
                        size -= sum(int(np.count_nonzero(s)) for s in streams)
                        streams.clear()
                        spelling.clear()
            if size > 4 * WORDS_AT_ONCE:  # very many languages
                yield from (flush(lang, *h) for lang, h in held.items() if h[0])
                held, size = {}, 0
        yield from (flush(lang, *h) for lang, h in held.items() if h[0])

    return docs.select("lang", "text").mapInPandas(
        read, "lang string, stream binary, n long, words binary, counts binary, spelling binary")


def vocabulary(streams: DataFrame) -> DataFrame:
    """``(lang, phrase, n, spelling)`` of every word of every row."""
    def entries(batches):
        for batch in batches:
            for lang, words, counts, spelling in batch.itertuples(index=False):
                words = np.frombuffer(words, np.int64)[1:]
                if len(words):
                    yield pd.DataFrame({"lang": lang, "phrase": words, "n": np.frombuffer(_expand(counts), "<u4")[1:].astype(np.int64),
                                        "spelling": _expand(spelling).decode().split(" ")})

    return streams.select("lang", "words", "counts", "spelling").mapInPandas(entries, "lang string, phrase long, n long, spelling string")


def _count(streams: DataFrame, find: Callable[[np.ndarray], Iterator[tuple[np.ndarray, ...]]], columns: list[str]) -> DataFrame:
    """How often each phrase that ``find`` gives for a stream occurs, and the least and greatest of what else it gives with it."""
    def tally(found) -> pd.DataFrame:
        phrase, *others = [np.concatenate(c) for c in zip(*found, strict=True)]
        order = np.argsort(phrase, kind="stable")
        phrase = phrase[order]
        first = np.flatnonzero(np.concatenate([[True], phrase[1:] != phrase[:-1]]))
        out = {"phrase": phrase[first].view(np.int64), "n": np.diff(np.append(first, len(phrase)))}
        for column, values in zip(columns, others, strict=True):
            signed = values[order].view(np.int64)
            out[f"{column}_low"], out[f"{column}_high"] = np.minimum.reduceat(signed, first), np.maximum.reduceat(signed, first)
        return pd.DataFrame(out)

    def run(batches):
        found, size = [], 0
        for batch in batches:
            for stream, words in zip(batch["stream"], batch["words"], strict=True):
                for hit in find(np.frombuffer(words, np.uint64)[np.frombuffer(_expand(stream), "<u4")]):
                    if len(hit[0]):
                        found.append(hit)
                        size += len(hit[0])
                if size > 2 * WORDS_AT_ONCE:
                    yield tally(found)
                    found, size = [], 0
        if size:
            yield tally(found)

    ends = [f"{c}_{e}" for c in columns for e in ("low", "high")]
    return (streams.select("stream", "words").mapInPandas(run, ", ".join(f"{c} long" for c in ["phrase", "n", *ends])).groupBy("phrase")
            .agg(F.sum("n").alias("n"), *[(F.min if c.endswith("low") else F.max)(c).alias(c) for c in ends]))


def longer_phrases(streams: DataFrame, length: int, opened: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """``(phrase, prefix, last, n)`` of phrases whose shorter prefixes are all in ``opened`` and whose words are in ``frequent``."""
    sets = streams.sparkSession.sparkContext.broadcast((opened, frequent))

    def find(words):
        opened, frequent = sets.value
        at = np.flatnonzero((words != 0) & maybe_in(opened, words))
        phrase = prefix = last = words[at]
        for step in range(1, length):
            inside = at + step < len(words)
            at, phrase = at[inside], phrase[inside]
            last = words[at + step]
            good = (last != 0) & maybe_in(frequent, last)
            at, prefix, last = at[good], phrase[good], last[good]
            phrase = mix(prefix * _STEP + last)
            if step < length - 1:
                good = maybe_in(opened, phrase)
                at, phrase = at[good], phrase[good]
        yield phrase, prefix, last

    return _count(streams, find, ["prefix", "last"]).select("phrase", F.col("prefix_low").alias("prefix"), F.col("last_low").alias("last"), "n")


def support(streams: DataFrame, longest: int, phrases: np.ndarray) -> DataFrame:
    """``(phrase, n, before)``: counts of ``phrases``, and the word before them if that is always the same."""
    shared = streams.sparkSession.sparkContext.broadcast(phrases)

    def find(words):
        phrase, whole = words, words != 0
        for length in range(2, longest):
            last = words[length - 1:]
            phrase, whole = mix(phrase[:len(last)] * _STEP + last), whole[:len(last)] & (last != 0)
            at = np.flatnonzero(whole & maybe_in(shared.value, phrase))
            yield phrase[at], np.where(at > 0, words[at - 1], 0)

    same = (F.col("before_low") == F.col("before_high")) & (F.col("before_low") != 0)
    return _count(streams, find, ["before"]).select("phrase", "n", F.when(same, F.col("before_low")).alias("before"))


def with_cuts(phrases: DataFrame) -> DataFrame:
    """One row for each cut of each phrase: after ``cut`` words, into the phrases ``left`` and ``right``."""
    def fold(words: np.ndarray) -> np.ndarray:
        key = words[:, 0]
        for i in range(1, words.shape[1]):
            key = mix(key * _STEP + words[:, i])
        return key.view(np.int64)

    def cut(batches):
        for batch in batches:
            for length, rows in batch.groupby(batch["words"].map(len)):
                words = np.array(rows["words"].tolist(), np.int64).view(np.uint64)
                for at in range(1, length):
                    yield pd.DataFrame({"phrase": rows["phrase"], "cut": at, "left": fold(words[:, :at]), "right": fold(words[:, at:]),
                                        "rest": length - at})

    return phrases.select("phrase", "words").mapInPandas(cut, "phrase long, cut int, left long, right long, rest int")


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def _leading(scored: DataFrame, top: int) -> DataFrame:
    """Each language's best ``top`` phrases by score and count, with all ties; first within parts of a language, then over these."""
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.desc("a")]
    some = scored.withColumn("_part", F.pmod("phrase", F.lit(parts))).withColumn(
        "place", F.rank().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("place") <= top).drop("_part")
    return some.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)


def mine_phrases(docs: DataFrame, text_column: str = "text", language_column: str = "lang", least: int = 100, longest: int = 5,
                 top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to ``longest`` words.

    Words are separated by spaces and tabs, with A-Z lower-cased; no phrase runs across ``.,;:!?`` or a line's end.
    Phrases found at least ``least`` times count; one that only occurs within a longer such phrase is left out.  ``l`` and ``r`` belong to the cut with the lowest score, the first of equal ones.
    Ties in score go to the more frequent phrase, then to the first by its bytes.  A null text is empty; a null
    language counts as ``und``.  Every row counts, also when it is repeated.
    """
    texts = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    streams = word_streams(texts).checkpoint()
    sizes = streams.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    words = (vocabulary(streams).groupBy("phrase").agg(F.sum("n").alias("n"), F.min("lang").alias("lang"), F.min("spelling").alias("spelling"))
             .where(F.col("n") >= least).join(sizes, "lang").withColumn("bound", F.floor(F.lit(1000).cast(DecimalType(4, 0)) * F.col("n_lang") / F.col("n")))
             .checkpoint())
    frequent = hash_set(words.select("phrase"))
    first = F.col("n") <= FIRST_OPENED * least
    found = _score_from(words, words.where(first), streams, frequent, least, longest).checkpoint()
    reached = _leading(found, top).groupBy("lang").agg(F.max("place").alias("_all"), F.count(F.lit(1)).alias("_n"), F.min("score").alias("_least"))
    needed = F.coalesce(F.when(F.col("_n") >= top, F.col("_least")), F.lit(0))
    others = words.where(~first).join(reached, "lang", "left").where(F.col("bound") >= needed).select(*words.columns)
    found = found.unionByName(_score_from(words, others, streams, frequent, least, longest)).checkpoint()

    leading = _leading(found, top)
    spelled = (leading.select("phrase", F.posexplode("words").alias("at", "word")).join(
        words.select(F.col("phrase").alias("word"), "spelling"), "word").groupBy("phrase")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "spelling"))), lambda x: x["spelling"]), " ").alias("text")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return (leading.join(spelled, "phrase").withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", F.col("n_lang").alias("n"), "score"))


def _score_from(words: DataFrame, opened: DataFrame, streams: DataFrame, frequent: np.ndarray, least: int, longest: int) -> DataFrame:
    """The phrases that begin with an ``opened`` word and are left in, with their scores."""
    known = opened.select("phrase", F.array("phrase").alias("words"), F.col("n").alias("a"), "lang", "n_lang")
    levels, keys = [], hash_set(known.select("phrase"))
    for length in range(2, longest + 1):
        shorter = known.select(F.col("phrase").alias("prefix"), "words", "lang", "n_lang")
        known = (longer_phrases(streams, length, keys, frequent).where(F.col("n") >= least).join(shorter, "prefix")
                 .select("phrase", F.concat("words", F.array("last")).alias("words"), F.col("n").alias("a"), "lang", "n_lang", "prefix").checkpoint())
        levels.append(known)
        keys = keys | hash_set(known.select("phrase"))
    phrases = _union(levels)
    cuts = with_cuts(phrases).checkpoint()
    wanted = cuts.where("rest > 1").select("right").unionAll(phrases.where(F.size("words") < longest).select("phrase"))
    counted = support(streams, longest, hash_set(wanted)).where(F.col("n") >= least).checkpoint()

    always_followed = phrases.select(F.col("prefix").alias("phrase"), F.col("a").alias("n"))
    always_preceded = counted.where("before is not null").select("phrase", "n")
    inner = always_followed.unionByName(always_preceded).groupBy("phrase").agg(F.max("n").alias("inner"))
    counts = _union([words.select("phrase", "n"), phrases.select("phrase", F.col("a").alias("n")), counted.select("phrase", "n")]).groupBy(
        "phrase").agg(F.max("n").alias("n"))
    left, right = (counts.select(F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    exact = DecimalType(17, 0)
    score = F.call_function("div", F.col("a").cast(exact) * F.col("n_lang").cast(exact) * F.lit(1000).cast(DecimalType(4, 0)),
                            F.col("l").cast(exact) * F.col("r").cast(exact))
    lowest = (cuts.join(phrases.select("phrase", "a", "n_lang"), "phrase").join(left, "left").join(right, "right")
              .groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")))
    return (phrases.join(inner, "phrase", "left").where(F.coalesce("inner", F.lit(0)) < F.col("a"))
            .join(lowest, "phrase").select("phrase", "words", "lang", "n_lang", "a", "low.l", "low.r", "low.score"))
