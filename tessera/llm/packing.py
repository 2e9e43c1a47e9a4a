"""Packing documents into training sequences by lexical retrieval.

A document longer than a sequence gives its full windows as they are.  What is
left of each document is put in the order of its highest-weighted BM25 terms, and
this order is cut into shards, each with a BM25 inverted index over token ids: texts
with the same leading terms meet in one index, and where very many share a term, the
next terms divide them.  Within a shard a seed document opens a sequence, the index returns
its best unused neighbours, and these fill the rest of the window in order; the
last one is cut to fit, and what remains of it is the next seed.  So related
texts share a window and only a shard's last sequence is padded.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import WordEncoder

END_ID = 0
#: Remainders in a shard, on average; bounds a task's memory and the search for neighbours.
SHARD_DOCUMENTS = 1000
#: The order of content is cut at sampled splitters into at most this many parts, and these into shards.
MOST_PARTS = 4096
SAMPLES_PER_PART = 32
KEY_TERMS = 6
K1, B = 1.2, 0.75


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenize_pieces(docs: DataFrame, window: int, folder: str | None, keep_ids: bool) -> DataFrame:
    """One row per full window of a document and one for the rest, which always has its ids."""
    def pieces(batches):
        encoder = WordEncoder(folder)
        for batch in batches:
            rows = []
            for id_, found in zip(batch["id"], encoder.encode(batch["text"].tolist()), strict=True):
                ids = np.append(found, found.dtype.type(END_ID))
                for start in range(0, len(ids), window):
                    part = ids[start:start + window]
                    full = len(part) == window
                    rows.append((id_, start, len(part), checksum(part) if full else None, len(ids), full,
                                 part.tobytes() if keep_ids or not full else None))
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "full", "ids"]).astype({"ids_crc32": "Int64"})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(pieces, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, full boolean, ids binary")


def term_weights(count, frequency, length, documents: int, mean_length: float) -> np.ndarray:
    """BM25 weights of terms that occur ``count`` times in texts of ``length`` and in ``frequency`` documents."""
    rarity = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))
    return rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * length / mean_length))


def content_key(ids: np.ndarray, tie: int, frequency: np.ndarray, documents: int, mean_length: float) -> bytes:
    """The text's highest-weighted terms that other texts have too, then ``tie``, as bytes that sort in this order.

    Terms with at least half of the greatest weight come first, the most widespread
    leading, so that small differences in weight don't part related texts.
    """
    terms, count = np.unique(ids, return_counts=True)
    shared = frequency[terms] > 1
    terms, count = terms[shared], count[shared]
    weight = term_weights(count, frequency[terms], len(ids), documents, mean_length)
    leading = np.zeros(KEY_TERMS, ">u4")
    best = np.argsort(-weight, kind="stable")[:KEY_TERMS]
    weak = weight[best] < weight[best].max(initial=0) / 2
    leading[:len(best)] = terms[best[np.lexsort((terms[best], -frequency[terms[best]], weak))]]
    return leading.tobytes() + (tie % (1 << 64)).to_bytes(8, "big")


class Neighbours:
    """BM25 index over a shard's texts, with the corpus's document frequencies."""

    def __init__(self, texts: list[np.ndarray], frequency: np.ndarray, documents: int, mean_length: float):
        terms, counts = zip(*(np.unique(t, return_counts=True) for t in texts), strict=True)
        self.terms = terms
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in terms])
        term, count = np.concatenate(terms).astype(np.int64), np.concatenate(counts)
        length = np.array([len(t) for t in texts])[owner]
        weight = term_weights(count, frequency[term], length, documents, mean_length)
        order = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(len(frequency) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """Relevance of every text of the shard to the seed."""
        terms = self.terms[seed].astype(np.int64)
        first, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        stop = np.cumsum(size)
        at = np.repeat(first - stop + size, size) + np.arange(stop[-1])
        return np.bincount(self.owner[at], self.weight[at], len(self.terms))


def fill_windows(texts: list[np.ndarray], index: Neighbours, window: int) -> list[tuple[int, int, int, int, int]]:
    """``(text, start, length, sequence, offset)`` for every piece of the shard's texts."""
    taken = np.zeros(len(texts), np.int64)
    unused = np.ones(len(texts), bool)
    placed, sequence, following, cut = [], 0, 0, None
    while True:
        while following < len(texts) and not unused[following]:
            following += 1
        seed = cut if cut is not None else following
        if seed == len(texts):
            return placed
        scores = index.scores(seed)
        scores[~unused] = -1
        scores[seed] = np.inf
        room, cut = window, None
        for text in np.argsort(-scores, kind="stable"):
            if not unused[text] or not room:
                break
            length = min(room, len(texts[text]) - taken[text])
            placed.append((text, taken[text], length, sequence, window - room))
            taken[text] += length
            room -= length
            if taken[text] < len(texts[text]):
                cut = text
            else:
                unused[text] = False
        sequence += 1


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 1024,
                   tokenizer_folder: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``window`` tokens.

    Returns ``(id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` and,
    with ``keep_ids``, ``ids``: the piece's token ids as an array.  A document is
    its text's tokens and one end token, so a null or empty text is that token
    alone.  Rows that repeat an id are packed one by one.  The vocabulary is read
    on the executors from ``tokenizer_folder``, by default ``$TOKENIZER_DIR``.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    pieces = tokenize_pieces(texts, window, tokenizer_folder, keep_ids).checkpoint()
    rests = pieces.where(~F.col("full"))
    counted = rests.agg(F.count(F.lit(1)), F.avg("length")).first()
    documents, mean_length = counted[0], counted[1] or 1.0

    def frequencies(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                terms = np.unique(np.frombuffer(ids, encoder_type))
                if terms[-1] >= len(total):
                    total = np.pad(total, (0, int(terms[-1]) + 1 - len(total)))
                total[terms] += 1
        found = np.flatnonzero(total)
        yield pd.DataFrame({"term": found, "n": total[found]})

    encoder = WordEncoder(tokenizer_folder)
    encoder_type, vocabulary = encoder.dtype, encoder.vocabulary_size
    totals = rests.select("ids").mapInPandas(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(vocabulary, np.int64)
    frequency[totals["term"].to_numpy(np.int64)] = totals["n"]
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def weighted_terms(batches):
        """Adds each text's place in the order of content."""
        for batch in batches:
            keys = [content_key(np.frombuffer(ids, encoder_type), tie, shared.value, documents, mean_length)
                    for ids, tie in zip(batch["ids"], batch["tie"], strict=True)]
            yield batch.assign(key=keys)

    tied = rests.withColumn("tie", F.xxhash64("id", "start", "doc_tokens", "ids"))
    parts = min(MOST_PARTS, max(1, round(documents / SHARD_DOCUMENTS)))
    every = max(1, documents // (parts * SAMPLES_PER_PART))
    sample = (tied.where(F.pmod("tie", F.lit(every)) == 0).select("ids", "tie")
              .mapInPandas(weighted_terms, "ids binary, tie long, key binary").select("key").toPandas() if parts > 1 else None)
    ordered = sorted(map(bytes, sample["key"])) if parts > 1 else []
    splitters = [ordered[len(ordered) * i // parts] for i in range(1, parts)] if ordered else []

    def place(batches):
        for batch in weighted_terms(batches):
            yield batch.assign(part=[bisect_right(splitters, k) for k in batch["key"]])

    def as_numbers(ids) -> np.ndarray | None:
        return np.frombuffer(ids, encoder_type).astype(np.int32) if keep_ids else None

    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack_shard(rest: pd.DataFrame, base: int) -> pd.DataFrame:
        ids = [np.frombuffer(i, encoder_type) for i in rest["ids"]]
        placed = fill_windows(ids, Neighbours(ids, shared.value, documents, mean_length), window)
        at, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*placed, strict=True))
        pieces = [ids[i][a:a + n] for i, a, n in zip(at, start, length, strict=True)]
        return pd.DataFrame({
            "id": rest["id"].to_numpy()[at], "start": rest["start"].to_numpy()[at] + start, "length": length,
            "ids_crc32": [checksum(p) for p in pieces], "doc_tokens": rest["doc_tokens"].to_numpy()[at],
            "sequence_id": base + sequence, "offset": offset, "ids": [as_numbers(p) for p in pieces]})[columns]

    def pack(batches):
        """Packs each part's texts, which come in the order of content, shard by shard."""
        held, part, base = None, None, 0
        for batch in batches:
            for number, rows in batch.groupby("part", sort=True):
                if number != part:
                    if held is not None:
                        yield pack_shard(held, base)
                    held, part, base = None, number, int(number) << 40
                held = rows if held is None else pd.concat([held, rows])
                while len(held) > 2 * SHARD_DOCUMENTS:  # never leaves a small shard at the end of a part
                    packed = pack_shard(held.iloc[:SHARD_DOCUMENTS], base)
                    yield packed
                    held, base = held.iloc[SHARD_DOCUMENTS:], int(packed["sequence_id"].max()) + 1
        if held is not None:
            yield pack_shard(held, base)

    def number_windows(batches):
        for batch in batches:
            yield batch.assign(ids=[as_numbers(i) for i in batch["ids"]])[columns]

    kind = docs.schema[id_column].dataType.simpleString()
    result = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    dealt = (tied.select("id", "start", "doc_tokens", "ids", "tie")
             .mapInPandas(place, f"id {kind}, start long, doc_tokens long, ids binary, tie long, key binary, part int")
             .repartition("part").sortWithinPartitions("part", "key", "id", "start"))
    whole = pieces.where("full").withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))
    packed = dealt.mapInPandas(pack, result).union(whole.select(*columns).mapInPandas(number_windows, result))
    named = packed.withColumnRenamed("id", id_column)
    return named if keep_ids else named.drop("ids")
