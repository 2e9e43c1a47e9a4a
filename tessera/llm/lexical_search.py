"""Ranking all documents for each of many queries by the words they share.

The index holds documents in blocks of similar size.  A block is a matrix of bits:
each column is a document's Bloom signature and each row a slice, the bitmap of
documents that set this bit.  A document sets bits for every term, and further
ones for terms that occur 2, 3, 4, ... times in it.  Intersecting a query term's
slices tells which documents may hold it, and how often at most, so the weighted
sum over a query's terms is never below a document's score.

A search first scores the documents with the highest bounds in full.  The k-th of
these scores excludes every document whose bound stays below it; all the others
are scored in full too, so the result is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.id_filter import maybe_wanted
from tessera.llm.words import CHUNK_CHARS, EXACT_BYTES, chunks, encode, hash_runs, mix

#: Bits of a signature per term and how many of them a term sets.
BITS_PER_TERM, HASHES = 24, 3
#: Counts are told apart at these numbers; a signature holds a term once for each that it reaches.
LEVELS = (1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 24, 40)
BLOCK_DOCUMENTS = 512
POSTINGS_AT_ONCE = 1 << 19
#: Queries are answered in groups of so many queries and terms; a longer query is a group of its own.
QUERIES_AT_ONCE, TERMS_AT_ONCE = 256, 1 << 14

_TERM_BYTE = EXACT_BYTES.copy()
_TERM_BYTE[65:91] = _TERM_BYTE[97:123]
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_TERM_BYTE[~_IN_TERM] = 0
_GAP = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def split_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' terms in order, and where each text's terms begin."""
    data, begins = encode(texts)
    inside = _IN_TERM[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    return hash_runs(data, starts, _TERM_BYTE), np.searchsorted(starts, begins)


def pieces(text: str, chars: int = CHUNK_CHARS) -> Iterator[str]:
    """The text in parts of about ``chars`` characters, cut where no term runs on."""
    begin = 0
    while len(text) - begin > chars:
        cut = _GAP.search(text, begin + chars)
        if not cut:
            break
        yield text[begin:cut.end()]
        begin = cut.end()
    yield text[begin:]


def term_counts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct terms, sorted, and how often they occur."""
    for part in chunks(texts):
        group = texts[part]
        if len(group) == 1:
            yield np.unique(np.concatenate([split_terms([p])[0] for p in pieces(group[0])]), return_counts=True)
            continue
        hashes, first = split_terms(group)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(hashes[a:b], return_counts=True)


def places(terms: np.ndarray, level: int, slots: int) -> np.ndarray:
    """The rows of the bit matrix that each term sets when it occurs at least ``LEVELS[level]`` times."""
    drawn = [mix(terms + np.uint64(HASHES * level + i + 1)) for i in range(HASHES)]
    return np.stack([(d % np.uint64(slots)).astype(np.int64) for d in drawn])


def _blocks(found: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[list[int], list[int], int, bytes]]:
    """``(ids, lengths, slots, slices)`` of documents given as ``(id, terms, counts)``, those of similar size together."""
    held = [int(np.searchsorted(LEVELS, counts, "right").sum()) for *_, counts in found]
    order = np.argsort(held, kind="stable")
    found, held = [found[i] for i in order], [held[i] for i in order]
    begin = 0
    while begin < len(found):
        end = begin + 1
        while end < len(found) and end - begin < BLOCK_DOCUMENTS and held[end] <= 2 * held[begin]:
            end += 1
        group = found[begin:end]
        slots = BITS_PER_TERM * held[end - 1]
        terms, counts = (np.concatenate([g[i] for g in group]) for i in (1, 2))
        column = np.repeat(np.arange(len(group)), [len(g[1]) for g in group])
        bits = np.zeros((slots, len(group)), bool)
        for level, least in enumerate(LEVELS):
            often = counts >= least
            if not often.any():
                break
            for rows in places(terms[often], level, slots):
                bits[rows, column[often]] = True
        yield [g[0] for g in group], [int(g[2].sum()) for g in group], slots, np.packbits(bits, axis=1).tobytes()
        begin = end


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents' signatures in blocks, with the counts that term weights need; checkpointed, to be searched often.

    Rows with a null id count in the statistics but are never found.  Ids are whole numbers.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(0)).alias("id"), F.col(id_column).isNotNull().alias("known"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def flush(found, unknown) -> pd.DataFrame:
        terms, holders = np.unique(np.concatenate([t for _, t, _ in found + unknown]), return_counts=True)
        statistics = (len(found) + len(unknown), int(sum(c.sum() for *_, c in found + unknown)), terms.tobytes(), holders.astype(np.int64).tobytes())
        out = [(*b, *(statistics if i == 0 else (0, 0, b"", b""))) for i, b in enumerate(_blocks(found) if found else [([], [], 1, b"")])]
        return pd.DataFrame(out, columns=["ids", "lengths", "slots", "slices", "documents", "occurrences", "terms", "holders"])

    def index(batches):
        found, unknown, postings = [], [], 0
        for batch in batches:
            for id_, known, (terms, counts) in zip(batch["id"], batch["known"], term_counts(batch["text"].tolist()), strict=True):
                if len(terms):
                    (found if known else unknown).append((id_, terms, counts))
                    postings += len(terms)
                if postings > POSTINGS_AT_ONCE:
                    yield flush(found, unknown)
                    found, unknown, postings = [], [], 0
        if postings:
            yield flush(found, unknown)

    return rows.mapInPandas(index, "ids array<long>, lengths array<long>, slots long, slices binary, documents long, "
                                   "occurrences long, terms binary, holders binary").checkpoint()


class Queries(NamedTuple):
    """A group of queries: their distinct terms with weights, and each query's terms as positions among these."""

    terms: np.ndarray
    weights: np.ndarray
    members: list[np.ndarray]


def norm(length: np.ndarray, documents: int, occurrences: int) -> np.ndarray:
    """A document's length against the average, in hundredths, drawn halfway to 100."""
    return 50 + 50 * length * documents // occurrences


def score_bounds(queries: Queries, table: np.ndarray, slots: int, slices: bytes, size: np.ndarray) -> np.ndarray:
    """Upper bounds of the scores of a block's documents (columns) for each query (rows)."""
    bits = np.frombuffer(slices, np.uint8).reshape(slots, -1)
    total, candidates, below = np.zeros((len(queries.members), len(size)), np.float32), np.arange(len(queries.terms)), np.zeros(len(size))
    for level in range(len(LEVELS)):
        rows = places(queries.terms[candidates], level, slots)
        held = bits[rows[0]]
        for row in rows[1:]:
            held = held & bits[row]
        some = held.any(axis=1)
        candidates, held = candidates[some], held[some]
        if not len(candidates):
            break
        most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else np.inf
        reach = 1e9 / (1000 + 20 * size / most)
        present = np.unpackbits(held, axis=1, count=len(size)).astype(np.float32)
        total += (table[:, candidates] @ present) * (reach - below).astype(np.float32)
        below = reach
    return total * np.float32(1.0001)  # more than single precision loses


def rank_documents(docs: DataFrame, queries: DataFrame, index: DataFrame | None = None, k: int = 50, id_column: str = "doc_id",
                   text_column: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``(query id, rank, document id, score)``: each query's ``k`` best documents with a score above 0.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased.
    A term weighs more the fewer documents hold it; its count in a document matters less
    the longer the document is.  Scores are whole numbers; of equal ones the smaller id comes first.
    A null or empty text has no terms.  Rows that repeat an id are ranked one by one, and so are
    repeated queries.  ``index`` is what ``build_index`` made of the same documents.
    """
    spark = docs.sparkSession
    index = build_index(docs, id_column, text_column) if index is None else index
    documents, occurrences = index.agg(F.sum("documents"), F.sum("occurrences")).first()
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    id_kind, query_kind = docs.schema[id_column].dataType, queries.schema[query_id].dataType.simpleString()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    result = None
    for names, members in _query_groups(queries, query_id, query_text):
        found = _search(index, texts, members, documents or 0, occurrences or 1, k)
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        named = spark.createDataFrame(list(enumerate(names)), f"query int, name {query_kind}")
        part = ranked.join(F.broadcast(named), "query").select(F.col("name").alias(query_id), "rank", F.col("id").cast(id_kind).alias(id_column), "score")
        result = part if result is None else result.unionAll(part)
    if result is None:
        return spark.createDataFrame([], f"{query_id} {query_kind}, rank int, {id_column} {id_kind.simpleString()}, score long")
    return result


def _query_groups(queries: DataFrame, query_id: str, query_text: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Names and distinct terms of the queries, a bounded group at a time."""
    names, members, size = [], [], 0
    for row in queries.select(query_id, query_text).toLocalIterator():
        terms, _ = next(term_counts([row[1] or ""]))
        if names and (len(names) == QUERIES_AT_ONCE or size + len(terms) > TERMS_AT_ONCE):
            yield names, members
            names, members, size = [], [], 0
        names.append(row[0])
        members.append(terms)
        size += len(terms)
    if names:
        yield names, members


def _search(index: DataFrame, texts: DataFrame, members: list[np.ndarray], documents: int, occurrences: int, k: int) -> DataFrame:
    """``(query, id, score)`` of all documents that can be among a query's ``k`` best."""
    sc = texts.sparkSession.sparkContext
    terms = np.unique(np.concatenate(members))

    def holders(batches):
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, n in zip(batch["terms"], batch["holders"], strict=True):
                known, n = np.frombuffer(known, np.uint64), np.frombuffer(n, np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                    total += np.where(known[at] == terms, n[at], 0)
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    held = index.select("terms", "holders").mapInPandas(holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(len(terms), np.int64)
    frequency[held["term"].to_numpy(np.int64)] = held["n"]
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
    group = Queries(terms, weights, [np.searchsorted(terms, m) for m in members])
    shared = sc.broadcast(group)

    def bounds(batches, least: np.ndarray | None):
        """Documents whose bound reaches ``least`` or, without it, those with the highest bounds of this task."""
        queries = shared.value
        table = np.zeros((len(queries.members), len(queries.terms)), np.float32)
        for i, member in enumerate(queries.members):
            table[i, member] = queries.weights[member]
        top = np.zeros((len(queries.members), 0), np.float32), np.zeros((len(queries.members), 0), np.int64)
        for batch in batches:
            for ids, lengths, slots, slices in zip(batch["ids"], batch["lengths"], batch["slots"], batch["slices"], strict=True):
                if not len(ids):
                    continue
                bound = score_bounds(queries, table, slots, slices, norm(np.asarray(lengths, np.int64), documents, occurrences))
                ids = np.asarray(ids, np.int64)
                if least is not None:
                    query, at = np.nonzero(bound >= least[:, None])
                    yield pd.DataFrame({"query": query, "id": ids[at], "bound": bound[query, at]})
                    continue
                bound, ids = np.hstack([top[0], bound]), np.hstack([top[1], np.broadcast_to(ids, (len(bound), len(ids)))])
                order = np.argsort(-bound, axis=1, kind="stable")[:, :k]
                top = np.take_along_axis(bound, order, 1), np.take_along_axis(ids, order, 1)
        if least is None:
            query, at = np.nonzero(top[0] > 0)
            yield pd.DataFrame({"query": query, "id": top[1][query, at], "bound": top[0][query, at]})

    def exact(candidates: DataFrame) -> DataFrame:
        asked = candidates.select("query", "id").distinct().groupBy("id").agg(F.collect_list("query").alias("queries")).checkpoint()

        def score(batches):
            queries = shared.value
            for batch in batches:
                rows = []
                for id_, wanted, (found, n) in zip(batch["id"], batch["queries"], term_counts(batch["text"].tolist()), strict=True):
                    if not len(found):
                        continue
                    size = norm(n.sum(), documents, occurrences)
                    at = np.minimum(np.searchsorted(found, queries.terms), len(found) - 1)
                    times = np.where(found[at] == queries.terms, n[at], 0)
                    parts = queries.weights * (1_000_000_000 * times // (1000 * times + 20 * size))
                    rows += [(q, id_, int(parts[queries.members[q]].sum())) for q in wanted]
                yield pd.DataFrame(rows, columns=["query", "id", "score"])

        return (maybe_wanted(texts, asked.select("id")).join(asked, "id").select("id", "text", "queries")
                .mapInPandas(score, "query int, id long, score long").where("score > 0"))

    blocks = index.select("ids", "lengths", "slots", "slices")
    schema = "query int, id long, bound float"
    by_bound, by_score = (Window.partitionBy("query").orderBy(F.desc(c), "id") for c in ("bound", "score"))
    likely = (blocks.mapInPandas(lambda batches: bounds(batches, None), schema)
              .withColumn("place", F.row_number().over(by_bound)).where(F.col("place") <= k))
    reached = (exact(likely).withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k)
               .select("query", "score").toPandas())
    least = np.ones(len(members), np.float32)
    least[reached["query"].to_numpy(np.int64)] = reached["score"]
    return exact(blocks.mapInPandas(lambda batches: bounds(batches, least), schema))
