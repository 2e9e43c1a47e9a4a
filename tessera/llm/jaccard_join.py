"""Linking documents whose word-shingle sets have a high Jaccard similarity.

The search keeps a token-group matrix: documents already known to be similar
form groups, and the matrix says which groups' token unions hold a token.  A
set of n shingles can only reach similarity t with a member of a group if the
group's union holds one of the set's first ``n - ceil(t * n) + 1`` shingles in any
fixed order, because otherwise too few are left to overlap.  So only these
tokens are stored, rare ones first, and a token known to one group opens none.

1. Documents with equal sets form classes; one document stands for each.
2. Tokens are told apart by set size, since sets of very different size cannot
   be similar.  Each proposes one centre, with which its other documents are compared.
   The links found make the groups, in a number of comparisons that grows with
   the documents and not with their pairs.
3. A second round with other centres joins what the first left apart.
4. For every token that is still held by several groups, documents of
   different groups are compared with each other, each pair once.  The token
   must stand so early in both sets that enough others follow it to overlap: as
   rare tokens come first, documents that have too much of their own share none.

Pairs that cannot be similar enough by how their sets spread over hash ranges
are dropped early.  Every link is checked on the full sets, and none is lost: two linked documents
share a token, and steps 2 to 4 leave out only pairs already in one group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.id_filter import maybe_wanted
from tessera.llm.shingles import overlap, shingle_sets
from tessera.operators.graph import connected_components

#: So many of the most frequent shingles are ordered by count, after all others.
MOST_COMMON = 1 << 20
COUNTED_AT_ONCE = 1 << 21
#: Hash ranges whose numbers of shingles are kept for each set.
RANGES = 256


def common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, sorted, with their counts.

    Only shingles that recur within some millions that a task reads are counted.  The counts decide
    no more than the order of tokens, so they need not be exact.
    """
    def count(batches):
        held, size = [], 0

        def recurring() -> pd.DataFrame:
            shingle, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"shingle": shingle[n > 1].view(np.int64), "n": n[n > 1]})

        for batch in batches:
            for found in shingle_sets(batch["text"].tolist(), words):
                held.append(found)
                size += len(found)
                if size > COUNTED_AT_ONCE:
                    yield recurring()
                    held, size = [], 0
        if held:
            yield recurring()

    counted = texts.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n")).where("n > 2").checkpoint()
    least, kept = 3, 0
    for n, shingles in sorted(counted.groupBy("n").count().collect(), reverse=True):  # as long as there are different counts
        kept += shingles
        if kept > MOST_COMMON:
            least = n + 1
            break
    rows = counted.where(F.col("n") >= least).toArrow()  # a row object for each would fill the driver
    shingle = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], rows["n"].to_numpy()[order]


def describe_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Sets by id: size, a digest of the set, its first tokens in the common order, and its spread over hash ranges."""
    shared = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, words))

    def describe(batches):
        common, counts = shared.value
        for batch in batches:
            sizes, contents, tokens, spreads = [], [], [], []
            for found in shingle_sets(batch["text"].tolist(), words):
                n = len(found)
                rank = found
                if n and len(common):
                    at = np.searchsorted(common, found)
                    at[at == len(common)] = 0
                    known = common[at] == found
                    if known.any():
                        rank = found[np.lexsort((found, np.where(known, counts[at], 0)))]
                sizes.append(n)
                tokens.append(rank[:n - (-(-percent * n // 100)) + 1].view(np.int64) if n else [])
                weights = found * np.uint64(0xD6E8FEB86659FD93) ^ (found >> np.uint64(29))
                contents.append(np.array([found.sum(), np.bitwise_xor.reduce(weights), n], np.uint64).tobytes() if n else None)
                spread = np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=RANGES)
                spreads.append(spread.astype(np.uint8).tobytes() if spread.max() < 256 else None)
            yield pd.DataFrame({"id": batch["id"], "n_shingles": sizes, "content": contents, "tokens": tokens, "spread": spreads})

    return texts.mapInPandas(describe, "id long, n_shingles long, content binary, tokens array<long>, spread binary")


def could_be_similar(pairs: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` that hash ranges don't rule out: a range holds no more common shingles than either set has there."""
    def possible(batches):
        for batch in batches:
            keep = (batch["a"].isna() | batch["b"].isna()).to_numpy()
            known = batch[~keep]
            a, b = (np.frombuffer(b"".join(known[c]), np.uint8).reshape(-1, RANGES).astype(np.int64) for c in "ab")
            most = np.minimum(a, b).sum(axis=1)
            keep[~keep] = 100 * most >= percent * (a.sum(axis=1) + b.sum(axis=1) - most)
            yield batch.loc[keep, ["src", "dst"]]

    left = spreads.select(F.col("id").alias("src"), F.col("spread").alias("a"))
    right = spreads.select(F.col("id").alias("dst"), F.col("spread").alias("b"))
    return pairs.join(left, "src").join(right, "dst").select("src", "dst", "a", "b").mapInPandas(possible, "src long, dst long")


def compare(pairs: DataFrame, spreads: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` whose full sets are similar enough."""
    pairs = could_be_similar(pairs, spreads, percent).checkpoint()
    named = pairs.select(F.explode(F.array("src", "dst")).alias("id"))

    def full_sets(batches):
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch["text"].tolist(), words)]
            yield pd.DataFrame({"id": batch["id"], "shingles": found})

    sets = maybe_wanted(texts, named).mapInPandas(full_sets, "id long, shingles binary").checkpoint()

    def similar(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["a"], batch["b"], strict=True):
                x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = overlap(x, y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["src", "dst"]]

    left = sets.select(F.col("id").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b"))
    return pairs.join(left, "src").join(right, "dst").select("src", "dst", "a", "b").mapInPandas(similar, "src long, dst long")


def near_sizes(percent: int, a: Column, b: Column) -> Column:
    """Sets whose sizes differ too much cannot be similar enough."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def enough_behind(percent: int, size: Column, place: Column, both: Column) -> Column:
    """If the token at ``place`` is the first that two sets of ``both`` shingles together share, the rest can still overlap enough."""
    return (size - place) * (100 + percent) >= both * percent


def several_holders(tokens: DataFrame) -> DataFrame:
    """``(token, centre, size)`` of tokens held by more than one document; the centre has the smallest id."""
    return (tokens.groupBy("token").agg(F.min("id").alias("centre"), F.max("id").alias("last"), F.min_by("n", "id").alias("size"))
            .where("centre < last").select("token", "centre", "size"))


def grouped(held: DataFrame, groups: DataFrame) -> DataFrame:
    """Tokens held by more than one group, with each document's group (its own id if it has none)."""
    known = held.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "group", F.coalesce("component", "id")).drop("component")
    several = known.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return known.join(several.select("token"), "token")


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   words: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row.

    Two documents link when their sets of ``words``-word shingles (words split at
    ASCII white space, A-Z lower-cased) share at least ``percent`` hundredths of
    their union; ``component_id`` is the smallest id reachable by links.  A text
    of fewer words is one shingle; a text without words is linked with nothing.
    Ids are whole numbers.  Rows that share an id count as one document; a null
    id is a component of its own, with a null ``component_id``.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    described = describe_sets(texts, words, percent).checkpoint()
    filled = described.where("id is not null and content is not null")
    classes = filled.groupBy("content").agg(F.min(F.struct("id", "n_shingles", "tokens", "spread")).alias("first"))
    alone = classes.select("content", "first.*").checkpoint()
    members = filled.select("id", "content").join(alone.select("content", F.col("id").alias("rep")), "content").select("id", "rep")
    spreads = alone.select("id", "spread")
    tokens = alone.select(F.posexplode("tokens").alias("place", "token"), "id", F.col("n_shingles").alias("n"))

    shared = tokens.join(several_holders(tokens).select("token"), "token")
    band = F.floor(F.log("n") / F.lit(math.log(100 / percent) + 1e-9))
    sized = shared.select(F.explode(F.array(band, band + 1)).alias("band"), "token", "id", "n", "place").select(
        F.xxhash64("token", "band").alias("token"), "id", "n", "place").checkpoint()
    held = sized.join(several_holders(sized), "token").checkpoint()

    first = held.where((F.col("id") != F.col("centre")) & near_sizes(percent, F.col("n"), F.col("size"))).select(F.col("id").alias("src"), F.col("centre").alias("dst")).distinct()
    links = compare(first, spreads, texts, words, percent).checkpoint()

    apart = grouped(held.drop("centre", "size"), connected_components(links)).checkpoint()
    chosen = apart.groupBy("token").agg(F.min(F.struct(F.xxhash64("token", "id").alias("draw"), F.col("id").alias("centre"),
                                                       F.col("group").alias("home"), F.col("n").alias("size"))).alias("c"))
    second = (apart.join(chosen, "token").where((F.col("group") != F.col("c.home")) & near_sizes(percent, F.col("n"), F.col("c.size")))
              .select(F.col("id").alias("src"), F.col("c.centre").alias("dst")).distinct().join(first, ["src", "dst"], "left_anti"))
    links = links.unionByName(compare(second, spreads, texts, words, percent)).checkpoint()

    still = grouped(apart.drop("group"), connected_components(links)).checkpoint()
    smaller = still.where(enough_behind(percent, F.col("n"), F.col("place"), 2 * F.col("n"))).select(
        "token", *[F.col(c).alias(f"_{c}") for c in ("id", "group", "n", "place")])
    both = F.col("n") + F.col("_n")
    third = (still.join(smaller, "token")
             .where((F.struct("_n", "_id") < F.struct("n", "id")) & (F.col("group") != F.col("_group"))
                    & enough_behind(percent, F.col("n"), F.col("place"), both) & enough_behind(percent, F.col("_n"), F.col("_place"), both))
             .select(F.least("id", "_id").alias("src"), F.greatest("id", "_id").alias("dst")).distinct())
    links = links.unionByName(compare(third, spreads, texts, words, percent))

    same = members.where("id <> rep").select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    found = connected_components(links.unionByName(same))
    return described.select("id", "n_shingles").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
