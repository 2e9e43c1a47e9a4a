"""Near-duplicate vectors by lattice hashing.

Each vector is projected to eight dimensions several times, and each projection
is decoded to a point of the E8 lattice; two points name a cell.  A vector is compared with those whose
own cell is the same or one of the next nearest, in any table, and every link is
verified by cosine.  Equal vectors are first merged to one with a weight.

A cell's vectors are compared as blocks of a matrix, which return each vector's
number of links and enough links to connect what is connected, never all pairs.
A crowded cell is cut into several blocks.  A pair that meets in several cells
counts in the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.lattice import cell_ids
from tessera.operators.graph import connected_components

TABLES, PROBES, WIDTH, SEED = 8, 4, 1.4, 11
#: Vectors in a block; a block is compared with itself and with each other block of its cell.
BLOCK_ROWS = 2000
_ROWS_AT_ONCE = 256


def unit_rows(vectors) -> np.ndarray:
    rows = np.array(list(vectors), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of very large and small numbers in range
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _met_before(cells: np.ndarray, a: np.ndarray, b: np.ndarray, ids: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Which pairs of rows also meet in a cell that comes before this one."""
    def finds(x: np.ndarray, y: np.ndarray, t: int) -> np.ndarray:
        return (cells[x, t] == cells[y, t, 0][:, None]).any(axis=1)

    before = np.zeros(len(a), bool)
    for t in range(table):
        before |= finds(a, b, t) | finds(b, a, t)
    low, high = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
    return before | ((cells[low, table, 0] != cell) & finds(high, low, table))


def linked_in_block(block: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """``(id, links, other)``: each linked vector's new links by weight, and the smallest id it is connected to here."""
    table, cell = int(block["table"].iloc[0]), int(block["cell"].iloc[0])
    cross = block["part"].iloc[0] != block["other_part"].iloc[0]
    part, home = block["own_part"].to_numpy(), block["home"].to_numpy()
    ids, weight, unit = block["id"].to_numpy(), block["weight"].to_numpy(), unit_rows(block["vector"])
    left, right = [], []
    for i in range(0, len(ids), _ROWS_AT_ONCE):
        rows = slice(i, i + _ROWS_AT_ONCE)
        near = unit[rows] @ unit.T >= min_cosine
        near &= (home[rows, None] | home) & (np.arange(len(ids))[rows, None] < np.arange(len(ids)))
        if cross:
            near &= part[rows, None] != part
        a, b = np.nonzero(near)
        left.append(a + i)
        right.append(b)
    a, b = np.concatenate(left), np.concatenate(right)
    if not len(a):
        return pd.DataFrame({"id": [], "links": [], "other": []}, dtype=np.int64)
    cells = cell_ids(unit, TABLES, PROBES, WIDTH, SEED)
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    for i in range(0, len(a), 1 << 18):
        x, y = a[i:i + (1 << 18)], b[i:i + (1 << 18)]
        new = ~_met_before(cells, x, y, ids, table, cell)
        np.add.at(links, x[new], weight[y[new]])
        np.add.at(links, y[new], weight[x[new]])
    while True:
        low = np.minimum(root[a], root[b])
        moved = root.copy()
        np.minimum.at(moved, a, low)
        np.minimum.at(moved, b, low)
        if (moved == root).all():
            break
        root = moved
    linked = np.unique(np.concatenate([a, b]))
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "other": root[linked]})


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 group_column: str = "label", min_cosine: float = 0.98) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row.

    Vectors link when they have the same group, their cosine is at least
    ``min_cosine`` and they meet in a lattice cell.  ``component_id`` is the smallest
    id reachable by links; only that vector is kept.  A vector that is null, empty
    or zero, or that holds null or non-finite numbers, and one without a group,
    links with nothing, as do vectors of different lengths.  Ids are whole numbers and identify rows.
    """
    numbers = F.col(vector_column).cast("array<double>")
    usable = (F.col(group_column).isNotNull() & F.coalesce(
        F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists(numbers, lambda x: x != 0))
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(group_column).cast("string").alias("group"),
                          numbers.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    content = F.sha2(F.concat_ws(",", "group", F.to_json("vector")), 256)
    keyed = rows.where("usable").withColumn("content", content)
    classes = keyed.groupBy("content").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("weight")).checkpoint()
    singles = (keyed.join(classes.withColumnRenamed("content", "_content"), (F.col("id") == F.col("rep")) & (F.col("content") == F.col("_content")))
               .select("id", "group", "vector", "weight"))

    @F.pandas_udf("array<struct<table:int,cell:bigint,home:boolean>>")
    def cells(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            found = cell_ids(unit_rows(same), TABLES, PROBES, WIDTH, SEED)
            for i, row in zip(same.index, found, strict=True):
                out[i] = [{"table": t, "cell": int(c), "home": p == 0} for t, own in enumerate(row) for p, c in enumerate(own)]
        return out

    placed = singles.withColumn("length", F.size("vector")).withColumn("c", F.explode(cells("vector"))).select(
        "id", "group", "length", "vector", "weight", "c.*")
    place = ["group", "length", "table", "cell"]
    sizes = (placed.groupBy(*place).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("home"), 1)).alias("homes"))
             .where("rows > 1 and homes > 0").withColumn("parts", F.ceil(F.col("rows") / BLOCK_ROWS)))
    dealt = placed.join(sizes.drop("rows", "homes"), place).withColumn("own_part", F.pmod(F.xxhash64("id"), F.col("parts")))
    blocks = (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
              .withColumn("part", F.least("own_part", "_other")).withColumn("other_part", F.greatest("own_part", "_other")))
    found = blocks.drop("_other").groupBy(*place, "part", "other_part").applyInPandas(
        lambda block: linked_in_block(block, min_cosine), "id long, links long, other long").checkpoint()

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("other").alias("dst")))
    summary = classes.join(counts, F.col("rep") == F.col("id"), "left").drop("id").join(
        groups, F.col("rep") == F.col("node"), "left").select(
        "content", F.coalesce("component", "rep").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    every = rows.select("id", F.when(F.col("usable"), content).alias("content"))
    return every.join(summary, "content", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))
