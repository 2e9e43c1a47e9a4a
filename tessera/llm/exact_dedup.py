"""Exact duplicates by sorting content.

Sampled splitters range-partition the documents by their normalised content,
each partition is sorted externally, and equal texts, now neighbours, are
compared in full.  The splitters see a short prefix and a digest instead of the
text, so the sample that Spark takes stays small however long documents are.

A text with very many copies would fill one partition.  Digests that hold more
than ``1/HOT_SHARE`` of all rows are therefore counted first; there can be at most
``HOT_SHARE`` of them.  Their groups are summarised by partial aggregation and
their rows spread over several partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_SHARE = 200
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    keep: str = "smallest") -> DataFrame:
    """The documents' rows with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty.  Of equal texts the row with the smallest (or ``largest``)
    id is kept.  Rows with a null id are kept only when no row of the group has
    an id; of repeated rows with the kept id exactly one is kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    columns = [c for c in docs.columns if c not in added]
    folded = fold_ascii(F.col(text_column))
    keyed = docs.select(*columns, F.sha2(folded, 256).alias("text_sha256"))

    rows = docs.count()
    crowded = (keyed.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("_copies"))
               .where(F.col("_copies") * HOT_SHARE > rows))
    hot = (keyed.join(F.broadcast(crowded.select("text_sha256")), "text_sha256")
           .groupBy(folded.alias("_text")).agg(best(id_column).alias("_hot_keep"), F.count(F.lit(1)).alias("_hot_size"))
           .select(F.sha2("_text", 256).alias("text_sha256"), "_hot_keep", "_hot_size"))
    spread = F.ceil(F.coalesce("_hot_size", F.lit(0)) * HOT_SHARE / F.lit(max(rows, 1)))
    placed = (keyed.join(F.broadcast(hot), "text_sha256", "left")
              .withColumn("_start", fold_ascii(F.substring(text_column, 1, 16)))
              .withColumn("_part", F.pmod(F.xxhash64(id_column), F.greatest(spread, F.lit(1)))))

    sorted_content = placed.repartitionByRange("_start", "text_sha256", "_part").withColumn("_text", folded)
    same = Window.partitionBy("_start", "text_sha256", "_part", "_text")
    first = same.orderBy(F.col(id_column).asc_nulls_last() if keep == "smallest" else F.col(id_column).desc_nulls_last())
    every = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    keep_id = F.coalesce("_hot_keep", best(id_column).over(every))
    return (sorted_content
            .withColumn("keep_id", keep_id)
            .withColumn("group_size", F.coalesce("_hot_size", F.count(F.lit(1)).over(every)))
            .withColumn("kept", (F.row_number().over(first) == 1) & F.col(id_column).eqNullSafe(F.col("keep_id")))
            .select(*columns, *added))


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    keep: str = "smallest") -> DataFrame:
    """One row of each group of equal texts, with the documents' own columns, whatever their names."""
    own = docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns})
    kept = mark_duplicates(own, f"own_{id_column}", f"own_{text_column}", keep).where("kept")
    return kept.select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])
