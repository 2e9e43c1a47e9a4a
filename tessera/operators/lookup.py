"""Curated lookups: building them safely and joining them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def lookup_table(mapping: DataFrame, key: str, columns: Sequence[str], note_column: str | None = None,
                 note: str | None = None) -> DataFrame:
    """Project a curated mapping to ``key, *columns[, note_column]``, refusing duplicate keys.

    Values are kept exactly as given.  The duplicate check is part of the
    lookup's own plan (a per-key count and an assertion), so any query that
    reads the lookup fails on a repeated key, and no separate job runs.
    """
    out = [F.col(key), *[F.col(c) for c in columns]]
    if note_column is not None:
        out.append(F.lit(note).cast("string").alias(note_column))
    counted = mapping.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(key)))
    checked = counted.where(
        F.assert_true(F.col("_copies") == 1, F.concat(F.lit(f"lookup key {key} repeats: "),
                                                      F.col(key).cast("string"))).isNull())
    return checked.select(*out)


def canonicalize(df: DataFrame, lookup: DataFrame, on: str, values: dict[str, Column]) -> DataFrame:
    """Left-join a lookup on an exact key and add columns with fallbacks.

    ``values`` maps each output column to an expression over the lookup's
    columns (prefixed ``lk_``) and the input, e.g. a ``coalesce`` fallback for
    unmatched or NULL keys; a NULL key never matches.  No join strategy is
    forced: the planner broadcasts the lookup when its statistics put it under
    the session's broadcast threshold, and shuffles both sides otherwise, so
    a lookup that grows never overwhelms the executors.
    """
    renamed = lookup.select([F.col(c).alias(c if c == on else f"lk_{c}") for c in lookup.columns])
    renamed = renamed.withColumnRenamed(on, "_lk_key")
    joined = df.join(renamed, F.col(on) == F.col("_lk_key"), "left")
    extra = [c for c in renamed.columns]
    return joined.withColumns(values).drop(*extra)
