"""Cheap summaries of large inputs: percentiles, heavy keys, reproducible samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_percentiles(df: DataFrame, group: str, value: str, quantiles: Sequence[float],
                      names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and approximate quantiles (values taken from the data).

    ``percentile_approx`` keeps a mergeable sketch per group on the map side,
    so a group holding most rows never moves whole; its rank error is at most
    ``1 / accuracy`` of the group's size.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_keys(df: DataFrame, keys: Sequence[str], fraction: float, count_col: str = "est_rows") -> DataFrame:
    """Keys holding more than ``fraction`` of all rows, with their row counts.

    Counts are exact: a per-key count is combined on the map side before the
    shuffle, so even a key with a third of the rows costs one row per input
    partition.  The threshold needs the total, a one-row aggregate.
    """
    total = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    return counts.where(F.col(count_col) > F.lit(fraction * total))


def hash_fraction(cols: Sequence[str | Column], seed: int) -> Column:
    """A pseudo-random number in [0, 1) that depends only on the values and the seed."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(F.lit(seed), *exprs), F.lit(1 << 40)).cast("double") / float(1 << 40)


def keyed_sample(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its key.

    The same seed and data give the same rows whatever the partitioning, and
    every stratum is sampled at the same rate.
    """
    return df.where(hash_fraction(keys, seed) < F.lit(fraction))
