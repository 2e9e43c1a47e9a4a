"""Data-quality profiles: cardinality, NULL counts, layer reconciliation, table census."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.measures import round_ratio


def cardinality_profile(df: DataFrame, columns: Mapping[str, str], approximate: bool = False,
                        rsd: float = 0.01) -> DataFrame:
    """One row: ``total_rows`` and distinct non-NULL counts of each column.

    ``columns`` maps output names to input columns.  Exact counts expand each
    row once per column; ``approximate=True`` uses HyperLogLog++ sketches
    (relative standard deviation ``rsd``) that merge on the map side and stay
    cheap at any size.
    """
    aggs: list[Column] = [F.count(F.lit(1)).cast("bigint").alias("total_rows")]
    for out, col in columns.items():
        if approximate:
            aggs.append(F.approx_count_distinct(col, rsd).cast("bigint").alias(out))
        else:
            aggs.append(F.count_distinct(F.col(col)).cast("bigint").alias(out))
    return df.agg(*aggs)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_count``, ``null_pct``.

    A single scan counts every column's NULLs and the rows; ``null_pct`` is
    rounded half away from zero to one decimal and is NULL on an empty table.
    """
    cols = list(columns) if columns is not None else df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
        ).alias("p"),
    )
    return stacked.select(
        F.col("p.column_name").alias("column_name"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        round_ratio(F.col("p.null_count").cast("decimal(20,0)"),
                    F.col("_rows").cast("decimal(20,0)"), 1).alias("null_pct"),
    )


def reconcile_layers(before: DataFrame, after: DataFrame, checks: Mapping[str, Column],
                     before_name: str = "bronze_rows", after_name: str = "silver_rows",
                     removed_name: str = "removed_rows") -> DataFrame:
    """One row: rows in, rows out, their difference, and conditional counts over ``after``."""
    n_before = before.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    out = after.agg(
        F.count(F.lit(1)).cast("bigint").alias(after_name),
        *[F.count_if(cond).cast("bigint").alias(name) for name, cond in checks.items()],
    )
    return out.select(
        F.lit(n_before).cast("bigint").alias(before_name),
        F.col(after_name),
        (F.lit(n_before) - F.col(after_name)).cast("bigint").alias(removed_name),
        *checks.keys(),
    )


def table_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, as a union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
