"""Keep one best row per key.

The ranking is encoded as a single struct whose ascending order is the
ranking: for every ranked column a NULL marker comes first (so NULLs sort
last) and descending columns are negated.  The best row is then the minimum
of ``struct(ranking..., payload...)`` per key, an ordinary aggregate:

* Spark aggregates partially on the map side before the shuffle, so a key
  holding a third of all rows is reduced to one row per input partition and
  never lands whole in one task;
* the result is a deterministic function of the multiset of rows, whatever
  their order or partitioning, provided the ranking is total;
* the operation is associative, so the same rule merges a new batch into an
  existing table, drives a streaming aggregation, or rebuilds history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


@dataclass(frozen=True)
class Rank:
    """One ranking term: a column (or expression), its direction, NULLs always last."""

    column: str | Column
    descending: bool = False
    name: str | None = None

    def expr(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column


def asc(column: str | Column, name: str | None = None) -> Rank:
    return Rank(column, False, name)


def desc(column: str | Column, name: str | None = None) -> Rank:
    return Rank(column, True, name)


def _negate(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, BooleanType):
        return ~c
    if isinstance(dtype, NumericType):
        return -c
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(c)
    raise TypeError(f"descending ranking is not supported for {dtype.simpleString()}")


def _carried(df: DataFrame, ranking: Sequence[Rank]) -> dict[str, Column]:
    """Columns whose values can be read back from the ranking fields of ``_best``, so they need not travel twice."""
    types = {f.name: f.dataType for f in df.schema.fields}
    found: dict[str, Column] = {}
    for i, term in enumerate(ranking):
        if not isinstance(term.column, str) or term.column not in types:
            continue
        value, dtype = F.col(f"_best._r{i}"), types[term.column]
        if not term.descending:
            found[term.column] = value
        elif isinstance(dtype, DateType):
            found[term.column] = F.date_from_unix_date(-value)
        elif isinstance(dtype, (BooleanType, NumericType)):
            found[term.column] = _negate(value, dtype)
    return found


def ranking_fields(df: DataFrame, ranking: Sequence[Rank]) -> list[Column]:
    """Struct fields whose ascending order equals the ranking (best first)."""
    fields: list[Column] = []
    for i, term in enumerate(ranking):
        c = term.expr()
        dtype = df.select(c).schema.fields[0].dataType
        value = _negate(c, dtype) if term.descending else c
        fields.append(c.isNull().alias(f"_r{i}_null"))
        fields.append(value.alias(f"_r{i}"))
    return fields


def best_row_struct(df: DataFrame, ranking: Sequence[Rank], payload: Sequence[str]) -> Column:
    """The struct whose minimum per key is the best row."""
    return F.struct(
        *ranking_fields(df, ranking),
        *[F.col(c).alias(c) for c in payload],
    )


def keep_best(df: DataFrame, keys: Sequence[str], ranking: Sequence[Rank],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the first by ``ranking``; rows are never mixed.

    NULL key values form groups of their own.  With a total ranking the
    survivor does not depend on row order or partitioning.  ``columns`` is the
    output column order (default: the input's).
    """
    out_cols = list(columns) if columns is not None else df.columns
    carried = {c: v for c, v in _carried(df, ranking).items() if c not in keys}
    payload = [c for c in out_cols if c not in keys and c not in carried]
    best = df.groupBy(*keys).agg(F.min(best_row_struct(df, ranking, payload)).alias("_best"))
    return best.select(*[F.col(k) if k in keys else carried.get(k, F.col(f"_best.{k}") if k in payload else None).alias(k)
                         for k in out_cols])
