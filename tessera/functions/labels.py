"""Labelling rules: decades, periods and value bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Critic score bands: each label covers [lower edge, next edge); the last is open.
SCORE_BANDS = (("0-5", None), ("6-6,9", 6.0), ("7-7,9", 7.0), ("8-8,9", 8.0), ("9-10", 9.0))

# Publisher comparison periods: label, first year, last year (inclusive).
DECADE_PERIODS = (("2000s", 2000, 2009), ("2010s", 2010, 2019))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade_label(year: str | Column) -> Column:
    """The year's first three digits followed by ``0`` (1979 gives ``'1970'``)."""
    return F.concat(F.substring(_col(year).cast("string"), 1, 3), F.lit("0"))


def in_window(year: str | Column, first: int, last: int) -> Column:
    """Inclusive range test."""
    y = _col(year)
    return (y >= F.lit(first)) & (y <= F.lit(last))


def value_band(c: str | Column, bands: Sequence[tuple[str, float | None]] = SCORE_BANDS) -> Column:
    """Label of the half-open band holding the value; NULL for NULL.

    ``bands`` lists ``(label, lower_edge)`` in increasing order; the first
    band has no lower edge.
    """
    v = _col(c)
    labels = [label for label, _ in bands]
    edges = [edge for _, edge in bands][1:]
    expr = None
    for label, upper in zip(labels[:-1], edges):
        cond = v < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    if expr is None:
        return F.when(v.isNotNull(), last)
    return F.when(v.isNotNull(), expr.otherwise(last))


def period_label(year: str | Column, periods: Sequence[tuple[str, int, int]] = DECADE_PERIODS) -> Column:
    """Label of the inclusive year range holding the year; NULL outside all."""
    y = _col(year)
    expr = None
    for label, first, last in periods:
        cond = y.between(F.lit(first), F.lit(last))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
