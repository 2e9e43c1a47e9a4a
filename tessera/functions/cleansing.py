"""Column rules that turn raw listing text into typed, standardized values.

Every rule returns a native Spark ``Column`` so that cleansing stays inside
whole-stage code generation; no row ever goes through Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class of the whitespace runs collapsed by normalize_text:
# space, tab, newline, vertical tab, form feed, carriage return.  U+00A0 is
# deliberately not part of it.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# A plain decimal number: optional minus, ASCII digits, optional fraction.
# ``\z`` anchors at the very end, so a trailing newline does not slip through.
PLAIN_NUMBER = "^-?[0-9]+(\\.[0-9]+)?\\z"

# Two-digit day, two-digit month, four-digit year, dash separated.
DAY_MONTH_YEAR = "^[0-9]{2}-[0-9]{2}-[0-9]{4}\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Strip leading/trailing spaces (U+0020 only), then collapse whitespace runs.

    A leading tab survives the strip and becomes one space; blank text
    becomes ``''``; case and Unicode form are kept; NULL stays NULL.
    """
    return F.regexp_replace(F.trim(_col(c)), WHITESPACE_RUN, " ")


def null_sentinels(c: str | Column, sentinels: Iterable[str] = ("unknown",)) -> Column:
    """NULL when the space-stripped value equals a sentinel in any case, else normalize_text."""
    raw = _col(c)
    lowered = [s.lower() for s in sentinels]
    return F.when(F.lower(F.trim(raw)).isin(lowered), F.lit(None).cast("string")).otherwise(
        normalize_text(raw)
    )


def is_sentinel(c: str | Column, sentinels: Iterable[str] = ("unknown",)) -> Column:
    """True when null_sentinels would blank a non-NULL value."""
    lowered = [s.lower() for s in sentinels]
    return F.lower(F.trim(_col(c))).isin(lowered)


def is_plain_number(c: str | Column) -> Column:
    """True when the untrimmed text is wholly a plain decimal number."""
    return _col(c).rlike(PLAIN_NUMBER)


def strict_number(c: str | Column) -> Column:
    """Double of text that is wholly a plain decimal number; anything else is NULL.

    The text is not trimmed: ``' 2.5'``, ``'1e3'``, ``'.5'``, ``'+1'``, ``'1,5'``
    and ``'NaN'`` all give NULL, unlike a bare cast.
    """
    raw = _col(c)
    return F.when(is_plain_number(raw), raw.cast("double"))


def null_outside(c: str | Column, low: float, high: float) -> Column:
    """Keep a value inside the inclusive range [low, high]; NULL otherwise."""
    v = _col(c)
    return F.when(v.between(F.lit(low), F.lit(high)), v)


def non_negative(c: str | Column) -> Column:
    """Keep values >= 0; negatives become NULL."""
    v = _col(c)
    return F.when(v >= F.lit(0), v)


def parse_date(c: str | Column, fmt: str = "dd-MM-yyyy", on_error: str = "null") -> Column:
    """Read space-stripped text as a ``dd-MM-yyyy`` date.

    Only two-digit day and month and a four-digit year naming a real date
    parse; anything else is NULL (``on_error="null"``) or fails the query
    (``on_error="raise"``).
    """
    stripped = F.trim(_col(c))
    if on_error == "raise":
        return F.to_date(stripped, fmt)
    if on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return F.when(stripped.rlike(DAY_MONTH_YEAR), F.try_to_date(stripped, fmt))


def approximate_date_flag(c: str | Column) -> Column:
    """True on 1 January or 31 December (vague release dates); false when NULL."""
    d = _col(c)
    first = (F.month(d) == 1) & (F.dayofmonth(d) == 1)
    last = (F.month(d) == 12) & (F.dayofmonth(d) == 31)
    return F.coalesce(first | last, F.lit(False))


def generic_category_flag(c: str | Column, values: Iterable[str] = ("Misc",)) -> Column:
    """Case-sensitive membership in the catch-all values; NULL on NULL."""
    return _col(c).isin(list(values))


def placeholder_flag(c: str | Column, suffix: str = "default.jpg") -> Column:
    """True when a path ends with the placeholder suffix (case-sensitive); NULL on NULL."""
    return _col(c).endswith(suffix)


def presence_flag(c: str | Column) -> Column:
    """True when the value is present."""
    return _col(c).isNotNull()
