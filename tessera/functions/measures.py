"""Exact decimal arithmetic for sales measures.

Measures are stored as doubles, but sums, shares and rounding are computed
on exact decimals so that totals never depend on the order Spark happens to
add partitions in.  A double is widened through its shortest decimal text
(``0.1`` becomes exactly ``0.100000``), so values written with up to six
decimal places are reproduced exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Per-row exact type of a measure: 18 integer digits, 6 decimal places.
MEASURE_TYPE = DecimalType(24, 6)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """The measure as an exact decimal."""
    return _col(c).cast(MEASURE_TYPE)


def exact_sum(c: str | Column) -> Column:
    """Exact sum of a measure; NULL over NULLs only."""
    return F.sum(exact(c))


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(_col(c), digits).cast("double")


def round_ratio(numerator: str | Column, denominator: str | Column, digits: int = 1,
                scale: int = 100) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero, as a double.

    Both inputs are exact decimals.  The quotient is formed with exact
    integral division and the remainder decides the rounding, so a true tie
    such as 37.25 always rounds to 37.3.  NULL when either input is NULL or
    the denominator is zero.
    """
    num = _col(numerator)
    den = _col(denominator)
    factor = F.lit(Decimal(scale) * (Decimal(10) ** digits))
    scaled = num * factor
    safe_den = F.when(den != 0, den)
    quotient = F.call_function("div", scaled, safe_den)
    remainder = scaled - quotient.cast(DecimalType(20, 0)) * safe_den
    direction = F.signum(scaled) * F.signum(safe_den)
    bump = F.when(F.abs(remainder) * 2 >= F.abs(safe_den), direction).otherwise(F.lit(0.0))
    return ((quotient + bump) / F.lit(10.0 ** digits)).cast("double")


def mean_rounded(c: str | Column, digits: int) -> Column:
    """Exact mean of a measure, rounded half away from zero (aggregate)."""
    return round_ratio(F.sum(exact(c)), F.count(_col(c)).cast(DecimalType(20, 0)),
                       digits=digits, scale=1)
