"""Finding for each position the best of the intervals that cover it, by equality joins only.

Every interval is cut into aligned blocks whose lengths are powers of two, at most two for each
length.  Only the best interval of a block is kept, and a position looks up the one block of each
length that holds it.  So neither intervals nor positions are ever compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Block lengths up to 2**(LEVELS - 1): enough for every position below 2**40.
LEVELS = 41


def covering_blocks(first: str | Column, last: str | Column) -> Column:
    """The aligned blocks, as an array of ``(level, block)``, that make up the positions ``first`` to ``last``."""
    first, last = (F.col(c) if isinstance(c, str) else c for c in (first, last))

    def at_level(level: Column) -> Column:
        length = F.call_function("shiftleft", F.lit(1).cast("bigint"), level)
        low = F.call_function("shiftright", first + length - 1, level)
        high = F.call_function("shiftright", last + 1, level)
        odd = [F.when((low < high) & (edge % 2 == 1), F.struct(level.alias("level"), block.alias("block")))
               for edge, block in ((low, low), (high, high - 1))]
        return F.array_compact(F.array(*odd))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), at_level))


def best_covering(intervals: DataFrame, positions: DataFrame, keys: Sequence[str], first: str, last: str,
                  position: str, value: str) -> DataFrame:
    """``positions`` with the smallest ``value`` among the intervals of the same ``keys`` that cover each of them.

    Positions start at 0.  Positions that no interval covers are left out; an interval that ends
    before it begins covers none.  ``keys`` and ``position`` must identify a row of ``positions``.
    """
    blocks = (intervals.select(*keys, value, F.inline(covering_blocks(first, last)))
              .groupBy(*keys, "level", "block").agg(F.min(value).alias(value)))
    levels = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda n: F.struct(
        n.alias("level"), F.call_function("shiftright", F.col(position), n).alias("block")))
    asked = positions.select(*keys, position, F.inline(levels))
    return asked.join(blocks, [*keys, "level", "block"]).groupBy(*keys, position).agg(F.min(value).alias(value))
