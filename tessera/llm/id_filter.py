"""Choosing few rows of a large table by id without shuffling the table.

The wanted ids set bits in an array of fixed size, which every task gets.  A row
whose bit is unset is surely not wanted; few others pass by chance, and a join
on the id settles those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB of bits, sent as at most a million numbers of 64 bits, whatever the number of ids.
BITS = 1 << 26


def _bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BITS))


def bit_words(bits: DataFrame) -> DataFrame:
    """The array's numbers that are not 0, as ``(_word, _bits)``, for a column ``bit`` of positions."""
    return (bits.groupBy(F.floor(F.col("bit") / 64).alias("_word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 64).cast("int"))).alias("_bits")))


def maybe_wanted(table: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """The rows of ``table`` whose ``column`` is among ``ids``, and a few others."""
    words = bit_words(ids.select(_bit(column).alias("bit")))
    return (table.join(F.broadcast(words), F.floor(_bit(column) / 64) == F.col("_word"))
            .where(F.getbit("_bits", (_bit(column) % 64).cast("int")) == 1).select(*table.columns))


def hash_set(keys: DataFrame) -> np.ndarray:
    """The array for a table's only column of 64-bit hashes, to be asked with ``maybe_in``."""
    words = bit_words(keys.select(F.pmod(F.col(keys.columns[0]), F.lit(BITS)).alias("bit"))).toArrow()
    array = np.zeros(BITS // 64, np.int64)
    array[words["_word"].to_numpy()] = words["_bits"].to_numpy()
    return array


def maybe_in(array: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes are in the set; a few others pass by chance."""
    at = (hashes & np.uint64(BITS - 1)).astype(np.int64)
    return (array[at >> 6] >> (at & 63)) & 1 == 1
