"""Deterministic surrogate keys.

A key is a pure function of the natural key values, so it is identical across
runs, data sets and clusters, can be computed on any row without a join, and
needs no central sequence.  The default ``md5_64`` method hashes an injective
encoding of the values: each part is written as ``<byte length>:<text>`` and a
NULL part as ``-``, so ``("a", NULL)`` and ``(NULL, "a")`` differ and NULL is a
value of its own.  The key is the first 64 bits of the MD5 digest read as a
signed ``bigint``.

``murmur31`` reproduces the classic ``pmod(hash(concat_ws(U+0001, ...)), 2^31-1)``
form: 31 bits, NULL-blind, and much more likely to collide; it is kept for
compatibility with tables keyed that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the 31-bit compatibility key: 2^31 - 1.
MURMUR31_MODULUS = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_encoding(*cols: str | Column) -> Column:
    """Injective text encoding of a tuple of values (NULL-aware, length-prefixed)."""
    parts = []
    for c in cols:
        text = _col(c).cast("string")
        parts.append(
            F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        )
    return F.concat_ws("|", *parts)


def surrogate_key(*cols: str | Column, method: str = "md5_64") -> Column:
    """Stable ``bigint`` key of the natural key values."""
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    if method == "md5_64":
        digest = F.md5(key_encoding(*cols))
        return F.conv(F.substring(digest, 1, 16), 16, -10).cast("bigint")
    if method == "murmur31":
        joined = F.concat_ws("\u0001", *[_col(c).cast("string") for c in cols])
        return F.pmod(F.hash(joined), F.lit(MURMUR31_MODULUS)).cast("int")
    raise ValueError(f"unknown surrogate key method: {method}")


def nullable_key(c: str | Column, method: str = "md5_64") -> Column:
    """Surrogate key of one value, NULL when the value is NULL (a foreign key)."""
    v = _col(c)
    return F.when(v.isNotNull(), surrogate_key(v, method=method))
