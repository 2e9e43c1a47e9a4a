"""Splitting and hashing words of many texts at once with numpy.

Words are runs of bytes other than ASCII white space, compared after
lower-casing A-Z.  A word is known by a 64-bit hash of its bytes, so a billion
different words hold about one collision in every 37 corpora.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

CHUNK_CHARS = 1 << 18
_SPACES = (9, 10, 11, 12, 13, 32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers, each bit of the input reaching all bits of the output."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


with np.errstate(over="ignore"):
    _BASE = np.uint64(0x9E3779B97F4A7C15)
    _INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
    _BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
EXACT_BYTES = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(_SPACES)] = True
_BYTE[_IS_SPACE] = 0
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each."""
    size = 1 << max(16, int(n).bit_length())
    if size not in _powers:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers.clear()
        _powers[size] = tuple(tables)
    return _powers[size]


class Words(NamedTuple):
    """The words of several texts: those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    ends: np.ndarray  # position in data just behind each word


def encode(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, each followed by a line feed, and where each begins."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), starts


def hash_runs(data: np.ndarray, starts: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Hash of each run of bytes that begins at ``starts`` and ends where the next begins.

    ``values`` gives each byte's part in the hash; by default spaces count as nothing and case is ignored.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(data))
    return mix(np.add.reduceat(values[data] * power[:len(data)], starts) * inverse[starts])


def split_words(texts: Sequence[str | None]) -> Words:
    data, begins = encode(texts)
    space = _IS_SPACE[data]
    before = np.empty_like(space)
    before[:1] = True
    before[1:] = space[:-1]
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(space & ~before)
    return Words(hash_runs(data, starts), np.searchsorted(starts, begins), data, ends)


def chunks(texts: Sequence[str | None], chars: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of about ``chars`` characters; a longer text is a slice of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        n = len(text or "") + 1
        if size and size + n > chars:
            yield slice(begin, i)
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield slice(begin, len(texts))


def per_text(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the words' values for each text."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return totals[first[1:]] - totals[first[:-1]]
