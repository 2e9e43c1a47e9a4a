"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tessera.llm.words import chunks, mix, split_words

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts, words: int) -> Iterator[np.ndarray]:
    """Distinct shingles of each text, sorted; a text with fewer words is one shingle, an empty one has none."""
    for part in chunks(texts):
        found = split_words(texts[part])
        n = len(found.hashes)
        rolled = np.zeros(n, np.uint64)
        for k in range(words):  # shingles that reach into the next text are not used below
            rolled[:max(n - k, 0)] = rolled[:max(n - k, 0)] * _STEP + found.hashes[k:]
        rolled = mix(rolled)
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for k in range(a, b):
                    short = short * _STEP + found.hashes[k:k + 1]
                yield mix(short)
            else:
                yield np.zeros(0, np.uint64)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of shingles that two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum()) if len(b) else 0
