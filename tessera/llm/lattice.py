"""Cells of the E8 lattice for random projections of vectors."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

from tessera.llm.words import mix


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours."""
    whole = np.zeros((112, 8))
    for row, ((i, j), (a, b)) in enumerate(product(combinations(range(8), 2), product((1, -1), repeat=2))):
        whole[row, i], whole[row, j] = a, b
    halves = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.concatenate([whole, halves])


_STEPS = _shortest_vectors()


def _nearest_even(y: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    near = np.rint(y)
    odd = np.flatnonzero(near.sum(axis=1) % 2 != 0)
    off = y[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_points(y: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row of eight numbers."""
    whole, half = _nearest_even(y), _nearest_even(y - 0.5) + 0.5
    closer = ((y - half) ** 2).sum(axis=1) < ((y - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


#: Lattice points that name a cell together.  With one, cells fill up from some ten thousand vectors on.
POINTS = 2


def _near_points(y: np.ndarray, others: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest lattice point of each row and the ``others`` next to it, with their squared distances."""
    home = nearest_points(y)
    closest = np.argsort(-((y - home) @ _STEPS.T), axis=1, kind="stable")[:, :others]
    points = np.concatenate([home[:, None], home[:, None] + _STEPS[closest]], axis=1)
    return points, ((y[:, None] - points) ** 2).sum(axis=2)


def cell_ids(unit: np.ndarray, tables: int, probes: int, width: float, seed: int) -> np.ndarray:
    """Cells of unit vectors: for each row and table its own cell, then the ``probes`` nearest others.

    A cell is named by the lattice points of ``POINTS`` independent projections.
    """
    random = np.random.default_rng(seed)
    out = np.empty((len(unit), tables, probes + 1), np.int64)
    for table in range(tables):
        key, away = np.full((len(unit), 1), table + 1, np.uint64), np.zeros((len(unit), 1))
        for _ in range(POINTS):
            points, distance = _near_points(unit @ random.standard_normal((unit.shape[1], 8)) / width, probes)
            pairs = np.repeat(key, probes + 1, axis=1)
            points = np.tile(points, (1, key.shape[1], 1))
            for k in range(8):
                pairs = mix(pairs ^ (points[:, :, k] * 2).astype(np.int64).view(np.uint64))
            total = np.repeat(away, probes + 1, axis=1) + np.tile(distance, (1, key.shape[1]))
            nearest = np.argsort(total, axis=1, kind="stable")[:, :probes + 1]
            key, away = np.take_along_axis(pairs, nearest, axis=1), np.take_along_axis(total, nearest, axis=1)
        out[:, table] = key.view(np.int64)
    return out
