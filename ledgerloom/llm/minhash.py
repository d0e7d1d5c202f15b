"""MinHash signatures and Jaccard similarities of hashed shingle sets."""

from __future__ import annotations

import numpy as np

EMPTY = np.uint32(0xFFFFFFFF)


def signatures(shingles: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` minima for each text; a text without shingles has only EMPTY."""
    factors = np.random.default_rng(size).integers(0, 2**31, (size, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    out = np.full((len(offsets) - 1, size), EMPTY)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        for k, (factor, shift) in enumerate(factors):
            out[filled, k] = np.minimum.reduceat(values * factor + shift, offsets[filled])
    return out


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many hashes each two of the sets share, as a matrix; each set holds a hash once."""
    sizes = [len(x) for x in sets]
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, flat, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[flat] > 1
    owners, flat = owners[common], flat[common]
    numbers = np.cumsum(uses > 1) - 1
    flat = numbers[flat]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    columns = max(1, min(columns, int((uses > 1).sum())))
    order = np.argsort(flat, kind="stable")
    owners, flat = owners[order], flat[order]
    for low in range(0, int(uses[uses > 1].size), columns):
        a, b = np.searchsorted(flat, [low, low + columns])
        present = np.zeros((len(sets), columns), dtype=np.float32)
        present[owners[a:b], flat[a:b] - low] = 1
        total += present @ present.T
    np.fill_diagonal(total, sizes)
    return total


def jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """The exact similarity of each two of the sets."""
    shared = shared_counts(sets)
    sizes = np.diag(shared)
    return shared / np.maximum(sizes[:, None] + sizes[None, :] - shared, 1)
