"""Sparse sums by key, storing only the keys that occur."""

from __future__ import annotations

import numpy as np

# Unique keys in ascending order, and their sums.
SparseSums = tuple[np.ndarray, np.ndarray]
EMPTY_SUMS: SparseSums = np.zeros(0, np.int64), np.zeros(0)


def sum_by_key(keys: np.ndarray, values: np.ndarray | None = None) -> SparseSums:
    """Sum ``values`` by key, or count each key's occurrences if ``values`` is omitted."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, values, len(unique_keys))


def total(*partial_sums: SparseSums) -> SparseSums:
    """Merge any number of sparse sums by key."""
    return sum_by_key(*map(np.concatenate, zip(EMPTY_SUMS, *partial_sums)))
