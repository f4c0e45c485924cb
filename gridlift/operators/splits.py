"""Exact-size random splits, folds and samples that are independent of partitioning and row order.

Each row gets a seeded hash of its key. A split is a range of hashes, so only the boundary hashes have to be found;
the rows themselves are never sorted or shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlift.functions.draws import seeded_hash

# Each pass resolves this many more bits of a boundary hash, until few enough candidates remain to collect.
_BITS_PER_PASS = 8
_FETCH_LIMIT = 4096


def fraction_to_row_count(rows: int, share: float) -> int:
    """Return ``rows * share`` rounded up, treating ``share`` as an exact decimal to avoid floating-point error."""
    return math.ceil(rows * Fraction(str(share)))


def holdout_sizes(rows: int, test_share: float) -> dict[str, int]:
    """Return the row counts of the ``test`` and ``train`` splits."""
    test_size = fraction_to_row_count(rows, test_share)
    return {"test": test_size, "train": rows - test_size}


def three_way_sizes(rows: int, train_share: float) -> dict[str, int]:
    """Return the ``test``, ``valid`` and ``train`` row counts, splitting the non-training rows evenly."""
    train_size = math.floor(rows * Fraction(str(train_share)))
    test_size = fraction_to_row_count(rows - train_size, 0.5)
    return {
        "test": test_size,
        "valid": rows - train_size - test_size,
        "train": train_size,
    }


def fold_sizes(rows: int, folds: int) -> dict[int, int]:
    """Return the row counts of folds 1 to ``folds``, which differ by at most one."""
    return {fold: (rows + folds - fold) // folds for fold in range(1, folds + 1)}


def _select_hashes_at_ranks(
    hashes: DataFrame, rows: int, ranks: Sequence[int]
) -> list[int]:
    """Find the hashes at the given ranks by radix selection, resolving a few leading bits per pass."""
    # Search state per rank: the hash prefix resolved so far, and the rank among hashes with that prefix.
    searches = [(None, rank) for rank in ranks]
    shift, max_bucket_size = 64, rows
    while shift:
        next_shift = 0 if max_bucket_size <= _FETCH_LIMIT else shift - _BITS_PER_PASS
        counts = sorted(
            hashes.groupBy(F.shiftright("lot", next_shift)).count().collect()
        )
        max_bucket_size = 0
        for i, (prefix, rank) in enumerate(searches):
            buckets = [
                (bits, n)
                for bits, n in counts
                if prefix is None or bits >> (shift - next_shift) == prefix
            ]
            offsets = list(accumulate((n for _, n in buckets), initial=0))
            pos = bisect_right(offsets, rank) - 1
            searches[i], max_bucket_size = (buckets[pos][0], rank - offsets[pos]), max(
                max_bucket_size, buckets[pos][1]
            )
        shift = next_shift
        hashes = hashes.filter(
            F.shiftright("lot", shift).isin([prefix for prefix, _ in searches])
        )
    return [prefix for prefix, _ in searches]


def deal(
    df: DataFrame, key: str, seed: int, *split_specs: Mapping, purpose: str = "split"
) -> list[Column]:
    """Return a split label expression for each spec, where a spec maps labels to row counts.

    ``key`` must be a unique bigint, and each spec's sizes must sum to the row count of ``df``. Specs with the same
    seed and purpose share one random ordering, so their first splits contain the same rows if equal in size.
    """
    row_hash = seeded_hash(seed, purpose, key)
    rows = sum(split_specs[0].values())
    ranks = sorted(
        {end for spec in split_specs for end in accumulate(spec.values()) if end < rows}
    )
    cutoffs = (
        dict(
            zip(
                ranks,
                _select_hashes_at_ranks(df.select(row_hash.alias("lot")), rows, ranks),
            )
        )
        if ranks
        else {}
    )

    def build_label_expr(spec: Mapping) -> Column:
        label = F.lit(None)
        for name, end in reversed(list(zip(spec, accumulate(spec.values())))):
            label = (
                F.when(row_hash < cutoffs[end], name).otherwise(label)
                if end < rows
                else F.lit(name)
            )
        return label

    return [build_label_expr(spec) for spec in split_specs]


def draw_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform random sample of exactly ``size`` rows, or all rows if there are fewer."""
    return df.orderBy(seeded_hash(seed, "sample", key), key).limit(size)
