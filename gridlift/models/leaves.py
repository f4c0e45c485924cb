"""Tree models stored as a table of leaves: a prediction sums the values of the leaves whose conditions are all met.

Imported models and models fitted by this package use the same representation, so they share the code for storage,
scoring and explanations.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np

# Number of leaves and rows processed per batch; the leaves-by-rows working set has to fit in the CPU cache.
_LEAVES_PER_STEP = 256
_ROWS_PER_BATCH = 8192
# For trees with at least this many leaves, looking up each row's leaf is cheaper than summing over all leaves.
_LARGE_TREE_THRESHOLD = 16


def _pack_bits(masks: np.ndarray) -> np.ndarray:
    """Pack each boolean row mask into a bitset of 64-bit words."""
    return np.pad(
        np.packbits(masks, axis=1), ((0, 0), (0, -masks.shape[1] % 64 // 8))
    ).view(np.uint64)


def _unpack_bits(bitsets: np.ndarray, rows: int) -> np.ndarray:
    return np.unpackbits(bitsets.view(np.uint8), axis=-1)[..., :rows]


@dataclass(frozen=True)
class LeafModel:
    """A tree ensemble stored as split conditions and leaves that reference them by index.

    A condition is true if ``low <= value < high``, where a NaN bound is unbounded; missing values use ``if_null``.
    In ``paths``, -1 denotes an always-true condition and pads shorter paths.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    if_null: np.ndarray
    paths: np.ndarray
    values: np.ndarray
    trees: np.ndarray

    def merged(self) -> LeafModel:
        """Return an equivalent model with one leaf per distinct condition set; small trees often repeat them."""
        paths, first, inverse = np.unique(
            np.sort(self.paths, axis=1), axis=0, return_index=True, return_inverse=True
        )
        return replace(
            self,
            paths=paths,
            values=np.bincount(inverse, self.values, len(paths)),
            trees=self.trees[first],
        )

    def first(self, size: int) -> LeafModel:
        """Return the model truncated to trees numbered up to and including ``size``."""
        mask = self.trees <= size
        return replace(
            self,
            paths=self.paths[mask],
            values=self.values[mask],
            trees=self.trees[mask],
        )

    def holds(self, x: np.ndarray) -> np.ndarray:
        """Return one boolean row mask per condition, plus a final mask for the always-true condition."""
        masks = np.ones((len(self.feature) + 1, len(x)), bool)
        for feature in np.unique(self.feature):
            values = np.ascontiguousarray(x[:, feature])
            missing = np.isnan(values)
            for condition in np.flatnonzero(self.feature == feature):
                low = self.low[condition]
                high = self.high[condition]
                mask = masks[condition]
                if math.isnan(high):
                    np.greater_equal(
                        values, -math.inf if math.isnan(low) else low, out=mask
                    )
                else:
                    np.less(values, high, out=mask)
                    if not math.isnan(low):
                        mask &= values >= low
                if self.if_null[condition]:
                    mask |= missing
        return masks

    def _reached(
        self, masks: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf values, with masks of the rows that reach each leaf."""
        for start in range(0, len(leaves), _LEAVES_PER_STEP):
            batch = leaves[start : start + _LEAVES_PER_STEP]
            reached = masks[self.paths[batch, 0]]
            for conditions in self.paths[batch, 1:].T:
                reached &= masks[conditions]
            yield self.values[batch], reached

    def _alike(
        self, masks: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[int]]]:
        """Group leaves by the set of rows that reach them, yielding each row mask with its leaf ids."""
        groups = defaultdict(list)
        bitsets = (
            bitset
            for _, reached in self._reached(masks, leaves)
            for bitset in np.packbits(reached, axis=1)
        )
        for leaf, bitset in zip(leaves, bitsets):
            groups[bitset.tobytes()].append(leaf)
        return (
            (np.unpackbits(np.frombuffer(bits, np.uint8))[: masks.shape[1]], ids)
            for bits, ids in groups.items()
        )

    def _passing(self, bitsets: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return a bitset of the rows that reach each leaf."""
        return np.bitwise_and.reduce(bitsets.take(self.paths[leaves].T, axis=0))

    def _picked(
        self, masks: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of mutually exclusive leaves with each row's 1-based leaf index, or 0 if it reaches none.

        Overlapping leaves of a tree are yielded one at a time, so a row's values are always summed in the same order.
        """
        bitsets = _pack_bits(masks)
        n_rows = masks.shape[1]
        bit_planes = np.arange(1, 256) >> np.arange(8)[:, None] & 1 > 0
        for tree_leaves in np.split(
            leaves, np.flatnonzero(np.diff(self.trees[leaves])) + 1
        ):
            for batch in (
                tree_leaves[start : start + 255]
                for start in range(0, len(tree_leaves), 255)
            ):
                reached = self._passing(bitsets, batch)
                if (
                    np.bitwise_count(reached).sum()
                    > np.bitwise_count(np.bitwise_or.reduce(reached)).sum()
                ):
                    yield from zip(batch[:, None], _unpack_bits(reached, n_rows))
                    continue
                leaf_indices = np.zeros(n_rows, np.uint8)
                for bit_plane in bit_planes[
                    len(batch).bit_length() - 1 :: -1, : len(batch)
                ]:
                    leaf_indices += leaf_indices + _unpack_bits(
                        np.bitwise_or.reduce(reached[bit_plane]), n_rows
                    )
                yield batch, leaf_indices

    def _sum(self, masks: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        run_ids = np.diff(self.trees[leaves], prepend=0).astype(bool).cumsum()
        total = np.zeros(masks.shape[1])
        in_large_tree = np.bincount(run_ids).take(run_ids) >= _LARGE_TREE_THRESHOLD
        for batch, leaf_indices in (
            self._picked(masks, leaves[in_large_tree]) if in_large_tree.any() else ()
        ):
            total += np.append(0, self.values[batch]).take(leaf_indices)
        subsets = np.arange(256)[:, None] >> np.arange(8) & 1
        for values, reached in self._reached(masks, leaves[~in_large_tree]):
            # Pack eight leaves into one byte per row and use it to index a lookup table of their summed values.
            codes = np.zeros((math.ceil(len(values) / 8), len(total)), np.uint8)
            for bit in range(8):
                leaf_masks = reached[bit::8].view(np.uint8)
                codes[: len(leaf_masks)] += leaf_masks * np.uint8(1 << bit)
            lookup_tables = (
                np.pad(values, (0, -len(values) % 8)).reshape(-1, 8) @ subsets.T
            )
            for table, code in zip(lookup_tables, codes):
                total += table.take(code)
        return total

    def _group_sums(
        self, masks: np.ndarray, groups: Sequence[Sequence[int]]
    ) -> np.ndarray:
        """Sum the values of the leaves each row reaches, per leaf group, with shape ``(n_groups, n_rows)``."""
        bitsets = _pack_bits(masks)
        leaves = np.concatenate(groups)
        group_ids = np.repeat(np.arange(len(groups)), list(map(len, groups)))
        width = 64 * bitsets.shape[1]
        sums = np.zeros(len(groups) * width)
        for start in range(0, len(leaves), _LEAVES_PER_STEP):
            batch = leaves[start : start + _LEAVES_PER_STEP]
            batch_groups = group_ids[start : start + _LEAVES_PER_STEP]
            reached = self._passing(bitsets, batch)
            counts = np.bitwise_count(reached).sum(axis=1, dtype=np.intp)
            flat_indices = np.flatnonzero(_unpack_bits(reached, width).view(bool))
            flat_indices += ((batch_groups - np.arange(len(batch))) * width).repeat(
                counts
            )
            np.add.at(sums, flat_indices, self.values[batch].repeat(counts))
        return sums.reshape(len(groups), width)[:, : masks.shape[1]]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the prediction for each row."""
        all_leaves = np.arange(len(self.values))
        batches = np.array_split(x, max(1, math.ceil(len(x) / _ROWS_PER_BATCH)))
        return np.concatenate(
            [self._sum(self.holds(batch), all_leaves) for batch in batches]
        )

    def predict_by_size(self, x: np.ndarray) -> np.ndarray:
        """Return the staged (cumulative) predictions after each tree, with shape ``(n_rows, n_trees)``."""
        masks = self.holds(x)
        return np.cumsum(
            [
                self._sum(masks, np.flatnonzero(self.trees == tree))
                for tree in np.unique(self.trees)
            ],
            0,
        ).T

    def predict_variants(
        self, x: np.ndarray, features: Sequence[int], variants: np.ndarray
    ) -> np.ndarray:
        """Predict with ``features`` overridden by each row of ``variants``, returning shape ``(n_rows, n_variants)``.

        A leaf is reached if the variant meets its conditions on ``features`` and the row meets the rest, so the
        result is a matrix product and modified rows are never materialized. Leaves matched by the same variants
        are summed first and share one term of that product.
        """
        overridden = np.append(np.isin(self.feature, features), False)
        variant_x = np.zeros((len(variants), x.shape[1]))
        variant_x[:, features] = variants
        row_masks = self.holds(x) | overridden[:, None]
        variant_masks = self.holds(variant_x) | ~overridden[:, None]
        affected = overridden[self.paths].any(axis=1)
        total = np.repeat(
            self._sum(row_masks, np.flatnonzero(~affected))[:, None],
            len(variants),
            axis=1,
        )
        for batch in batched(
            self._alike(variant_masks, np.flatnonzero(affected)), _LEAVES_PER_STEP
        ):
            group_masks, groups = zip(*batch)
            total += self._group_sums(row_masks, groups).T @ np.array(
                group_masks, float
            )
        return total
