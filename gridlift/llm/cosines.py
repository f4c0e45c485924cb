"""Double-precision kernels for nearest-neighbour search over Arrow batches of size-bounded vector groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from gridlift.llm.texts import rebatch_by_key

_CODE_BITS = 48
_MAX_BATCH_CELLS = 1 << 20


def unit_vectors(vectors: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """L2-normalise the vectors at ``rows``, which must share a dimension. The result has one more axis than ``rows``."""
    values = (
        vectors.take(rows.ravel())
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(*rows.shape, -1)
    )
    values /= np.abs(values).max(axis=-1, keepdims=True)
    return values / np.linalg.norm(values, axis=-1, keepdims=True)


def projection_codes(vectors: pa.ListArray, num_trees: int, seed: int) -> pa.Array:
    """Compute a random-hyperplane bit signature per vector and tree. Sorting by it gives the tree's leaf order."""
    dims = vectors.value_lengths().to_numpy()
    codes = np.zeros((len(vectors), num_trees), np.int64)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        normalised = unit_vectors(vectors, rows)
        for tree in range(num_trees):
            planes = np.random.default_rng([seed, tree]).standard_normal(
                (dim, _CODE_BITS)
            )
            codes[rows, tree] = (normalised @ planes > 0) @ (1 << np.arange(_CODE_BITS))
    return pa.FixedSizeListArray.from_arrays(codes.ravel(), num_trees).cast(
        pa.list_(pa.int64())
    )


def _same_shape_groups(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield row-index matrices for groups with the same size and vector dimension, one matrix row per group."""
    shapes = np.stack(
        [np.diff(bounds), batch["vector"].value_lengths().to_numpy()[bounds[:-1]]],
        axis=1,
    )
    for size, dim in np.unique(shapes[shapes[:, 0] > 1], axis=0):
        rows = bounds[:-1][(shapes == (size, dim)).all(axis=1), None] + np.arange(size)
        step = max(1, _MAX_BATCH_CELLS // (size * max(size, dim)))
        for start in range(0, len(rows), step):
            yield rows[start : start + step]


def _pairwise_cosines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the batch, row indices and within-group cosine similarities for each chunk of groups.

    Vectors on ``side`` 1 or -1 are compared only with the opposite side. Excluded pairs, including self-pairs, are
    masked with negative infinity.
    """
    for batch, bounds in rebatch_by_key(batches, "group"):
        for rows in _same_shape_groups(batch, bounds):
            nodes, side = (batch[name].to_numpy()[rows] for name in ("node", "side"))
            normalised = unit_vectors(batch["vector"], rows)
            cosines = normalised @ normalised.mT
            cosines[
                (side[:, :, None] != -side[:, None])
                | (nodes[:, :, None] == nodes[:, None])
            ] = -np.inf
            yield batch, rows, cosines


def offer_neighbours(
    batches: Iterable[pa.RecordBatch], threshold: float, keep: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate edges from each node to its ``keep`` nearest in-group neighbours with cosine above its ``floor``.

    Among lower-id neighbours that meet ``threshold``, the one with the minimum id is also included. Groups expanded
    from saturated neighbour lists (``grown``) emit every edge that meets ``threshold``.
    """
    for batch, rows, cosines in _pairwise_cosines(batches):
        nodes, floors, is_expanded = (
            batch[name].to_numpy(zero_copy_only=False)[rows]
            for name in ("node", "floor", "grown")
        )
        k = min(keep, rows.shape[1])
        is_candidate = np.zeros(cosines.shape, bool)
        np.put_along_axis(
            is_candidate, np.argpartition(cosines, -k, axis=2)[:, :, -k:], True, 2
        )
        is_candidate &= cosines > floors[:, :, None]
        is_lower_match = (cosines >= threshold) & (nodes[:, :, None] > nodes[:, None])
        min_neighbour = np.where(is_lower_match, nodes[:, None], nodes[:, :, None]).min(
            axis=2, keepdims=True
        )
        group, source, target = np.nonzero(
            is_candidate
            | is_lower_match
            & (is_expanded[:, :, None] | (nodes[:, None] == min_neighbour))
        )
        edges = {
            "source": nodes[group, source],
            "target": nodes[group, target],
            "cosine": cosines[group, source, target],
        }
        yield pa.record_batch(edges)


def count_links(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Sum ``copies`` over neighbours that meet ``threshold``, per node and group. Pairs are aggregated in the task."""
    for batch, rows, cosines in _pairwise_cosines(batches):
        nodes, copies = (batch[name].to_numpy()[rows] for name in ("node", "copies"))
        yield pa.record_batch(
            {
                "node": nodes.ravel(),
                "others": ((cosines >= threshold) @ copies[:, :, None]).ravel(),
            }
        )


def count_true_links(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Sum ``copies`` over each query's neighbours in this partition, using brute-force search.

    A neighbour is any other node in the same ``space`` whose cosine similarity meets ``threshold``.
    """
    query_nodes = queries["node"].to_numpy()
    query_spaces = queries["space"].to_numpy()
    vectors = queries["vector"].combine_chunks()
    totals = np.zeros(len(queries), np.int64)
    for batch in batches:
        nodes, node_spaces, copies = (
            batch[name].to_numpy() for name in ("node", "space", "copies")
        )
        for space in np.intersect1d(query_spaces, node_spaces):
            query_rows = np.flatnonzero(query_spaces == space)
            rows = np.flatnonzero(node_spaces == space)
            unit_queries = unit_vectors(vectors, query_rows)
            step = max(1, _MAX_BATCH_CELLS // len(query_rows))
            for block in np.split(rows, range(step, len(rows), step)):
                is_match = (
                    unit_queries @ unit_vectors(batch["vector"], block).T >= threshold
                )
                totals[query_rows] += (
                    is_match & (query_nodes[query_rows, None] != nodes[block])
                ) @ copies[block]
    yield pa.record_batch(
        {"node": query_nodes[totals > 0], "expected": totals[totals > 0]}
    )
