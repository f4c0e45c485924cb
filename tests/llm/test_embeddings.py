"""Test nearest-neighbour search against a brute-force pairwise comparison."""

import math
from dataclasses import replace

import numpy as np
import pytest

from gridlift.llm.crowds import dense_cluster_link_counts
from gridlift.llm.embeddings import NNDescentSettings, near_duplicate_vectors
from gridlift.sources.tables import create_small_df
from tests.llm.support import find_component_ids, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_clustered_rows():
    """Generate noise, a dense cluster, a cluster near the threshold, a long arc, similar pairs and exact duplicates."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 32))
    angles = np.arange(25)[:, None] * 0.15
    basis = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    vector_groups = [
        rng.normal(size=(300, 32)),
        centres[0] + rng.normal(0, 0.03, (150, 32)),
        centres[1] + rng.normal(0, 0.135, (80, 32)),
        np.cos(angles) * basis[0] + np.sin(angles) * basis[1],
        centres[2:] + rng.normal(0, 0.1, (58, 32)),
        centres[2:],
        np.tile(centres[0], (40, 1)),
    ]
    vectors = np.vstack(vector_groups).astype(np.float32).tolist()
    rows = [
        (int(vec_id), vector, 1)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    return [*rows, (5000, vectors[300], 2), (5001, vectors[301], 2)]


def make_edge_case_rows():
    duplicate = [1.0, 2.0]
    nan = float("nan")
    inf = float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [(6000 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    return [
        *rows,
        (7000, duplicate, None),
        (7001, duplicate, None),
        (7002, duplicate, 1),
        (7002, duplicate, 1),
        (None, [1e30, 2e30], 1),
        (7003, [1e-30, 2e-30], 1),
        (7004, [-1.0, -2.0], 1),
        (7005, [1.0, 2.0, 0.0], 1),
        (None, None, None),
    ]


def brute_force_pairs(rows):
    vectors_by_label_and_dim = {}
    for index, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            vectors_by_label_and_dim.setdefault((label, len(values)), {})[index] = (
                values / np.linalg.norm(values)
            )
    for group in vectors_by_label_and_dim.values():
        indices, unit_vectors = list(group), np.array(list(group.values()))
        yield from (
            (indices[a], indices[b])
            for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.98)
            if a != b
        )


def test_links_and_components_match_brute_force(spark):
    rows = make_clustered_rows() + make_edge_case_rows()
    settings = NNDescentSettings(leaf=48, max_neighbours=100, tile=40, min_recall=1.0)
    result = near_duplicate_vectors(
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA)), settings
    )
    ids = [row[0] for row in rows]
    edges = list(brute_force_pairs(rows))
    degrees = np.bincount([src for src, _ in edges], minlength=len(rows)).tolist()
    expected = zip(ids, degrees, find_component_ids(ids, edges))
    assert_same_rows(
        result.classes.collect(),
        [
            (vec_id, degree, component_id, vec_id == component_id is not None)
            for vec_id, degree, component_id in expected
        ],
    )
    cosines = result.links.toArrow()["cosine"].to_numpy()
    assert result.recall == 1 and cosines.min() >= 0.98
    assert len(cosines) < math.comb(
        150, 2
    ), "the tight crowd's pairs are counted, not listed"


def test_trees_alone_warn_of_low_recall_and_nn_descent_finds_missing_links(spark):
    cluster = np.random.default_rng(1).normal(3, 0.05, (120, 16)).tolist()
    vectors_df = create_small_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster)], SCHEMA
    )
    settings = NNDescentSettings(trees=2, leaf=8, neighbours=3)
    with pytest.warns(UserWarning, match="recall"):
        assert (
            near_duplicate_vectors(vectors_df, replace(settings, max_steps=0)).recall
            < 0.2
        )
    assert {
        row.n_links
        for row in near_duplicate_vectors(vectors_df, settings).classes.collect()
    } == {119}


def test_link_counts_are_exact_and_densest_cluster_skips_tiling(spark):
    rng = np.random.default_rng(2)
    rows = []
    expected = []
    for cluster_id, noise in enumerate((0.01, 0.1, 0.2)):
        vectors, copy_counts = rng.normal(1, noise, (300, 8)), rng.integers(1, 4, 300)
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        expected += (
            (unit_vectors @ unit_vectors.T >= 0.98) @ copy_counts - copy_counts
        ).tolist()
        scaled_vectors = (vectors * 10.0 ** rng.integers(-200, 200, (300, 1))).tolist()
        rows += [
            (cluster_id, 300 * cluster_id + i, int(copy_counts[i]), scaled_vectors[i])
            for i in range(300)
        ]
    members_df = create_small_df(
        spark, rows, "crowd bigint, node bigint, copies bigint, vector array<double>"
    )
    link_counts = (
        dense_cluster_link_counts(members_df, 0.98, tile=16)
        .toPandas()
        .groupby("node")
        .others
    )
    assert link_counts.sum().tolist() == expected
    tile_counts = link_counts.size().to_numpy().reshape(3, 300) - 1
    assert tile_counts[0].max() == 0 < tile_counts[1].mean() < tile_counts[2].mean()


def test_handles_empty_input(spark):
    result = near_duplicate_vectors(create_small_df(spark, [], SCHEMA))
    assert result.classes.isEmpty() and result.recall == 1
