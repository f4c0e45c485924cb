"""Test tree model predictions across variants that override a subset of features."""

import numpy as np

from gridlift.models import leaves
from gridlift.models.leaves import LeafModel


def test_leaves_reached_by_same_variants_are_preaggregated(monkeypatch):
    monkeypatch.setattr(leaves, "_LEAVES_PER_STEP", 3)
    rng = np.random.default_rng(0)
    conditions = (
        np.repeat([0, 1, 2], 5),
        np.tile(np.arange(5.0), 3),
        np.full(15, np.nan),
        np.zeros(15, bool),
    )
    model = LeafModel(
        *conditions,
        rng.integers(-1, 15, (200, 3)),
        rng.normal(size=200),
        np.arange(200)
    )
    x = rng.integers(0, 5, (50, 3)).astype(float)
    variants = np.arange(5.0)[:, None]
    expected = [
        model.predict(np.column_stack([np.full(50, value), x[:, 1:]]))
        for (value,) in variants
    ]
    np.testing.assert_allclose(
        model.predict_variants(x, [0], variants).T, expected, atol=1e-12
    )
    groups = [
        leaf_ids
        for _, leaf_ids in model._alike(
            model.holds(np.hstack([variants, np.full((5, 2), 9)])), np.arange(200)
        )
    ]
    assert len(groups) == 5 and sorted(np.concatenate(groups)) == list(range(200))


def test_large_trees_are_scored_without_exhaustive_leaf_scan(monkeypatch):
    monkeypatch.setattr(LeafModel, "_reached", lambda self, holds, leaves: iter(()))
    rng = np.random.default_rng(0)
    lower_bounds = np.r_[0:300.0, 0:40.0]
    # The first tree has one leaf per integer; the second has overlapping leaf intervals.
    tree_ids = np.repeat([1, 2], [300, 40])
    conditions = (
        np.zeros(340, int),
        lower_bounds,
        lower_bounds + tree_ids**3,
        np.zeros(340, bool),
    )
    model = LeafModel(
        *conditions, np.arange(340)[:, None], rng.normal(size=340), tree_ids
    )
    x = np.r_[-3:304.0, np.nan][:, None]
    np.testing.assert_allclose(
        model.predict(x),
        ((x >= model.low) & (x < model.high)) @ model.values,
        atol=1e-12,
    )
    assert np.array_equal(
        model.predict(x), np.concatenate([model.predict(row[None]) for row in x])
    )
