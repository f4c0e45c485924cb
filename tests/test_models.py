"""Test estimators on synthetic data with known ground truth and against direct solutions."""

import weakref
from dataclasses import replace
from itertools import combinations
from math import comb

import numpy as np
import pytest

from gridlift.models import linear
from gridlift.models import shards as sharding
from gridlift.models.design import FeatureSpec
from gridlift.models.linear import Moments, products
from gridlift.models.shards import Shards, Target, shard_count
from gridlift.operators.explain import predict_variants
from gridlift.sources.tables import create_small_df
from tests.support import to_pandas

ROWS = 3000
DESIGN = FeatureSpec(
    ("grid_row", "grid_col", "size", "constant"),
    (0.0, 0.0, 0.5, 1.0),
    ("kind=a", "kind=b"),
)
TARGET = Target("y", (1,), (0,))


@pytest.fixture(scope="module")
def made():
    rng = np.random.default_rng(0)
    row, col, size, kind = (
        *rng.integers(1, 7, (2, ROWS)),
        rng.random(ROWS),
        rng.integers(0, 2, ROWS),
    )
    size[::10] = 0.5
    x = np.column_stack([row, col, size, np.ones(ROWS), kind, 1 - kind])
    y = 60 / row + 30 * kind * (col < 3) + 10 * np.sin(6 * size) + rng.normal(size=ROWS)
    return x, y, np.arange(ROWS) % 5 > 0


@pytest.fixture(scope="module")
def table(spark, made):
    rows = [
        (
            n,
            int(row),
            int(col),
            size if n % 10 else None,
            1.0,
            ["kind=a" if a else "kind=b", "unknown"],
            y,
            int(train),
        )
        for n, ((row, col, size, _, a, _), y, train) in enumerate(zip(*made))
    ]
    numeric_schema = "grid_row int, grid_col int, size double, constant double"
    return create_small_df(
        spark,
        rows,
        f"row_id bigint, {numeric_schema}, flags array<string>, y double, part int",
    )


@pytest.fixture(scope="module")
def shards(table):
    with Shards.deal(table, DESIGN, ["y"], ROWS) as sharded_data:
        yield sharded_data


@pytest.mark.parametrize("rows", [1, 5000, 10**6, 10**11])
def test_shard_count_gives_multiple_shards_within_row_limit(rows):
    num_shards = shard_count(rows, 150)
    assert num_shards > 1 and rows / num_shards <= sharding.MAX_SHARD_ROWS


def test_deep_tree_aggregation_matches_direct_sum(table, made, monkeypatch):
    monkeypatch.setattr(sharding, "FAN_IN", 2)
    monkeypatch.setattr(sharding, "shard_count", lambda rows, width: 70)
    total = Shards.deal(table, DESIGN, ["y"], ROWS).total(
        lambda shard: {"x": sharding.feature_matrix(shard).sum(axis=0)}
    )
    assert total["x"] == pytest.approx(made[0].sum(axis=0))


@pytest.mark.parametrize("direct_features", [linear.DIRECT_FEATURES, 0])
def test_collinear_features_get_minimum_norm_weights(
    made, monkeypatch, direct_features
):
    monkeypatch.setattr(linear, "DIRECT_FEATURES", direct_features)
    x, y, _ = made
    x = np.column_stack([x, 1000 * x[:, 0]])
    model = Moments(products(x, y), np.zeros(x.shape[1])).solve()
    assert model.weights == pytest.approx(
        np.linalg.lstsq(x - x.mean(axis=0), y - y.mean())[0], abs=1e-7
    )


def brute_force_shapley(predict, background, row):
    def coalition_value(features):
        samples = background.copy()
        samples[:, list(features)] = row[list(features)]
        return predict(samples).mean()

    num_features = len(row)
    coalitions = [
        c
        for size in range(num_features)
        for c in combinations(range(num_features), size)
    ]
    return [
        sum(
            (coalition_value((*c, j)) - coalition_value(c))
            / (num_features * comb(num_features - 1, len(c)))
            for c in coalitions
            if j not in c
        )
        for j in range(num_features)
    ]
