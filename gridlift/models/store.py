"""Load and save tree models as leaf tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame, Row

from gridlift.models.design import FeatureSpec, Scorer, raw_feature_spec
from gridlift.models.leaves import LeafModel
from gridlift.operators.sizing import collect_small
from gridlift.sources.schemas import schema_of
from gridlift.sources.stages import Workspace
from gridlift.sources.tables import create_small_df

# Every task holds the whole model in memory; this many leaves take tens of megabytes.
MAX_LEAVES = 1_000_000


def model_from_rows(leaves: Sequence[Row], feature_names: Sequence[str]) -> LeafModel:
    """Build a model from leaf table rows. Split conditions treat features missing from ``feature_names`` as null."""
    indices = {name: i for i, name in enumerate(feature_names)}
    test_ids: dict[tuple, int] = {}
    reachable = []
    for leaf in sorted(leaves, key=lambda row: row.leaf_id):
        if all(
            test and (test.feature in indices or test.if_null) for test in leaf.tests
        ):
            tests = [
                (indices[t.feature], t.low, t.high, bool(t.if_null))
                for t in leaf.tests
                if t.feature in indices
            ]
            reachable.append(
                (leaf, [test_ids.setdefault(test, len(test_ids)) for test in tests])
            )
    paths = np.full(
        (len(reachable), max([1, *(len(path) for _, path in reachable)])), -1
    )
    for padded_path, (_, path) in zip(paths, reachable):
        padded_path[: len(path)] = path
    feature, low, high, if_null = np.array(list(test_ids), float).reshape(-1, 4).T
    values, trees = (
        np.array([(leaf.leaf_value, leaf.tree_no) for leaf, _ in reachable], float)
        .reshape(-1, 2)
        .T
    )
    return LeafModel(
        feature.astype(int),
        low,
        high,
        if_null.astype(bool),
        paths,
        values,
        trees.astype(int),
    )


def read_model(leaves_df: DataFrame, spec: FeatureSpec) -> Scorer:
    """Read a model from a leaf table, using the features in ``spec``."""
    return Scorer(
        spec,
        model_from_rows(
            collect_small(leaves_df, MAX_LEAVES, "leaves in one model"), spec.names
        ),
    )


def read_raw_model(
    leaves_df: DataFrame, columns: Sequence[str], always_include: Sequence[str] = ()
) -> Scorer:
    """Read a model from a leaf table, using the ``columns`` that it splits on or that are in ``always_include``."""
    rows = collect_small(leaves_df, MAX_LEAVES, "leaves in one model")
    required_features = {
        test.feature for leaf in rows for test in leaf.tests if test
    }.union(always_include)
    spec = raw_feature_spec([name for name in columns if name in required_features])
    return Scorer(spec, model_from_rows(rows, spec.names))


def _leaf_rows(model: LeafModel, feature_names: Sequence[str]) -> list[tuple]:
    def nan_to_none(value: float) -> float | None:
        return None if math.isnan(value) else float(value)

    tests = [
        (feature_names[feature], nan_to_none(low), nan_to_none(high), bool(if_null))
        for feature, low, high, if_null in zip(
            model.feature, model.low, model.high, model.if_null
        )
    ]
    return [
        (
            leaf_id,
            int(tree),
            float(value),
            [tests[test_id] for test_id in path if test_id >= 0],
        )
        for leaf_id, (tree, value, path) in enumerate(
            zip(model.trees, model.values, model.paths)
        )
    ]


def save_model(workspace: Workspace, name: str, scorer: Scorer) -> None:
    """Write a tree model to the ``<name>_leaves`` and ``<name>_features`` stages. Indicators have a null ``fill``."""
    spark, spec = workspace.spark, scorer.design
    leaves_df = create_small_df(
        spark, _leaf_rows(scorer.model, spec.names), schema_of("model_leaves")
    )
    feature_rows = zip_longest(range(len(spec.names)), spec.names, spec.fills)
    workspace.write(f"{name}_leaves", leaves_df)
    workspace.write(
        f"{name}_features",
        create_small_df(spark, feature_rows, "place int, feature string, fill double"),
    )


def load_model(workspace: Workspace, name: str) -> Scorer:
    """Load a model written by ``save_model``."""
    feature_rows = sorted(workspace.read(f"{name}_features").collect())
    fills = {row.feature: row.fill for row in feature_rows if row.fill is not None}
    indicators = tuple(row.feature for row in feature_rows if row.fill is None)
    return read_model(
        workspace.read(f"{name}_leaves"),
        FeatureSpec(tuple(fills), tuple(fills.values()), indicators),
    )
