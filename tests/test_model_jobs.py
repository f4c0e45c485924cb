"""Test model training jobs against exact solutions where the optimum is unique, and by held-out error otherwise."""

import inspect
import math

import numpy as np
import pandas as pd
import pytest
from gridlift.operators.encode import NUMERIC_FEATURES
from gridlift.plans import training
from gridlift.plans.training_set import TrainingSet, build_archive_features
from gridlift.sources.tables import read_table
from tests.support import copy_tables, run_portable_sql, to_pandas


def model_matrix(data_dir):
    features = run_portable_sql(data_dir, "build_feature_table").sort_values(
        "row_id", ignore_index=True
    )
    numeric = features[list(NUMERIC_FEATURES)].astype(float)
    flags = features["flags"].explode()
    return (
        numeric.fillna(numeric.mean())
        .fillna(0)
        .join(pd.crosstab(flags.index, flags).astype(float)),
        features,
    )


def least_squares(x, y, penalty=0.0, weights=None):
    sqrt_weights = np.sqrt(np.ones(len(y)) if weights is None else weights)
    x_mean = np.average(x, axis=0, weights=weights)
    y_mean = np.average(y, weights=weights)
    system = np.vstack(
        [sqrt_weights[:, None] * (x - x_mean), math.sqrt(penalty) * np.eye(x.shape[1])]
    )
    coefs = np.linalg.lstsq(
        system,
        np.append(sqrt_weights * (y - y_mean), np.zeros(x.shape[1])),
        rcond=1e-11,
    )[0]
    return coefs, y_mean - x_mean @ coefs


def error_ratio(result, column="prediction", split="test", label="turnover"):
    split_rows = result[result.split == split]
    train_mean = result[label][result.split == "train"].mean()
    return (split_rows[column] - split_rows[label]).abs().mean(skipna=False) / (
        train_mean - split_rows[label]
    ).abs().mean()


@pytest.fixture(scope="module")
def awkward(awkward_dir):
    return model_matrix(awkward_dir)


@pytest.fixture(scope="module")
def changed_dir(spark, awkward_dir, tmp_path_factory):
    """Copy the edge-case tables, reversing the position history and overwriting turnover in the test split."""
    split_df = TrainingSet.of(build_archive_features(spark, awkward_dir)).rows
    test_row_ids = set(to_pandas(split_df.where("split = 'test'")).row_id)

    def perturb_history(rows):
        return [
            {**row, "turnover": 1e6} if row["row_id"] in test_row_ids else row
            for row in reversed(rows)
        ]

    return copy_tables(
        awkward_dir,
        tmp_path_factory.mktemp("changed"),
        position_history=perturb_history,
    )


def sort_result(run, *order):
    return run[0].sort_values(list(order), ignore_index=True)


def test_kernel_regression_is_no_worse_than_median_baseline(spark, awkward_dir):
    train = to_pandas(training.kernel_regression(spark, awkward_dir)).query(
        "split == 'train'"
    )
    assert train.prediction.nunique() > 1
    assert (train.prediction - train.turnover).abs().mean() <= (
        train.turnover.median() - train.turnover
    ).abs().mean()
