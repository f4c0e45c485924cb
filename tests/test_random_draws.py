"""Test imputation, splitting and sampling for correct sizes, unbiased draws and independence from storage layout."""

import math

import pandas as pd
import pytest

from gridlift.operators import splits
from gridlift.plans import splitting
from gridlift.plans.features import imputation_drift, impute_per_game
from tests.support import (
    assert_same_rows,
    assert_binomial_count,
    copy_tables,
    run_portable_sql,
    to_pandas,
)


@pytest.fixture(scope="module")
def history(medium_dir):
    return pd.read_parquet(f"{medium_dir}/position_history.parquet").sort_values(
        "row_id", ignore_index=True
    )


@pytest.fixture(scope="module")
def days(medium_dir):
    return run_portable_sql(medium_dir, "game_days").sort_values(
        "row_id", ignore_index=True
    )


def assert_balanced_across_strata(game_days, labels):
    for strata in (
        pd.to_datetime(game_days.play_date).dt.to_period("M"),
        game_days.brand,
        pd.qcut(game_days.turnover, 4, labels=False),
    ):
        for _, stratum_labels in labels.groupby(strata):
            for label, fraction in labels.value_counts(normalize=True).items():
                assert_binomial_count(
                    (stratum_labels == label).sum(), len(stratum_labels), fraction
                )


@pytest.mark.parametrize(
    "sizes", [{"a": 1, "b": 0, "c": 2998, "d": 1}, {"a": 0, "b": 1}, {"a": 1, "b": 0}]
)
def test_multi_pass_boundary_search_gives_exact_split_sizes(spark, monkeypatch, sizes):
    monkeypatch.setattr(splits, "_FETCH_LIMIT", 3)
    df = spark.range(sum(sizes.values()))
    (label,) = splits.deal(df, "id", 1, sizes)
    assert dict(df.groupBy(label).count().collect()) == {
        name: size for name, size in sizes.items() if size
    }


def test_fraction_to_row_count_ignores_floating_point_error():
    assert [
        splits.fraction_to_row_count(num_rows, fraction)
        for num_rows, fraction in ((30, 0.1), (31, 0.1), (100, 0.07))
    ] == [3, 4, 7]


@pytest.mark.parametrize(
    "job", [impute_per_game, splitting.kfold_assign, splitting.background_sample]
)
def test_result_is_independent_of_input_row_order(spark, awkward_dir, tmp_path, job):
    reversed_dir = copy_tables(
        awkward_dir, tmp_path, position_history=lambda rows: rows[::-1]
    )
    assert_same_rows(
        job(spark, reversed_dir).collect(), job(spark, awkward_dir).collect()
    )
