"""Tests that approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from gridlift.plans.charts import (
    PLOT_COLUMNS,
    kernel_density,
    position_quartiles_approx,
)
from gridlift.plans.profiling import TRACKED_IDS, distinct_counts_approx
from tests.support import run_portable_sql, to_pandas


def normal(x, mean, stddev):
    return np.exp(-(((x - mean) / stddev) ** 2) / 2) / (stddev * np.sqrt(2 * np.pi))


def test_kernel_density_approximates_exact_kde(spark, awkward_dir):
    history = pd.read_parquet(f"{awkward_dir}/position_history.parquet")
    curves = to_pandas(kernel_density(spark, awkward_dir), "point_no")
    assert set(curves.column_name) == set(PLOT_COLUMNS)
    for column, curve in curves.groupby("column_name"):
        values = history[column].dropna().to_numpy(float)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
        exact_density = normal(x[:, None], values, bandwidth).mean(axis=1)
        assert curve.x.to_numpy() == pytest.approx(x)
        assert curve.density.to_numpy() == pytest.approx(
            exact_density, abs=0.001 * exact_density.max()
        )
        fitted_density = normal(x, values.mean(), values.std())
        assert curve.normal_density.to_numpy() == pytest.approx(
            fitted_density, rel=1e-9, abs=1e-30
        )


def test_approx_distinct_counts_are_within_tolerance(spark, awkward_dir):
    tracking = run_portable_sql(awkward_dir, "dated_tracking")
    days = tracking.play_date.astype("string").str[:10].fillna("no_day")
    tracking_by_period = dict(list(tracking.groupby(days))) | {"all": tracking}
    estimates = distinct_counts_approx(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (p, column) for p in tracking_by_period for column in TRACKED_IDS
    )
    for period, column, row_count, estimate in estimates:
        assert row_count == len(tracking_by_period[period])
        assert estimate == pytest.approx(
            tracking_by_period[period][column].nunique(), rel=0.05, abs=2
        )


def test_approx_quartiles_are_within_one_percent_rank_error(spark, awkward_dir):
    turnover_by_cell = (
        pd.read_parquet(f"{awkward_dir}/position_history.parquet")
        .groupby(["grid_row", "grid_col"])
        .turnover
    )
    estimates = position_quartiles_approx(spark, awkward_dir).collect()
    assert len(estimates) == turnover_by_cell.ngroups
    for row, col, count, min_value, *quartiles, max_value in estimates:
        values = turnover_by_cell.get_group((row, col))
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values > estimate).sum() <= (1.01 - quantile) * count + 1
