"""Model-agnostic error metrics for prediction columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlift.functions.stats import (
    normal_density,
    population_stddev,
    has_multiple_values,
)
from gridlift.functions.text import sql_text
from gridlift.operators.relational import melt
from gridlift.sources.tables import create_small_df


def error_metrics(label: str, prediction: str) -> list[Column]:
    """Return aggregates for ``row_count``, ``mae``, ``mse``, ``rmse`` and ``r2`` (null for a constant label)."""
    error = F.col(label) - F.col(prediction)
    mse = F.avg(error * error)
    return [
        F.count(error).alias("row_count"),
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            has_multiple_values(label), 1 - F.try_divide(mse, F.var_pop(label))
        ).alias("r2"),
    ]


def compute_model_metrics(
    df: DataFrame,
    label: str,
    models: Sequence[str],
    group_by: Sequence[str] = ("split",),
) -> DataFrame:
    """Compute error metrics per group for several prediction columns in a single pass."""
    melted = melt(df, models, "double", [*group_by, label]).withColumnRenamed(
        "column_name", "model"
    )
    return melted.groupBy("model", *group_by).agg(*error_metrics(label, "value"))


def with_residuals(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Add ``residual`` (positive for underprediction), ``abs_error`` and ``percent_error`` (null if the label is 0)."""
    residual = F.col(label) - F.col(prediction)
    percent_error = F.try_divide(100 * F.abs(residual), F.col(label))
    return df.withColumns(
        {
            "residual": residual,
            "abs_error": F.abs(residual),
            "percent_error": percent_error,
        }
    )


def _build_intervals(
    df: DataFrame, edges: Sequence[float], prefix: str, start_index: int
) -> DataFrame:
    intervals = pairwise([None, *map(float, edges), None])
    rows = [(i, *bounds) for i, bounds in enumerate(intervals, start=start_index)]
    return create_small_df(
        df.sparkSession,
        rows,
        f"{prefix}_no int, {prefix}_low double, {prefix}_high double",
    )


def assign_band(label: str, edges: Sequence[float]) -> Column:
    """Return the label's one-based band number. Upper edges are inclusive, and the outer two bands are unbounded."""
    return F.expr(
        " + ".join(["1", *(f"int({label} > {float(edge)}D)" for edge in edges)])
    )


def compute_mae_by_band(
    df: DataFrame, label: str, prediction: str, edges: Sequence[float]
) -> DataFrame:
    """Compute the mean absolute error per label band."""
    metrics = df.groupBy(assign_band(label, edges).alias("band_no")).agg(
        *error_metrics(label, prediction)[:2]
    )
    return (
        _build_intervals(df, edges, "band", 1)
        .join(metrics, "band_no", "left")
        .fillna({"row_count": 0})
    )


def residual_histogram(
    df: DataFrame, residual: str, limit: int, width: int
) -> DataFrame:
    """Count residuals in equal-width bins over ``[-limit, limit)`` plus two overflow bins, with a normal density fit."""
    edges = range(-limit, limit + 1, width)
    clipped = f"greatest({-limit - width}D, least({limit}D, {residual}))"
    binned = df.selectExpr(
        residual, f"int(floor({clipped} / {width}) + {limit // width + 1}) AS bin_no"
    )
    stats = (
        binned.rollup("bin_no")
        .agg(F.count("*"), F.avg(residual), population_stddev(residual))
        .collect()
    )
    mean, stddev = next((row[2:] for row in stats if row.bin_no is None), (None, None))
    counts = create_small_df(
        df.sparkSession, (row[:2] for row in stats), "bin_no int, row_count bigint"
    )
    midpoint = F.expr("(bin_low + bin_high) / 2")
    return (
        _build_intervals(df, edges, "bin", 0)
        .join(counts, "bin_no", "left")
        .fillna({"row_count": 0})
        .withColumns(
            {
                "fit_mean": F.lit(mean).cast("double"),
                "fit_std": F.lit(stddev).cast("double"),
            }
        )
        .withColumn(
            "normal_density",
            normal_density(midpoint, F.col("fit_mean"), F.col("fit_std")),
        )
    )


def get_top_errors(
    df: DataFrame, error_exprs: Mapping[str, str], key: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per named SQL error expression, compared at six decimals, then by ascending ``key``.

    Adds ``list_name``, ``error_size`` and ``ranking``. Rows are scored once for all lists, and Spark limits each
    partition to ``k`` rows per list before the shuffle.
    """
    stack_args = ", ".join(
        f"{sql_text(name)}, {expr}" for name, expr in error_exprs.items()
    )
    stacked = df.selectExpr(
        "*", f"stack({len(error_exprs)}, {stack_args}) AS (list_name, error_size)"
    )
    window = Window.partitionBy("list_name").orderBy(
        F.expr("rint(1e6D * error_size)").desc(), key
    )
    ranked = stacked.dropna(subset=["error_size"]).withColumn(
        "ranking", F.row_number().over(window)
    )
    return ranked.filter(F.col("ranking") <= k)
