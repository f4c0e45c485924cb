"""Turnover distributions by amount, page position and time. Each job returns the data for one chart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.functions.grid import grid_zone
from gridlift.functions.stats import log_target
from gridlift.operators import distributions
from gridlift.operators.encode import game_days
from gridlift.operators.relational import labelled_union, melt, with_facets
from gridlift.parallel import run_concurrently
from gridlift.sources.schemas import CELL_COLUMNS
from gridlift.sources.stages import Workspace
from gridlift.sources.storage import materialise
from gridlift.sources.tables import read_table

PLOT_COLUMNS = ("distinct_accounts", "num_bets", "tile_no", "turnover")
POSITION_AXES = ("tile_no", "grid_col", "grid_row")
CELL_MEANS = {"mean_turnover": "turnover", "mean_bets": "num_bets"}
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200
PAIR_BINS = 20


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_history")


def normal_fits_of(rows: DataFrame) -> DataFrame:
    """Compute the moments of turnover and log turnover for linked rows."""
    log_df = rows.withColumn("log10_turnover", log_target("turnover"))
    targets = ("turnover", "log10_turnover")
    return labelled_union(
        {target: distributions.normal_fit(log_df, [], target) for target in targets},
        "target",
    )


def histograms_of(rows: DataFrame, key: str) -> DataFrame:
    """Compute turnover histograms for linked rows. ``key`` must uniquely identify each row."""
    faceted = with_facets(rows, ["game_type", "provider_party"])
    return distributions.histogram(
        faceted, ["facet", "facet_value"], "turnover", HISTOGRAM_BINS, key
    )


def densities_of(rows: DataFrame) -> DataFrame:
    """Estimate density curves of the betting metrics and tile number for linked rows."""
    return distributions.density_curves(rows, PLOT_COLUMNS, DENSITY_POINTS)


def pair_counts_of(rows: DataFrame) -> DataFrame:
    """Compute pairwise joint distributions of the betting metrics and tile number for linked rows."""
    return distributions.joint_counts(
        rows, PLOT_COLUMNS, ["game_type", "page_type"], PAIR_BINS
    )


def boxes_of(rows: DataFrame) -> DataFrame:
    """Compute box plot statistics of turnover by position for linked rows."""
    unpivoted = melt(rows, POSITION_AXES, "int", ["turnover"]).toDF(
        "turnover", "axis", "axis_value"
    )
    return distributions.box_stats(unpivoted, ["axis", "axis_value"], "turnover")


def heatmap_of(rows: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Compute mean turnover and bets per grid cell. If ``workspace`` is given, also write each mean as a matrix."""
    means = (F.avg(measure).alias(name) for name, measure in CELL_MEANS.items())
    cells = materialise(
        rows.dropna(subset=CELL_COLUMNS)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("row_count"), *means),
        "cells",
    )

    def write_matrix(name: str) -> None:
        workspace.write_blocks(
            f"{name}_matrix", distributions.as_matrix(cells, *CELL_COLUMNS, name)
        )

    if workspace:
        run_concurrently(
            rows.sparkSession, *(partial(write_matrix, name) for name in CELL_MEANS)
        )
    return distributions.fill_grid(cells, *CELL_COLUMNS).fillna({"row_count": 0})


def trends_of(rows: DataFrame) -> DataFrame:
    """Compute mean turnover and bets per day and page type for linked rows."""
    keys = ["play_date", "page_type"]
    values = melt(rows.dropna(subset=keys), ["turnover", "num_bets"], "double", keys)
    return distributions.mean_with_band(
        values.withColumnRenamed("column_name", "measure"), [*keys, "measure"], "value"
    )


def turnover_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit normal distributions to turnover and log turnover, and measure their deviation from normality."""
    return normal_fits_of(_read_history(spark, data_dir))


def turnover_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover histograms overall, per game type and per provider party."""
    return histograms_of(_read_history(spark, data_dir), "row_id")


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates and fitted normal curves for turnover, players, bets and tile number."""
    return densities_of(_read_history(spark, data_dir))


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of betting metrics and position per game type and page type, in place of scatter plots."""
    return pair_counts_of(_read_history(spark, data_dir))


def position_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover quartiles, whiskers and outliers per tile number, grid column and grid row."""
    return boxes_of(_read_history(spark, data_dir))


def position_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of turnover in every grid cell in a single pass."""
    return distributions.sketched_quartiles(
        _read_history(spark, data_dir), CELL_COLUMNS, "turnover"
    )


def grid_heatmap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mean turnover and mean bets per cell of the page grid. Each mean is also written as a matrix."""
    return heatmap_of(_read_history(spark, data_dir), Workspace(spark, out_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean turnover and bets per day and page type, with a 95% confidence interval."""
    return trends_of(_read_history(spark, data_dir))


def zone_move_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-over-day change in game turnover per zone transition, including tiles that stay in their zone."""
    daily = game_days(_read_history(spark, data_dir), [*CELL_COLUMNS, "turnover"])
    daily = daily.filter("turnover > 0").withColumn("zone", grid_zone())
    before = daily.selectExpr(
        "game",
        "date_add(play_date, 1) AS play_date",
        "zone AS from_zone",
        "turnover AS before",
    )
    after = daily.selectExpr(
        "game", "play_date", "zone AS to_zone", "turnover AS after"
    )
    return (
        before.join(after, ["play_date", "game"])
        .groupBy("from_zone", "to_zone")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_distinct("game").alias("game_count"),
            F.avg("before").alias("mean_before"),
            F.avg("after").alias("mean_after"),
            F.expr("exp(avg(ln(after) - ln(before))) AS turnover_ratio"),
        )
    )
