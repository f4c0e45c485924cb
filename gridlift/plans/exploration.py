"""Exploratory reports on newly linked and cleaned feeds, using the same logic as for historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.operators import profile
from gridlift.operators.relational import labelled_union
from gridlift.parallel import run_concurrently
from gridlift.plans import charts, profiling
from gridlift.plans.wrangling import FILL_WEIGHTS, wrangle_feeds
from gridlift.sources.schemas import CELL_COLUMNS
from gridlift.sources.stages import Workspace

_KEY_COLUMNS = ("key_1", "key_2", "key_3")


def _category_counts(rows: DataFrame) -> DataFrame:
    categories = rows.select(*profiling.COUNTED_COLUMNS["position_history"])
    return profile.ranked_value_counts({"clean": categories}).drop("table_name")


# Report name -> (function of the cleaned rows, key columns). Reports without keys are excluded from the summary.
REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], Sequence[str]]] = {
    "turnover_distribution_fit": (charts.normal_fits_of, ("target",)),
    "turnover_histogram": (
        partial(charts.histograms_of, key="line_no"),
        ("facet", "facet_value", "bin_no"),
    ),
    "position_box_stats": (charts.boxes_of, ("axis", "axis_value")),
    "grid_heatmap": (charts.heatmap_of, CELL_COLUMNS),
    "daily_trend": (charts.trends_of, ("play_date", "page_type", "measure")),
    "value_counts": (_category_counts, ("column_name", "value_text")),
    "correlation_matrix": (profiling.correlations_of, ("column_a", "column_b")),
    "kernel_density": (charts.densities_of, ()),
    "pair_density": (charts.pair_counts_of, ()),
    "target_correlation": (profiling.turnover_correlations_of, ()),
}


def _unpivot_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a report to one row per statistic, keeping nulls and casting the keys to strings."""
    padded_keys = [*map(F.col, keys), *[F.lit(None)] * len(_KEY_COLUMNS)]
    key_columns = (
        key.cast("string").alias(name) for key, name in zip(padded_keys, _KEY_COLUMNS)
    )
    stat_columns = (
        F.col(name).cast("double") for name in report.columns if name not in keys
    )
    return report.select(*key_columns, *stat_columns).unpivot(
        list(_KEY_COLUMNS), None, "statistic", "stat_value"
    )


def write_reports(workspace: Workspace) -> DataFrame:
    """Write all ``REPORTS`` from the stored ``clean`` stage, and return a long-format summary of their statistics."""
    clean_df = workspace.read("clean")

    def write_report(name: str) -> DataFrame:
        return workspace.write(name, REPORTS[name][0](clean_df))

    results = dict(
        zip(
            REPORTS,
            run_concurrently(
                workspace.spark, *(partial(write_report, name) for name in REPORTS)
            ),
        )
    )
    if workspace.finished("linked"):
        workspace.write(
            "missing_report",
            profiling.get_top_missing_columns(workspace.read("linked")),
        )
    # Exclude randomly imputed columns: their correlations reflect the imputation more than the games.
    is_imputed = F.col("column_a").isin(*FILL_WEIGHTS) | F.col("column_b").isin(
        *FILL_WEIGHTS
    )
    results["correlation_matrix"] = results["correlation_matrix"].filter(~is_imputed)
    summaries = {
        name: _unpivot_report(results[name], keys)
        for name, (_, keys) in REPORTS.items()
        if keys
    }
    return labelled_union(summaries, "report")


def explore_linked_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, relink: bool = True
) -> DataFrame:
    """Link and clean the feeds, and report on the result: distributions, counts, correlations, positions and trends.

    With ``relink=False``, the reports reuse the ``clean`` stage that a previous run wrote to ``out_dir``.
    """
    workspace = Workspace(spark, out_dir)
    if relink:
        wrangle_feeds(spark, data_dir, workspace.folder)
    return write_reports(workspace)
