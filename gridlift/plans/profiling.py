"""Data profiling jobs for the feeds and the archive."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.functions.days import parse_date
from gridlift.operators import profile
from gridlift.operators.correlation import correlations
from gridlift.operators.ordering import top_k
from gridlift.operators.relational import labelled_union, numeric_columns
from gridlift.sources.schemas import FEEDS
from gridlift.sources.tables import read_table, read_tables

WIDE_FEEDS = ("daily_tracking", "games", "site_pages")
TRACKED_IDS = ("game_id", "search_string_id", "page_id", "location_id", "tracking_id")
COUNTED_COLUMNS = {
    "daily_tracking": ("page_id",),
    "games": ("game_type",),
    "game_themes": ("theme",),
    "location_grid": ("page_id", "active"),
    "performance_metadata": ("game_group_id",),
    "position_history": (
        "game_type",
        "brand",
        "provider_party",
        "page_type",
        "page_name",
    ),
}
TOP_MISSING_COUNT = 15
ROW_NUMBER_COLUMNS = ("row_id", "line_no", "performance_line_no")


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, non-null count and distinct count of each column in all seven feeds."""
    return profile.column_overview(read_tables(spark, data_dir, *FEEDS))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of tracked games, search strings, pages and tiles, per day and overall."""
    period = F.coalesce(parse_date("track_date").cast("string"), F.lit("no_day"))
    return profile.distinct_estimates(
        read_table(spark, data_dir, "daily_tracking"), period, TRACKED_IDS
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, dispersion and quartiles for each numeric column of the tracking, game and page tables."""
    return profile.numeric_summary(read_tables(spark, data_dir, *WIDE_FEEDS))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical page, game, theme and provider columns."""
    return profile.ranked_value_counts(
        {
            table: read_table(spark, data_dir, table).select(*columns)
            for table, columns in COUNTED_COLUMNS.items()
        }
    )


def get_top_missing_columns(rows: DataFrame) -> DataFrame:
    """Return the columns with the highest null counts."""
    ranked = top_k(
        profile.missing_values(rows),
        [F.desc("null_count"), "column_name"],
        TOP_MISSING_COUNT,
    )
    return ranked.select("column_name", "ranking", "null_count", "percent_missing")


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 15 archive columns with the highest null counts."""
    return get_top_missing_columns(read_table(spark, data_dir, "position_history"))


def uninformative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that can be dropped because they are empty, constant or duplicates of another column."""
    tables = read_tables(spark, data_dir, *WIDE_FEEDS)
    return labelled_union(
        {table: profile.droppable_columns(df) for table, df in tables.items()},
        "table_name",
    )


def correlations_of(rows: DataFrame) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of linked rows."""
    return correlations(
        rows, list(combinations(sorted(numeric_columns(rows, ROW_NUMBER_COLUMNS)), 2))
    )


def turnover_correlations_of(rows: DataFrame) -> DataFrame:
    """Rank the numeric columns of linked rows by their correlation with turnover."""
    pairs = [
        (name, "turnover")
        for name in numeric_columns(rows, [*ROW_NUMBER_COLUMNS, "turnover"])
    ]
    ranked = top_k(
        correlations(rows, pairs),
        [F.round("correlation", 9).asc_nulls_last(), "column_a"],
        len(pairs),
    )
    return ranked.selectExpr(
        "column_a AS column_name", "ranking", "pair_count", "correlation"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the archive."""
    return correlations_of(read_table(spark, data_dir, "position_history"))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their correlation with turnover to detect target leakage."""
    return turnover_correlations_of(read_table(spark, data_dir, "position_history"))
