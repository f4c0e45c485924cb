"""Flatten the tracking and operator performance feeds, and join them on date and game name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlift.functions.days import parse_date, with_parsed_date
from gridlift.operators.joins import (
    lookup_join,
    materialise_lookup,
    sample_for_skew,
    prefilter_for_join,
)
from gridlift.operators.relational import (
    distinct_values,
    group_concat,
    keep_first,
    prefix_conflicting_columns,
    replace_values,
)
from gridlift.operators.sizing import will_be_broadcast
from gridlift.sources.schemas import MEASURES

DAY_GROUP_KEY = ("play_date", "game_group_id")
DAY_GAME_KEY = ("play_date", "game")
METADATA_COLUMNS = ("game_group_name", "game_provider_name", "provider_party")


def get_valid_performance(daily: DataFrame) -> DataFrame:
    """Return the daily performance rows that have both a ``play_date`` and a ``game_group_id``."""
    parsed = with_parsed_date(daily, "begin_time", "play_date").select(
        "line_no", *DAY_GROUP_KEY, *MEASURES
    )
    return parsed.dropna(subset=DAY_GROUP_KEY)


def deduplicate_performance(daily: DataFrame) -> DataFrame:
    """Keep the first performance row per date and game group, ignoring later restatements."""
    return keep_first(get_valid_performance(daily), DAY_GROUP_KEY, "line_no")


def get_distinct_metadata(metadata: DataFrame) -> DataFrame:
    """Return the distinct metadata rows with a non-null ``game_group_name``."""
    return metadata.dropna(subset=["game_group_name"]).distinct()


def get_reported_metadata(daily: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the distinct named metadata of groups with performance data, without deduplicating that data first."""
    reported_ids = get_valid_performance(daily).select("game_group_id").distinct()
    return lookup_join(
        get_distinct_metadata(metadata),
        reported_ids,
        "game_group_id",
        "left_semi",
        spread_by="game_group_name",
    )


def join_performance_metadata(performance: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner-join performance to metadata on game group. Groups with multiple metadata rows fan out."""
    joined = lookup_join(
        performance, metadata, "game_group_id", "inner", spread_by="line_no"
    )
    return joined.select("line_no", *DAY_GROUP_KEY, *METADATA_COLUMNS, *MEASURES)


def filter_partner_games(games: DataFrame, partner_brands: DataFrame) -> DataFrame:
    """Filter the catalogue to the brands for which the operator has performance data."""
    return lookup_join(
        games, partner_brands, "brand", "left_semi", spread_by="search_string_id"
    )


def get_tracked_names(tracking: DataFrame, games: DataFrame) -> DataFrame:
    """Return the game names of the catalogue rows that appear in the tracking feed."""
    tracked_ids = distinct_values(tracking, "search_string_id")
    return games.join(tracked_ids, "search_string_id", "left_semi").select("game")


def aggregate_themes(games: DataFrame, themes: DataFrame) -> DataFrame:
    """Concatenate each catalogued game's themes into a comma-separated string, in feed order."""
    game_themes = lookup_join(
        themes,
        distinct_values(games, "game_id"),
        "game_id",
        "left_semi",
        spread_by="line_no",
    )
    return group_concat(game_themes, "game_id", "theme", "line_no", "themes")


def with_themes(games: DataFrame, themes: DataFrame) -> DataFrame:
    """Add ``themes`` to the catalogue."""
    return lookup_join(
        games, aggregate_themes(games, themes), "game_id", spread_by="search_string_id"
    )


def with_games(tracking: DataFrame, games: DataFrame, how: str = "left") -> DataFrame:
    """Add ``play_date`` and join the catalogue on search string. The tile's game id becomes ``tracked_game_id``."""
    tiles = prefix_conflicting_columns(tracking, games, "search_string_id", "tracked_")
    games = materialise_lookup(tiles, games)
    if how == "inner":
        prefiltered = prefilter_for_join(tiles, games, "search_string_id")
        joined = lookup_join(
            prefiltered, games, "search_string_id", how, spread_by="line_no"
        )
        return with_parsed_date(joined, "track_date", "play_date")
    joined = lookup_join(tiles, games, "search_string_id", how, spread_by="line_no")
    return joined.withColumn("play_date", parse_date("track_date"))


def sample_tiles(tracking: DataFrame, games: DataFrame) -> DataFrame:
    """Sample tiles at the scan and join their games as in ``with_games``, to detect skewed date and name join keys."""
    sampled = sample_for_skew(tracking).select(
        "search_string_id", parse_date("track_date").alias("play_date")
    )
    return sampled.join(games, "search_string_id")


def with_pages(
    tiles: DataFrame,
    grid: DataFrame,
    pages: DataFrame,
    skew_sample: DataFrame | None = None,
) -> DataFrame:
    """Join each tile to its page via its grid location. The page's id is added as ``grid_page_id``."""
    locations = grid.selectExpr("location_id", "page_id AS grid_page_id")
    pages = pages.withColumnRenamed("page_id", "grid_page_id")
    if will_be_broadcast(pages):
        joined = lookup_join(
            tiles, locations, "location_id", spread_by="line_no", probe=skew_sample
        )
        return joined.join(pages, "grid_page_id", "left")
    # The pages table is too large to broadcast, so join it to the grid first to avoid an extra shuffle of the tiles.
    locations = lookup_join(locations, pages, "grid_page_id", spread_by="location_id")
    return lookup_join(
        tiles, locations, "location_id", spread_by="line_no", probe=skew_sample
    )


def flatten_tracking(
    tracking: DataFrame,
    games: DataFrame,
    themes: DataFrame,
    grid: DataFrame,
    pages: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Return one row per tile with its game, themes and page. ``how='inner'`` keeps only tiles of the given games."""
    return with_pages(
        with_games(tracking, with_themes(games, themes), how),
        grid,
        pages,
        sample_for_skew(tracking),
    )


def repair_names(df: DataFrame, name_mapping: DataFrame, spread_by: str) -> DataFrame:
    """Replace ``game`` with its match in ``name_mapping``, if any, and keep the original as ``tracked_game``."""
    with_original = df.withColumn("tracked_game", F.col("game"))
    return replace_values(
        with_original, "game", name_mapping.select("game", "match_name"), spread_by
    )


def join_performance(
    tiles: DataFrame,
    performance: DataFrame,
    name_col: str = "game",
    how: str = "inner",
    skew_sample: DataFrame | None = None,
) -> DataFrame:
    """Join tiles to performance on date and ``name_col``, using ``game_group_name`` if performance lacks it."""
    performance = performance.withColumnRenamed("line_no", "performance_line_no")
    if name_col not in performance.columns:
        performance = performance.withColumn(name_col, F.col("game_group_name"))
    return lookup_join(
        tiles,
        performance,
        ["play_date", name_col],
        how,
        spread_by="line_no",
        probe=skew_sample,
    )


def join_tracking_to_performance(
    tracking: DataFrame,
    games: DataFrame,
    performance: DataFrame,
    name_col: str = "game",
    how: str = "inner",
) -> DataFrame:
    """Join the tiles of the given games to performance data using ``join_performance``."""
    return join_performance(
        with_games(tracking, games, "inner"),
        performance,
        name_col,
        how,
        sample_tiles(tracking, games),
    )


def get_daily_turnover_flags(performance: DataFrame) -> DataFrame:
    """Return one row per date and game name, with ``has_turnover`` true if any of its rows has non-null turnover."""
    grouped = performance.groupBy("play_date", F.col("game_group_name").alias("game"))
    return grouped.agg((F.count("turnover") > 0).alias("has_turnover"))


def find_unmatched_tiles(
    tracking: DataFrame, games: DataFrame, performance: DataFrame
) -> DataFrame:
    """Return the games' tiles with no turnover, and the ``reason``. ``is_known`` marks games the operator reports."""
    tiles = with_games(tracking, games, "inner")
    skew_sample = sample_tiles(tracking, games)
    joined = lookup_join(
        tiles,
        get_daily_turnover_flags(performance),
        DAY_GAME_KEY,
        spread_by="line_no",
        probe=skew_sample,
    )
    reason_sql = """CASE WHEN play_date IS NULL THEN 'no_day' WHEN game IS NULL THEN 'no_name'
        WHEN is_known IS NOT TRUE THEN 'unknown_name' WHEN has_turnover IS NULL THEN 'day_missing'
        ELSE 'no_turnover' END"""
    return joined.filter("has_turnover IS NOT TRUE").withColumn(
        "reason", F.expr(reason_sql)
    )
