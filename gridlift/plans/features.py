"""Feature engineering and imputation jobs for the turnover model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.functions.text import split_tags
from gridlift.operators import encode, feeds, impute
from gridlift.operators.encode import FeatureEncoder
from gridlift.operators.joins import lookup_join, sample_for_skew
from gridlift.parallel import run_concurrently
from gridlift.plans.wrangling import FILL_SEED, FILL_WEIGHTS
from gridlift.sources.schemas import TRACKER_FEEDS
from gridlift.sources.stages import Workspace
from gridlift.sources.storage import materialise
from gridlift.sources.tables import read_table, read_tables

# Minimum number of game days for a game name to remain its own category.
POPULARITY_THRESHOLD = 100
# Bets, revenue and players are excluded to avoid target leakage: they move with turnover.
FEATURE_COLUMNS = (
    "row_id",
    "play_date",
    "game",
    "turnover",
    "tile_no",
    *encode.NUMERIC_FEATURES,
    "flags",
)


def encode_days(
    days_df: DataFrame, keep: Sequence[str] = (), legacy_weekday: bool = False
) -> DataFrame:
    """Fit an encoder on game days and return the encoded features plus the passthrough columns in ``keep``."""
    return (
        FeatureEncoder.fit(days_df)
        .transform(days_df, "row_id", legacy_weekday)
        .select(*FEATURE_COLUMNS, *keep)
    )


def write_feature_table(
    workspace: Workspace, days_df: DataFrame, legacy_weekday: bool = False
) -> DataFrame:
    """Write the ``game_days``, ``features`` (indicator array) and ``model_table`` (multi-hot columns) stages."""
    days_df = workspace.write("game_days", days_df)
    features = workspace.write(
        "features", encode_days(days_df, legacy_weekday=legacy_weekday)
    )
    vocabulary = encode.fit_vocabulary(features, "flags")
    workspace.write_blocks(
        "model_table",
        encode.multi_hot_encode(features, "row_id", "flags", vocabulary, "is"),
    )
    return features


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    legacy_weekday: bool = False,
) -> DataFrame:
    """Build the feature table: one row per game and day, with counts, scaled numeric features and indicators."""
    days_df = encode.game_days(read_table(spark, data_dir, "position_history"))
    return write_feature_table(Workspace(spark, out_dir), days_df, legacy_weekday)


def build_new_tiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return tracked partner-brand tiles that have a play date, with all columns needed for feature encoding."""
    tracker_tables = {
        **tables,
        "games": feeds.filter_partner_games(tables["games"], tables["partner_brands"]),
    }
    tiles = feeds.flatten_tracking(
        *(tracker_tables[name] for name in TRACKER_FEEDS), how="inner"
    )
    # Provider party is only available in the operator feeds, so tracked tiles get no indicator for it.
    return tiles.dropna(subset=["play_date"]).withColumn(
        "provider_party", F.lit(None).cast("string")
    )


def encode_new_tracking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode newly tracked partner tiles using the scaling, counts and indicator vocabulary fitted on the archive."""
    tables = read_tables(
        spark, data_dir, *TRACKER_FEEDS, "partner_brands", "position_history"
    )
    workspace = Workspace(spark, out_dir)
    days_df = encode.game_days(tables["position_history"])
    run_concurrently(
        spark,
        lambda: FeatureEncoder.fit(days_df).save(workspace),
        lambda: workspace.write(
            "indicators", encode.fit_vocabulary(days_df, encode.indicator_flags())
        ),
    )
    return encode_with_stored(workspace, build_new_tiles(tables), "line_no")


def encode_with_stored(workspace: Workspace, rows: DataFrame, key: str) -> DataFrame:
    """Encode rows using the saved encoder and indicator vocabulary, without refitting either."""
    encoded = FeatureEncoder.load(workspace).transform(rows, key)
    with_unseen_flags = encode.split_by_vocabulary(
        encoded, key, "flags", workspace.read("indicators")
    )
    return with_unseen_flags.select(
        key, "rtp_z", "pay_lines_z", "reels_z", "occurrences", "flags", "unseen_flags"
    )


def game_theme_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return theme indices for each catalogue row and write multi-hot theme columns to the ``wide_games`` stage."""
    games, themes = read_tables(spark, data_dir, "games", "game_themes").values()
    workspace = Workspace(spark, out_dir)
    theme_lists = materialise(feeds.aggregate_themes(games, themes), "theme-lists")
    tokens = split_tags("themes")
    vocabulary = workspace.write(
        "theme_vocabulary",
        encode.index_vocabulary(encode.fit_vocabulary(theme_lists, tokens)),
    )
    joined = lookup_join(games, theme_lists, "game_id", spread_by="search_string_id")
    wide_df = encode.multi_hot_encode(
        joined.withColumn("tokens", tokens),
        "search_string_id",
        "tokens",
        vocabulary,
        "theme",
    )
    workspace.write_blocks("wide_games", wide_df)
    indices = encode.token_indices(
        theme_lists, "game_id", tokens, vocabulary, "theme_indexes"
    )
    return lookup_join(
        joined,
        indices,
        "game_id",
        spread_by="search_string_id",
        probe=sample_for_skew(games),
    ).selectExpr(
        "search_string_id",
        "game_id",
        "themes",
        "coalesce(theme_indexes, array()) AS theme_indexes",
        f"{workspace.rows('theme_vocabulary')} AS vocabulary_size",
    )


def impute_per_game(
    spark: SparkSession, data_dir: str, seed: int = FILL_SEED
) -> DataFrame:
    """Impute missing attributes by sampling the observed distribution, using one value per game across all days."""
    attributes = read_table(spark, data_dir, "position_history").select(
        "row_id", "game", *FILL_WEIGHTS
    )
    return impute.fill_by_observed_shares(
        attributes, list(FILL_WEIGHTS), "game", "row_id", seed
    )


def imputation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much weighted random imputation shifts each attribute's mean and dispersion."""
    history = read_table(spark, data_dir, "position_history")
    imputed = impute.fill_by_weights(history, FILL_WEIGHTS, ["row_id"], FILL_SEED)
    return impute.drift(history, imputed, list(FILL_WEIGHTS))


def collapse_rare_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the cardinality of the game name feature by grouping rare names into ``Other``."""
    days_df = encode.game_days(read_table(spark, data_dir, "position_history"), [])
    collapsed = encode.collapse_rare(
        days_df, "game", POPULARITY_THRESHOLD, "popular_name", spread_by="row_id"
    )
    return collapsed.select("row_id", "game", "occurrences", "popular_name")
