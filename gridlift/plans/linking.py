"""Record linkage jobs: match tracker names to operator names and measure join quality between the feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.functions.similarity import with_similarity
from gridlift.functions.text import name_key
from gridlift.operators import feeds
from gridlift.operators.components import clusters_by_shared_key
from gridlift.operators.edit_distance import edit_distance_join
from gridlift.operators.joins import audit_join, lookup_join
from gridlift.operators.matching import (
    PERFECT,
    best_matches,
    contested_matches,
    repair_dictionary,
)
from gridlift.operators.relational import distinct_values, union_all
from gridlift.operators.sizing import spread
from gridlift.parallel import run_concurrently
from gridlift.sources.schemas import CELL_COLUMNS, FEEDS, OPERATOR_FEEDS
from gridlift.sources.stages import Workspace
from gridlift.sources.storage import materialise
from gridlift.sources.tables import read_table, read_tables

LINK_TABLES = ("daily_tracking", "games", "partner_brands", *OPERATOR_FEEDS)
# Approximate matching finds every match within this many insertions or deletions, but may miss those beyond it.
QUICK_MAX_EDITS = 3
# Joins between the feeds, as (left table, right table, join key).
FEED_JOINS = (
    ("daily_tracking", "games", "search_string_id"),
    ("daily_tracking", "games", "game_id"),
    ("daily_tracking", "location_grid", "location_id"),
    ("location_grid", "site_pages", "page_id"),
    ("games", "game_themes", "game_id"),
    ("performance_daily", "performance_metadata", "game_group_id"),
)

Tables = Mapping[str, DataFrame]


def takings_of(tables: Tables) -> DataFrame:
    """Deduplicate the operator's performance reports, keeping the first, and join their game group metadata."""
    reports = feeds.deduplicate_performance(tables["performance_daily"])
    return feeds.join_performance_metadata(
        reports, feeds.get_distinct_metadata(tables["performance_metadata"])
    )


def _get_partner_games(tables: Tables) -> DataFrame:
    return feeds.filter_partner_games(tables["games"], tables["partner_brands"]).select(
        "search_string_id", "brand", "game"
    )


def _get_reported_metadata(tables: Tables) -> DataFrame:
    return feeds.get_reported_metadata(
        tables["performance_daily"], tables["performance_metadata"]
    )


def game_matches(tables: Tables) -> DataFrame:
    """Return the best-matching operator game name for each tracked partner-brand title."""
    titles = feeds.get_tracked_names(
        tables["daily_tracking"], _get_partner_games(tables)
    )
    return best_matches(
        titles, _get_reported_metadata(tables).select("game_group_name")
    )


def classify_brand_matches(games: DataFrame, metadata: DataFrame) -> DataFrame:
    """Match each brand to a provider, with status ``exact``, ``similar``, ``same_normalised`` or ``none``."""
    matches = best_matches(games.select("brand"), metadata.select("game_provider_name"))
    return matches.selectExpr(
        "name AS brand",
        f"""CASE WHEN is_candidate THEN 'exact' WHEN score < {PERFECT} THEN 'similar'
            WHEN score = {PERFECT} THEN 'same_normalised' ELSE 'none' END AS status""",
        f"CASE WHEN is_candidate THEN name WHEN score < {PERFECT} THEN match_name END AS provider",
        f"CASE WHEN is_candidate THEN {PERFECT} WHEN score < {PERFECT} THEN score END AS score",
    )


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity score from 0 to 100 between each search string and its game title."""
    games = spread(read_table(spark, data_dir, "games"))
    return with_similarity(games, "search_name", "game").select(
        "search_string_id", "score"
    )


def shared_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracker brands that exactly match a provider name in the operator feed."""
    tables = read_tables(spark, data_dir, "games", *OPERATOR_FEEDS)
    return distinct_values(tables["games"], "brand").intersect(
        distinct_values(_get_reported_metadata(tables), "game_provider_name")
    )


def match_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tracker brands to the operator's providers using exact or fuzzy name matching."""
    tables = read_tables(spark, data_dir, "games", *OPERATOR_FEEDS)
    return classify_brand_matches(tables["games"], _get_reported_metadata(tables))


def match_game_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the lookup table used to repair tracked titles and write it out for review."""
    matches = game_matches(read_tables(spark, data_dir, *LINK_TABLES))
    return Workspace(spark, out_dir).write(
        "game_matches", repair_dictionary(matches, "game")
    )


def contested_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List partner titles that ambiguously match two operator names; a repair could merge a sequel into its original."""
    tables = read_tables(spark, data_dir, "games", "partner_brands", *OPERATOR_FEEDS)
    ambiguous = contested_matches(
        _get_partner_games(tables).select("game"),
        _get_reported_metadata(tables).select("game_group_name"),
    )
    return ambiguous.withColumnRenamed("name", "game").withColumn(
        "margin", F.expr("score - rival_score")
    )


def match_search_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match catalogue search names to operator names. Scores are exact, but a few matches may be missed."""
    games, metadata = read_tables(
        spark, data_dir, "games", "performance_metadata"
    ).values()
    matches = best_matches(
        games.select("search_name"),
        metadata.select("game_group_name"),
        max_edits=QUICK_MAX_EDITS,
    )
    return matches.selectExpr("name AS search_name", "match_name", "score")


def edit_distance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all (tracker title, operator name) pairs within an edit distance of two."""
    games, metadata = read_tables(
        spark, data_dir, "games", "performance_metadata"
    ).values()
    return edit_distance_join(
        games.select("game"), metadata.select("game_group_name"), edits=2
    )


def exact_name_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join partner tiles to performance data on date and exact game name."""
    tables = read_tables(spark, data_dir, *LINK_TABLES)
    return feeds.join_tracking_to_performance(
        tables["daily_tracking"],
        _get_partner_games(tables),
        takings_of(tables),
        how="left",
    ).select(
        "line_no",
        "play_date",
        "game",
        "performance_line_no",
        "game_group_name",
        "num_bets",
        "turnover",
    )


def normalized_name_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join partner tiles to performance data on date and game name, ignoring case, whitespace and punctuation."""
    tables = read_tables(spark, data_dir, *LINK_TABLES)
    games = _get_partner_games(tables).withColumn("name_key", name_key("game"))
    performance = (
        takings_of(tables)
        .dropna(subset=["turnover"])
        .withColumn("name_key", name_key("game_group_name"))
    )
    return feeds.join_tracking_to_performance(
        tables["daily_tracking"], games, performance, "name_key"
    ).select(
        "line_no",
        "performance_line_no",
        "play_date",
        "name_key",
        "game",
        "game_group_name",
        "turnover",
    )


def _repair_game_names(tables: Tables) -> DataFrame:
    name_lookup = materialise(
        repair_dictionary(game_matches(tables), "game"), "game-matches"
    )
    return feeds.repair_names(
        _get_partner_games(tables), name_lookup, "search_string_id"
    )


def unmatched_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """List partner tiles with no matching performance data after name repair, with the reason for each."""
    tables = read_tables(spark, data_dir, *LINK_TABLES)
    repaired, performance = run_concurrently(
        spark,
        lambda: _repair_game_names(tables),
        lambda: materialise(
            takings_of(tables).select("play_date", "game_group_name", "turnover"),
            "takings",
        ),
    )
    known_names = distinct_values(performance, "game_group_name").selectExpr(
        "game_group_name game", "true is_known"
    )
    games = materialise(
        lookup_join(repaired, known_names, "game", spread_by="search_string_id"),
        "games",
    )
    unmatched = feeds.find_unmatched_tiles(tables["daily_tracking"], games, performance)
    return unmatched.select("line_no", "play_date", "brand", "game", "reason")


def match_rate_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched tiles per partner brand using exact names, repaired names, and repairs including perfect scores."""
    tables = read_tables(spark, data_dir, *LINK_TABLES)
    matches = materialise(game_matches(tables), "game-matches").withColumnRenamed(
        "name", "game"
    )
    games = lookup_join(
        _get_partner_games(tables), matches, "game", spread_by="search_string_id"
    ).selectExpr(
        "search_string_id",
        "brand",
        "game AS exact",
        f"if(score < {PERFECT}, match_name, game) AS repaired",
        "if(is_candidate, game, coalesce(match_name, game)) AS widened",
    )
    rules = ("exact", "repaired", "widened")
    tracking = tables["daily_tracking"]

    def count_candidates(tiles: DataFrame) -> DataFrame:
        """Count tiles per date and candidate name for each rule. Rules that produce the same name share a row."""
        tile_counts = tiles.groupBy("brand", "play_date", *rules).count()
        exploded = tile_counts.withColumn(
            "game", F.explode(F.array_distinct(F.array(*rules)))
        )
        count_exprs = (f"if({rule} <=> game, count, 0) AS {rule}" for rule in rules)
        return exploded.selectExpr(
            "brand",
            *feeds.DAY_GAME_KEY,
            "xxhash64(brand, exact) AS title_id",
            *count_exprs,
        )

    candidates = count_candidates(feeds.with_games(tracking, games, "inner"))
    skew_sample = count_candidates(feeds.sample_tiles(tracking, games))
    turnover_flags = feeds.get_daily_turnover_flags(takings_of(tables))
    joined = lookup_join(
        candidates,
        turnover_flags,
        feeds.DAY_GAME_KEY,
        spread_by="title_id",
        probe=skew_sample,
    )
    totals = joined.groupBy("brand").agg(
        F.sum("exact").alias("tracked_rows"),
        *(
            F.expr(f"sum({rule}) FILTER (WHERE has_turnover) AS {rule}_rows")
            for rule in rules
        ),
    )
    brands = tables["partner_brands"].join(totals, "brand", "left").fillna(0)
    return brands.selectExpr(
        "*",
        "tracked_rows - repaired_rows AS unmatched_rows",
        "try_divide(repaired_rows, tracked_rows) AS match_rate",
    )


def linked_grid_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean turnover per grid cell from the raw feeds, after repairing misspelled game names."""
    tables = read_tables(spark, data_dir, *LINK_TABLES)
    tracking = tables["daily_tracking"].dropna(subset=CELL_COLUMNS)
    performance = takings_of(tables).dropna(subset=["turnover"])
    linked = feeds.join_tracking_to_performance(
        tracking, _repair_game_names(tables), performance
    )
    return linked.groupBy(*CELL_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(game != tracked_game) AS repaired_rows"),
        F.count_distinct("game").alias("game_count"),
        F.avg("turnover").alias("mean_turnover"),
        F.avg("num_bets").alias("mean_bets"),
    )


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each join between the feeds for key uniqueness, dropped rows and fan-out."""
    tables = read_tables(spark, data_dir, *FEEDS)
    return union_all(
        audit_join(tables[left], tables[right], key).selectExpr(
            f"'{left}' AS left_table",
            f"'{right}' AS right_table",
            f"'{key}' AS key_column",
            "*",
        )
        for left, right, key in FEED_JOINS
    )


def game_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster games that share an alias, directly or transitively. Name matching cannot distinguish them."""
    aliases = read_table(spark, data_dir, "games").select(
        "game_id", name_key("search_name").alias("spelling")
    )
    return clusters_by_shared_key(aliases, "game_id", "spelling")
