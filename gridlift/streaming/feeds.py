"""Incrementally update performance data, name matches, brand exposure and joined records from incoming feeds.

Each job processes all available data and returns its output table. Rerunning with the same ``out_dir`` resumes
from the previous run. Results are independent of arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.functions.days import parse_date
from gridlift.operators import feeds
from gridlift.operators.joins import lookup_join, sample_for_skew
from gridlift.operators.matching import NameIndex, keep_best, repair_dictionary
from gridlift.operators.relational import keep_first
from gridlift.parallel import run_concurrently
from gridlift.sources.schemas import CELL_COLUMNS, MEASURES, TABLE_SCHEMAS
from gridlift.sources.stages import Workspace
from gridlift.sources.storage import materialise
from gridlift.sources.tables import read_tables
from gridlift.streaming.source import process_available_batches, read_stream
from gridlift.streaming.tables import LogTable, add_up, build_range_filter

_REPORT_SCHEMA = "play_date date, game_group_id bigint, line_no bigint, num_bets bigint, turnover double"
_TILE_SCHEMA = "play_date date, game string, grid_row int, grid_col int"
_LINK_SCHEMA = f"line_no bigint, performance_line_no bigint, {_TILE_SCHEMA}, num_bets bigint, turnover double"
_DEDUP_STATE_SCHEMA = (
    TABLE_SCHEMAS["daily_tracking"].replace("line_no bigint", "fingerprint bigint")
    + ", play_date date"
)
_EXPOSURE_SCHEMA = "play_date date, brand string, page_type string, tile_count bigint, weighted_days double"


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    renamed_df = reports.withColumnRenamed("report_count", "reports")
    total_count = F.sum("reports").alias("report_count")
    return keep_first(renamed_df, feeds.DAY_GROUP_KEY, "line_no", total_count).drop(
        "reports"
    )


def upsert_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming performance reports by day and game group, keeping the row with the lowest ``line_no``.

    Rows without a valid date or a game group are written to ``rejected``.
    """
    workspace = Workspace(spark, out_dir)
    schema = (
        f"{_REPORT_SCHEMA}, ggr double, distinct_accounts bigint, report_count bigint"
    )
    reports_table = LogTable(
        workspace, "takings", schema, _deduplicate_reports, feeds.DAY_GROUP_KEY
    )
    rejected_table = LogTable(workspace, "rejected", TABLE_SCHEMAS["performance_daily"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = feeds.get_valid_performance(batch_df).selectExpr(
            "*", "1L AS report_count"
        )
        invalid_df = batch_df.filter(
            parse_date("begin_time").isNull() | F.isnull("game_group_id")
        )
        run_concurrently(
            spark,
            lambda: reports_table.append(batch_id, valid_df),
            lambda: rejected_table.append(batch_id, invalid_df),
        )

    process_available_batches(
        workspace, read_stream(workspace, data_dir, "performance_daily"), process_batch
    )
    return reports_table.read().select(
        *feeds.DAY_GROUP_KEY, "line_no", *MEASURES, "report_count"
    )


def refresh_name_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the name correction mapping as game metadata arrives, matching titles only against each batch's names."""
    games_df, partner_brands_df = read_tables(
        spark, data_dir, "games", "partner_brands"
    ).values()
    workspace = Workspace(spark, out_dir)
    title_index = NameIndex.of(
        feeds.filter_partner_games(games_df, partner_brands_df).select("game")
    )
    schema = "name string, match_name string, score int"
    matches_table = LogTable(
        workspace, "best_matches", schema, partial(keep_best, key="name")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches_table.append(
            batch_id,
            title_index.best_matches(
                batch_df.select("game_group_name"), matches_table.read(before=batch_id)
            ),
        )

    process_available_batches(
        workspace,
        read_stream(workspace, data_dir, "performance_metadata"),
        process_batch,
    )
    return repair_dictionary(
        title_index.spellings.join(matches_table.read(), "name", "left"), "game"
    )


def stream_brand_exposure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running totals of tile count and weighted prominence per day, brand and page type.

    Rows that differ only in ``line_no`` are deduplicated however late they arrive, as the ``seen`` state never expires.
    """
    games_df, grid_df, pages_df = read_tables(
        spark, data_dir, "games", "location_grid", "site_pages"
    ).values()
    brands_df = games_df.select("search_string_id", "brand")
    page_types_df = pages_df.select("page_id", "page_type")
    workspace = Workspace(spark, out_dir)
    group_cols = ("play_date", "brand", "page_type")
    seen_table = LogTable(
        workspace, "seen", _DEDUP_STATE_SCHEMA, order=("play_date", "tracking_id")
    )
    exposure_table = LogTable(
        workspace, "exposure", _EXPOSURE_SCHEMA, partial(add_up, group_cols)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.withColumn("play_date", parse_date("track_date")).dropna(
            subset=["play_date"]
        )
        # Semi-join on the row hash so that only candidate duplicates are compared on all columns.
        state_df = seen_table.read(
            build_range_filter(valid_df, "tracking_id"), before=batch_id
        )
        candidates_df = state_df.join(
            valid_df.select("fingerprint").distinct(), "fingerprint", "left_semi"
        )
        seen_table.append(
            batch_id, valid_df.subtract(candidates_df.select(*valid_df.columns))
        )

        new_df = seen_table.read_batch(batch_id).withColumnRenamed(
            "fingerprint", "line_no"
        )
        with_brand_df = lookup_join(
            new_df, brands_df, "search_string_id", spread_by="line_no"
        )
        tiles_df = feeds.with_pages(
            with_brand_df, grid_df, page_types_df, sample_for_skew(new_df)
        )
        exposure_table.append(
            batch_id,
            tiles_df.selectExpr(*group_cols, "1L AS tile_count", "weighted_days"),
        )

    tracking_df = read_stream(workspace, data_dir, "daily_tracking").drop("line_no")
    process_available_batches(
        workspace,
        tracking_df.select(F.xxhash64("*").alias("fingerprint"), "*"),
        process_batch,
    )
    return exposure_table.read()


class _IncrementalJoiner:
    """Incrementally joins the tile and performance streams, persisting both inputs and the joined rows.

    A late report with a lower ``line_no`` can retract joined rows, which a stream-stream join does not support. All
    state is append-only: each batch appends its tiles, its accepted reports, the line numbers they supersede, and the
    new joined rows. A joined row is active unless its report has a tombstone in ``overturned``.
    """

    def __init__(self, workspace: Workspace, titles_df: DataFrame, names_df: DataFrame):
        self.titles, self.names = titles_df, names_df
        self.first_wins = partial(keep_first, keys=feeds.DAY_GROUP_KEY, order="line_no")
        self.tiles = LogTable(
            workspace,
            "tiles",
            f"line_no bigint, {_TILE_SCHEMA}",
            order=feeds.DAY_GAME_KEY,
        )
        self.takings = LogTable(
            workspace,
            "takings",
            f"{_REPORT_SCHEMA}, beaten bigint",
            self.first_wins,
            feeds.DAY_GROUP_KEY,
        )
        self.overturned = LogTable(
            workspace, "overturned", "performance_line_no bigint"
        )
        self.links = LogTable(workspace, "links", _LINK_SCHEMA)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch whose rows each hold a ``tile`` or a ``report``, and append the new join results."""
        write_tasks = (
            partial(store_fn, batch_df, batch_id)
            for store_fn in (self._store_tiles, self._store_takings)
        )
        tile_date_filter, report_date_filter = run_concurrently(
            self.titles.sparkSession, *write_tasks
        )
        new_tile_matches_df = self._link(
            self.tiles.read_batch(batch_id), self.takings.read(tile_date_filter)
        )
        old_tile_matches_df = self._link(
            self.tiles.read(report_date_filter, before=batch_id),
            self.takings.read_batch(batch_id),
        )
        self.links.append(
            batch_id, new_tile_matches_df.unionByName(old_tile_matches_df)
        )

    def standing_links(self) -> DataFrame:
        """Return the joined rows whose report has not been superseded."""
        joined_df = self.links.read()
        superseded_df = self.overturned.read()
        active_df = lookup_join(
            joined_df,
            superseded_df,
            "performance_line_no",
            "left_anti",
            spread_by="line_no",
        )
        return active_df.select(joined_df.columns)

    def _store_tiles(self, batch_df: DataFrame, batch_id: int) -> Column:
        tiles_df = feeds.with_games(
            batch_df.filter("tile IS NOT NULL").select("tile.*"), self.titles, "inner"
        )
        self.tiles.append(
            batch_id,
            tiles_df.dropna(subset=feeds.DAY_GAME_KEY).select(
                "line_no", *feeds.DAY_GAME_KEY, *CELL_COLUMNS
            ),
        )
        return build_range_filter(self.tiles.read_batch(batch_id))

    def _store_takings(self, batch_df: DataFrame, batch_id: int) -> Column:
        raw_df = batch_df.filter("report IS NOT NULL").select("report.*")
        reports_df = feeds.get_valid_performance(raw_df).drop(
            "ggr", "distinct_accounts"
        )
        existing_df = self.takings.read(
            build_range_filter(reports_df, "game_group_id"), before=batch_id
        )
        existing_lines_df = existing_df.selectExpr(
            *feeds.DAY_GROUP_KEY, "line_no AS beaten"
        )
        candidates_df = self.first_wins(reports_df).join(
            existing_lines_df, list(feeds.DAY_GROUP_KEY), "left"
        )
        self.takings.append(
            batch_id, candidates_df.filter("beaten IS NULL OR line_no < beaten")
        )
        accepted_df = self.takings.read_batch(batch_id)
        self.overturned.append(
            batch_id, accepted_df.selectExpr("beaten AS performance_line_no").dropna()
        )
        return build_range_filter(accepted_df)

    def _link(self, tiles_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        named_reports_df = lookup_join(
            reports_df.dropna(subset=["turnover"]),
            self.names,
            "game_group_id",
            "inner",
            spread_by="line_no",
        )
        return feeds.join_performance(tiles_df, named_reports_df).drop(
            "beaten", *self.names.columns
        )


def stream_link_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the tile and performance streams on day and exact game name, regardless of arrival order."""
    games_df, brands_df, metadata_df = read_tables(
        spark, data_dir, "games", "partner_brands", "performance_metadata"
    ).values()
    workspace = Workspace(spark, out_dir)
    titles_df = materialise(
        feeds.filter_partner_games(games_df, brands_df).select(
            "search_string_id", "game"
        ),
        "titles",
    )
    joiner = _IncrementalJoiner(
        workspace,
        titles_df,
        feeds.get_distinct_metadata(
            metadata_df.select("game_group_id", "game_group_name")
        ),
    )
    tiles_df = read_stream(workspace, data_dir, "daily_tracking").select(
        F.struct("*").alias("tile")
    )
    reports_df = read_stream(workspace, data_dir, "performance_daily").select(
        F.struct("*").alias("report")
    )
    process_available_batches(
        workspace,
        tiles_df.unionByName(reports_df, allowMissingColumns=True),
        joiner.handle,
    )
    return joiner.standing_links()
