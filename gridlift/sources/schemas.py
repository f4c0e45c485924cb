"""Schema definitions for all input tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

_POSITION_DDL = (
    "tile_no int, grid_col int, grid_row int, active int, weighting_tile double"
)
_ATTRIBUTES_DDL = (
    "branded_game int, rtp_high double, rtp_low double, pay_lines double, reels double, free_game int, "
    "achievements int, min_bet double, max_bet double, volatility double, max_exposure double"
)
_MEASURES_DDL = "num_bets bigint, turnover double, ggr double, distinct_accounts bigint"

TABLE_SCHEMAS = {
    "daily_tracking": f"""
        line_no bigint, tracking_id bigint, date_page_link bigint, track_date string, search_string_id bigint,
        game_id bigint, page_id bigint, location_id bigint, old_location_id bigint, {_POSITION_DDL},
        location_weighting double, weighted_days double""",
    "games": f"""
        search_string_id bigint, search_name_id bigint, game_id bigint, search_name string, game string,
        operator_game_name string, display_name string, brand_id bigint, brand string, supplier_id bigint,
        supplier_name string, game_type_id bigint, game_type string, {_ATTRIBUTES_DDL}, hit_rate double""",
    "game_themes": "line_no bigint, game_id bigint, theme string",
    "location_grid": f"location_id bigint, page_id bigint, {_POSITION_DDL}",
    "site_pages": """
        page_id bigint, page_name string, page_type string, page_type_id bigint, old_page_type_id bigint,
        page_url string, screenshot_url string, site_id bigint, site string, site_group_id bigint,
        site_group string, site_type_id bigint, site_type string, site_tier_id bigint, site_country_tier string,
        country_id bigint, country string, country_combined string, continent string, manufacturer_id bigint,
        exclusive_manufacturer_id bigint, proxy_id bigint, proxy_name string, load_type string, device string,
        regulated string, first_tracked string, last_tracked string, weighting_country double,
        weighting_page double, weighting_site double""",
    "performance_daily": f"line_no bigint, begin_time string, game_group_id bigint, {_MEASURES_DDL}",
    "performance_metadata": """
        game_group_id bigint, game_group_name string, game_provider_name string, provider_party string""",
    "tracking_csv_lines": "line_no bigint, file_name string, line_text string",
    "position_history": f"""
        row_id bigint, play_date date, location_weighting double, weighted_days double, {_POSITION_DDL},
        game string, brand string, game_type string, {_ATTRIBUTES_DDL}, themes string, page_name string,
        page_type string, {_MEASURES_DDL}, provider_party string""",
    "partner_brands": "brand string",
    "model_leaves": """
        leaf_id bigint, tree_no int, leaf_value double,
        tests array<struct<feature: string, low: double, high: double, if_null: boolean>>""",
    "model_background": """
        background_id bigint, grid_row int, grid_col int, active int, weighting_tile double,
        location_weighting double, weighted_days double, branded_game int, free_game int, achievements int,
        rtp_high double, rtp_low double, pay_lines double, reels double, min_bet double, max_bet double,
        volatility double""",
}

TRACKER_FEEDS = (
    "daily_tracking",
    "games",
    "game_themes",
    "location_grid",
    "site_pages",
)
OPERATOR_FEEDS = ("performance_daily", "performance_metadata")
FEEDS = TRACKER_FEEDS + OPERATOR_FEEDS

PLACEMENT_COLUMNS = (
    "tile_no",
    "grid_col",
    "grid_row",
    "active",
    "weighting_tile",
    "location_weighting",
    "weighted_days",
)
GAME_ATTRIBUTES = tuple(field.split()[0] for field in _ATTRIBUTES_DDL.split(","))
MEASURES = tuple(field.split()[0] for field in _MEASURES_DDL.split(","))
CELL_COLUMNS = ("grid_row", "grid_col")


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(TABLE_SCHEMAS[table])
