"""Row-level inspection jobs: numbered game days, suspicious turnover, duplicates and position conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.functions.grid import position_product
from gridlift.operators.encode import game_days
from gridlift.operators.feeds import DAY_GAME_KEY
from gridlift.operators.ordering import number_rows, top_k
from gridlift.operators.relational import find_duplicate_rows
from gridlift.sources.schemas import CELL_COLUMNS
from gridlift.sources.stages import Workspace
from gridlift.sources.tables import read_table

# Daily turnover below this threshold is treated as a data error or test play.
LOW_TURNOVER = 50
# Default row numbers of the game days to inspect.
INSPECTED_RANGE = range(10)
INSPECTED_NUMBERS = (12, 28, 2238, 4654, 4807)
DAY_ORDER = ("play_date", "row_id")
# Lookups within this many rows use a top-k sort; beyond that, every row has to be numbered.
TOP_ROWS = 100_000


def _read_game_days(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return game_days(read_table(spark, data_dir, "position_history"), columns)


def number_game_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the first tile per game and day, assign consecutive row numbers by date, and write the rows in order."""
    numbered = number_rows(
        _read_game_days(spark, data_dir, *CELL_COLUMNS, "turnover"), DAY_ORDER, "row_no"
    )
    output_df = numbered.select(
        *numbered.columns[:-1], position_product().alias("row_times_col"), "turnover"
    )
    return Workspace(spark, out_dir).write("numbered_game_days", output_df)


def lookup_game_days(
    spark: SparkSession,
    data_dir: str,
    span: range = INSPECTED_RANGE,
    numbers: Sequence[int] = INSPECTED_NUMBERS,
) -> DataFrame:
    """Return the game days whose zero-based row number, in date order, is in ``span`` or ``numbers``."""
    days_df = _read_game_days(spark, data_dir, "brand", *CELL_COLUMNS, "turnover")
    row_no = F.col("row_no")
    row_limit = max([span.stop, *(number + 1 for number in numbers)])
    if row_limit <= TOP_ROWS:
        numbered = top_k(days_df, DAY_ORDER, row_limit, "row_no").withColumn(
            "row_no", row_no.cast("bigint") - 1
        )
    else:
        numbered = number_rows(days_df, DAY_ORDER, "row_no")
    picked_by = F.when(row_no.between(span.start, span.stop - 1), "range").when(
        row_no.isin(list(numbers)), "number"
    )
    return numbered.select(
        "row_no", picked_by.alias("picked_by"), *days_df.columns
    ).dropna(subset=["picked_by"])


def low_turnover_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with turnover below ``LOW_TURNOVER``, which are likely data errors or test play."""
    low_turnover_df = read_table(spark, data_dir, "position_history").filter(
        F.col("turnover") < LOW_TURNOVER
    )
    return low_turnover_df.select(
        "row_id",
        *DAY_GAME_KEY,
        "brand",
        "num_bets",
        "turnover",
        "ggr",
        "distinct_accounts",
    )


def repeated_theme_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every theme row after a game's first, flagged as either a duplicate or an additional theme."""
    return find_duplicate_rows(
        read_table(spark, data_dir, "game_themes"), "game_id", "theme", "line_no"
    )


def conflicting_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find game days with multiple grid cells, where deduplicating to the first row drops the other positions."""
    history = read_table(spark, data_dir, "position_history")
    per_cell = history.groupBy(*DAY_GAME_KEY, *CELL_COLUMNS).agg(
        F.count("*").alias("rows"), F.min("row_id").alias("row_id")
    )
    return (
        per_cell.withColumn("product", position_product())
        .groupBy(*DAY_GAME_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("product").alias("cell_count"),
            F.min("row_id").alias("kept_row_id"),
            F.min_by("product", "row_id").alias("kept_product"),
            F.min("product").alias("min_product"),
            F.max("product").alias("max_product"),
        )
        .filter("cell_count > 1")
    )
