"""Streaming metrics over linked rows. Tables store counts and sums, so late rows are aggregated incrementally."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridlift.functions.days import week_start
from gridlift.plans.evaluation import load_stored_model
from gridlift.sources.schemas import CELL_COLUMNS
from gridlift.sources.stages import Workspace
from gridlift.streaming.source import process_available_batches, read_stream
from gridlift.streaming.tables import LogTable, add_up


def stream_grid_turnover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally compute weekly mean turnover and mean bets per grid cell."""
    workspace = Workspace(spark, out_dir)
    keys = ("week_start", *CELL_COLUMNS)
    schema = """week_start date, grid_row int, grid_col int,
        row_count bigint, turnover double, bet_rows bigint, bets double"""
    totals_table = LogTable(workspace, "grid_turnover", schema, partial(add_up, keys))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.append(batch_id, batch_df)

    positions_df = read_stream(workspace, data_dir, "position_history").dropna(
        subset=CELL_COLUMNS
    )
    metrics_df = positions_df.withColumn(
        "week_start", week_start("play_date")
    ).selectExpr(
        *keys,
        "1L AS row_count",
        "turnover",
        "bigint(num_bets IS NOT NULL) AS bet_rows",
        "double(num_bets) AS bets",
    )
    process_available_batches(workspace, metrics_df, process_batch)
    return totals_table.read().selectExpr(
        *keys,
        "row_count",
        "turnover / row_count AS mean_turnover",
        "try_divide(bets, bet_rows) AS mean_bets",
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score new rows with the stored model, write them to ``scored`` exactly once, and track daily error metrics."""
    workspace = Workspace(spark, out_dir)
    scored_schema = (
        "row_id bigint, play_date date, game string, turnover double, prediction double"
    )
    scored_table = LogTable(workspace, "scored", scored_schema)
    totals_schema = "play_date date, row_count bigint, turnover double, prediction double, absolute double, squared double"
    totals_table = LogTable(
        workspace, "daily_errors", totals_schema, partial(add_up, ["play_date"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_table.append(batch_id, batch_df)
        metrics_df = scored_table.read_batch(batch_id).selectExpr(
            *("play_date", "1L AS row_count", "turnover", "prediction"),
            *(
                "abs(turnover - prediction) AS absolute",
                "pow(turnover - prediction, 2) AS squared",
            ),
        )
        totals_table.append(batch_id, metrics_df)

    history_df = read_stream(workspace, data_dir, "position_history")
    prediction = (
        load_stored_model(spark, data_dir, history_df).prediction().alias("prediction")
    )
    process_available_batches(
        workspace,
        history_df.select("row_id", "play_date", "game", "turnover", prediction),
        process_batch,
    )
    return totals_table.read().selectExpr(
        "play_date",
        "row_count",
        "turnover / row_count AS mean_turnover",
        "prediction / row_count AS mean_prediction",
        "absolute / row_count AS mae",
        "sqrt(squared / row_count) AS rmse",
    )
