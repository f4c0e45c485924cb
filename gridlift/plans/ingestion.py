"""CSV ingestion and export jobs, plus date format checks for the feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from gridlift.functions.days import parse_date
from gridlift.operators.ordering import number_rows
from gridlift.operators.relational import count_values, labelled_union
from gridlift.operators.sizing import spread
from gridlift.parallel import run_concurrently
from gridlift.sources.csv_files import scan_csv
from gridlift.sources.csv_lines import infer_types, parse_lines, split_lines
from gridlift.sources.schemas import schema_of
from gridlift.sources.stages import StageError, Workspace
from gridlift.sources.tables import (
    conform_to_schema,
    read_table,
    read_tables,
    table_path,
)

# Some files format the visit ID as 123.0, which would otherwise be inferred as a double.
TYPE_OVERRIDES = {"date_page_link": "bigint"}
DAY_COLUMNS = {"daily_tracking": "track_date", "performance_daily": "begin_time"}


def delivery_schema() -> StructType:
    """Return the tracker CSV schema: ``daily_tracking`` without the line number and with ``track_date`` as a date."""
    fields = schema_of("daily_tracking").fields[1:]
    return StructType(
        [
            StructField(f.name, DateType()) if f.name == "track_date" else f
            for f in fields
        ]
    )


def import_csv_table(
    spark: SparkSession,
    csv_path: str,
    data_dir: str,
    table: str,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import CSV files with headers as an input table and return it. The table must not already exist.

    ``renames`` maps CSV headers to table columns. If the files have no line number column, rows are numbered
    by file name and line order, because downstream deduplication keeps the first row per key.
    """
    renames, schema_types = renames or {}, {
        field.name: field.dataType.simpleString() for field in schema_of(table)
    }
    csv_types = schema_types | {
        header: schema_types[name]
        for header, name in renames.items()
        if name in schema_types
    }
    df = scan_csv(spark, csv_path, csv_types).withColumnsRenamed(renames)
    first_column = next(iter(schema_types))
    if first_column in ("line_no", "row_id") and first_column not in df.columns:
        with_source_order = df.selectExpr(
            "*", "input_file_name() AS _file", "monotonically_increasing_id() AS _line"
        )
        df = number_rows(with_source_order, ["_file", "_line"], first_column)
    conform_to_schema(df, table).write.parquet(table_path(data_dir, table))
    return read_table(spark, data_dir, table)


def ingest_tracking_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid tracker CSV lines to the ``loaded`` stage and invalid lines to ``quarantine``.

    The job is idempotent: a rerun overwrites both stages, so no line is loaded twice.
    """
    workspace = Workspace(spark, out_dir)
    lines = spread(read_table(spark, data_dir, "tracking_csv_lines"))
    parsed = parse_lines(lines, "line_text", delivery_schema()).persist()
    try:
        valid_df = parsed.filter("status = 'ok'").drop("line_text", "status")
        invalid_df = parsed.filter("status != 'ok'").selectExpr(
            "line_no", "file_name", "line_text", "status AS reason"
        )
        loaded, quarantine = run_concurrently(
            spark,
            lambda: workspace.write("loaded", valid_df),
            lambda: workspace.write("quarantine", invalid_df),
        )
    finally:
        parsed.unpersist()
    rejected = quarantine.selectExpr("line_no", "file_name", "reason AS status")
    return rejected.unionByName(
        loaded.selectExpr("'ok' AS status", "*"), allowMissingColumns=True
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from a full scan of each CSV file to detect schema drift between files."""
    columns = delivery_schema().names
    df = split_lines(
        spread(read_table(spark, data_dir, "tracking_csv_lines")), "line_text", columns
    )
    return infer_types(df, columns, ["file_name"], TYPE_OVERRIDES)


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the game catalogue to CSV losslessly and read it back, checking that the row counts match."""
    games = read_table(spark, data_dir, "games")
    reloaded = Workspace(spark, out_dir).write_csv("games_csv", games)
    expected_count, actual_count = run_concurrently(spark, games.count, reloaded.count)
    if expected_count != actual_count:
        raise StageError(
            f"the CSV files hold {actual_count} rows instead of {expected_count}"
        )
    return reloaded


def parse_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw date strings in both daily feeds with their row counts and parsed dates (null if invalid)."""
    counts_by_feed = {
        feed: count_values(df, DAY_COLUMNS[feed], "row_count").toDF(
            "day_text", "row_count"
        )
        for feed, df in read_tables(spark, data_dir, *DAY_COLUMNS).items()
    }
    date_counts = labelled_union(counts_by_feed, "feed")
    return date_counts.select(
        "feed", "day_text", parse_date("day_text").alias("play_date"), "row_count"
    )
