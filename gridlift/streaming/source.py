"""Read a table as a file stream, and run a streaming query until all available data is processed."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridlift.sources.schemas import schema_of
from gridlift.sources.stages import StageError, Workspace
from gridlift.sources.storage import describe_files, is_folder, read_json, write_json
from gridlift.sources.tables import read_table, table_path

BATCHES = 3
MAX_FILES_PER_BATCH = 1000


def _land_new_rows(
    workspace: Workspace, data_dir: str, table: str, num_batches: int
) -> str:
    """Split a single-file table's new rows into files in a new landing folder; return a glob of all its increments."""
    spark = workspace.spark
    landing_dir = workspace.claim(f"landing/{table}")
    fingerprint = list(describe_files(spark, table_path(data_dir, table))[1:])
    landed_fingerprints = []
    while (
        stored_fingerprint := read_json(
            spark, f"{landing_dir}/{len(landed_fingerprints)}/_source.json"
        )
    ) is not None:
        landed_fingerprints.append(stored_fingerprint)
    if landed_fingerprints[-1:] != [fingerprint]:
        new_df = source_df = read_table(spark, data_dir, table)
        if landed_fingerprints:
            landed_df = spark.read.schema(source_df.schema).parquet(
                *(f"{landing_dir}/{i}" for i in range(len(landed_fingerprints)))
            )
            if not landed_df.exceptAll(source_df).isEmpty():
                raise StageError(
                    f"rows of {table} that were already streamed have changed; start in a new folder"
                )
            new_df = source_df.exceptAll(landed_df)
        increment_dir = f"{landing_dir}/{len(landed_fingerprints)}"
        new_df.write.option(
            "maxRecordsPerFile", math.ceil(new_df.count() / num_batches)
        ).parquet(increment_dir, "overwrite")
        write_json(spark, f"{increment_dir}/_source.json", fingerprint)
    return f"{landing_dir}/*"


def read_stream(workspace: Workspace, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream, splitting the existing data into about ``BATCHES`` micro-batches.

    A table stored as a folder is read in place, and later runs pick up newly added files. Micro-batches consist of
    whole files, so a single-file table is first split into smaller files under ``landing``. Later runs ingest rows
    appended to the source file, but fail if previously streamed rows were updated or deleted.
    """
    spark = workspace.spark
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        read_table(spark, data_dir, table)
    else:
        path = _land_new_rows(workspace, data_dir, table, BATCHES)
    num_files = len(spark.read.schema(schema_of(table)).parquet(path).inputFiles())
    files_per_batch = min(MAX_FILES_PER_BATCH, max(1, math.ceil(num_files / BATCHES)))
    return (
        spark.readStream.schema(schema_of(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def process_available_batches(
    workspace: Workspace,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each available micro-batch. A restart replays an unfinished batch with the same ID."""
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", workspace.claim("offsets")
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
