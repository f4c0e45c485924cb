"""Manage a job's output directory, which holds named Parquet stages and small JSON reports."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlift.sources.csv_files import read_csv, write_csv
from gridlift.sources.storage import exists, make_unique_path, read_json, write_json

log = logging.getLogger(__name__)

# For wide tables, dictionary encoding costs more than letting the codec compress repeated values.
_WIDE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


class StageError(RuntimeError):
    """Raised when a stage is missing, is incomplete or fails validation."""


class Workspace:
    """Writes and reads the stages of one job.

    A stage is complete only once its manifest exists. The manifest is stored in the stage's directory
    and written last, so an interrupted write leaves no manifest.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else make_unique_path(spark, "job")
        )

    def path(self, name: str) -> str:
        """Return the path of a stage."""
        return f"{self.folder}/{name}"

    def claim(self, name: str) -> str:
        """Reserve and return a stage's output path. Raise ``StageError`` if it exists and no job has reserved it."""
        marker_path = f"{self.folder}/_claims/{name}"
        if not exists(self.spark, marker_path):
            if exists(self.spark, self.path(name)):
                raise StageError(
                    f"{self.path(name)} is there already, and isn't a stage of this workspace"
                )
            write_json(self.spark, marker_path, name)
        return self.path(name)

    def write(self, name: str, df: DataFrame, wide: bool = False) -> DataFrame:
        """Write or overwrite a stage and read it back. Set ``wide`` for tables with many string columns."""
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.options(
            **(_WIDE_OPTIONS if wide else {})
        )
        writer.mode("overwrite").parquet(self.claim(name))
        row_count = observation.get["rows"]
        write_json(
            self.spark,
            self._manifest_path(name),
            {"rows": row_count, "schema": df.schema.jsonValue()},
        )
        log.info("wrote %d rows to %s", row_count, self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_blocks(self, name: str, blocks: Iterable[DataFrame]) -> None:
        """Write a wide table's column blocks as ``name``, ``name_2``, ..., and list them in the ``name`` report."""
        stage_names = []
        for i, block_df in enumerate(blocks, start=1):
            stage_names.append(name if i == 1 else f"{name}_{i}")
            self.write(stage_names[-1], block_df)
        self.report(name, {"stages": stage_names})

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write or overwrite a stage as CSV files and read it back."""
        write_csv(df, self.claim(name), "overwrite")
        return read_csv(self.spark, self.path(name), df.schema)

    def read(self, name: str) -> DataFrame:
        """Read a completed stage."""
        schema = StructType.fromJson(self._manifest(name)["schema"])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def rows(self, name: str) -> int:
        """Return a stage's row count from its manifest, without scanning the data."""
        return self._manifest(name)["rows"]

    def finished(self, name: str) -> bool:
        """Return whether a stage is complete."""
        return read_json(self.spark, self._manifest_path(name)) is not None

    def expect_rows(self, name: str, expected: int) -> None:
        """Raise ``StageError`` if a stage's row count differs from ``expected``."""
        if self.rows(name) != expected:
            raise StageError(
                f"{self.rows(name)} rows were written to {self.path(name)}, against {expected} counted"
            )

    def report(self, name: str, metrics: Any) -> None:
        """Log metrics and save them to ``reports/<name>.json``."""
        log.info("%s: %s", name, metrics)
        write_json(self.spark, self.path(f"reports/{name}.json"), metrics)

    def read_report(self, name: str) -> Any | None:
        """Return a report's contents, or ``None`` if it does not exist."""
        return read_json(self.spark, self.path(f"reports/{name}.json"))

    def _manifest_path(self, name: str) -> str:
        return f"{self.path(name)}/_stage.json"

    def _manifest(self, name: str) -> dict:
        manifest = read_json(self.spark, self._manifest_path(name))
        if manifest is None:
            raise StageError(f"the stage {self.path(name)} is missing or unfinished")
        return manifest
