"""Log-structured Parquet tables with exactly-once streaming updates, whose cost scales with the batch size.

These jobs accept arbitrarily late rows, so there is no watermark that would let a state store evict keys. The table
itself holds the state instead. Each batch appends a sorted run containing only the keys it changes, and rows with the
same key are merged on read. Size-tiered compaction rewrites a row once each time the table quadruples in size.
Each batch writes to its own folder and depends only on earlier batches, so retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridlift.operators.sizing import collect_if_small
from gridlift.sources.stages import Workspace
from gridlift.sources.storage import list_names, read_json, write_json
from gridlift.sources.tables import create_small_df

# Number of runs in a size tier that triggers compaction, and the size ratio between adjacent tiers.
FAN_IN = 4
# Batches with more distinct dates than this fall back to a full table scan.
_MAX_FILTERED_DAYS = 400


class SortedRun(NamedTuple):
    """A run's folder, relative to the table path, and its row count."""

    folder: str
    rows: int


def add_up(keys: Sequence[str], rows: DataFrame) -> DataFrame:
    """Merge partial counts and sums by grouping on ``keys`` and summing all remaining columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def _combine_with_or(conditions: Sequence[str]) -> str:
    mid = len(conditions) // 2
    if not mid:
        return conditions[0] if conditions else "false"
    return f"({_combine_with_or(conditions[:mid])} OR {_combine_with_or(conditions[mid:])})"


def build_range_filter(rows: DataFrame, key: str | None = None) -> Column:
    """Build a predicate for each ``play_date`` in ``rows`` and, optionally, that date's range of a numeric ``key``.

    Runs are sorted, so a scan with this predicate can use Parquet min/max statistics to skip the rest of the table.
    """
    aggregates = [F.min(key), F.max(key)] if key else [F.count("*")]
    daily_stats = collect_if_small(
        rows.dropna(subset=["play_date"]).groupBy("play_date").agg(*aggregates),
        _MAX_FILTERED_DAYS,
    )
    if daily_stats is None:
        return F.lit(True)
    template = "play_date = DATE'{0}'" + (
        f" AND {key} BETWEEN {{1}} AND {{2}}" if key else ""
    )
    return F.expr(_combine_with_or([template.format(*stats) for stats in daily_stats]))


class LogTable:
    """A stage stored as sorted runs. ``resolve`` must merge each key's rows into one, however the runs are grouped."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        order: Sequence[str] = (),
    ):
        self.spark = workspace.spark
        self.path = workspace.claim(name)
        self.schema = schema
        self.resolve = resolve
        self.order = order
        batch_folders = (
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("batch=")
        )
        self._batches = {int(name.removeprefix("batch=")) for name in batch_folders}

    def runs(self, before: int | None = None) -> list[SortedRun]:
        """Return the active runs that ``read`` scans. Other folders were compacted; a retention job may delete them."""
        for batch_id in sorted(self._batches, reverse=True):
            if (before is None or batch_id < before) and (
                commit := read_json(self.spark, self._commit_path(batch_id))
            ):
                return [SortedRun(*run) for run in commit["runs"]]
        return []

    def read(
        self, where: Column | str = "true", before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``. ``where`` may only reference key columns."""
        return self.resolve(self._scan(self.runs(before)).filter(where))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by a single batch."""
        return self._scan([SortedRun(f"batch={batch_id}/rows", 0)])

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch unless it is already committed. Its rows become visible once the commit file is written."""
        if batch_id in self._batches and read_json(
            self.spark, self._commit_path(batch_id)
        ):
            return
        new_run = self._write(f"batch={batch_id}/rows", rows)
        runs = sorted(
            (run for run in (*self.runs(before=batch_id), new_run) if run.rows),
            key=lambda run: run.rows,
        )
        for start, run in enumerate(runs):
            tier = [
                candidate
                for candidate in runs[start:]
                if candidate.rows < FAN_IN * run.rows
            ]
            if len(tier) >= FAN_IN:
                runs[start : start + len(tier)] = [
                    self._write(f"batch={batch_id}/merged", self._scan(tier))
                ]
                break
        write_json(self.spark, self._commit_path(batch_id), {"runs": runs})
        self._batches.add(batch_id)

    def _write(self, folder: str, rows: DataFrame) -> SortedRun:
        resolved_df = self.resolve(rows)
        observation = Observation()
        sorted_df = (
            resolved_df.sortWithinPartitions(*self.order) if self.order else resolved_df
        )
        sorted_df.observe(observation, F.count("*").alias("rows")).write.mode(
            "overwrite"
        ).parquet(f"{self.path}/{folder}")
        return SortedRun(folder, observation.get["rows"])

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}/_commit.json"

    def _scan(self, runs: Sequence[SortedRun]) -> DataFrame:
        if not runs:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{run.folder}" for run in runs)
        )
