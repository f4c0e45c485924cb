"""Size checks for collecting, broadcasting and repartitioning DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession

# Spark's minimum file split size. With less input per core, some cores sit idle.
_BYTES_PER_CORE = 4 << 20
# Minimum input size that justifies the overhead of a task.
_BYTES_PER_TASK = 16 << 10
# The size Spark reports for an input without statistics.
_UNKNOWN_BYTES = 2**63 - 1


class TooLargeError(ValueError):
    """Raised when a table that must be small, such as a model, exceeds its size limit."""


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Return all rows if there are at most ``limit``, else ``None``."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def collect_small(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Return all rows, or raise ``TooLargeError`` if there are more than ``limit``."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise TooLargeError(f"more than {limit} {description}")
    return rows


def iter_distinct_batches(df: DataFrame, column: str, size: int) -> Iterator[list]:
    """Yield distinct non-null values in ascending order, in batches of ``size``. Only the first batch can be empty."""
    values = df.select(column).dropna().distinct().orderBy(column)
    batch = [value for (value,) in values.limit(size + 1).collect()]
    while len(batch) > size:
        yield batch[:size]
        batch = [
            value
            for (value,) in values.filter(values[column] >= batch[size])
            .limit(size + 1)
            .collect()
        ]
    yield batch


def estimate_input_bytes(df: DataFrame, unknown: int = _UNKNOWN_BYTES) -> int:
    """Sum the stored sizes of a plan's inputs without running a job. Inputs without statistics count as ``unknown``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(unknown if size >= _UNKNOWN_BYTES else size for size in sizes)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count or the core count, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_core_count(spark)
    )


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return the task count that limits stored input to ``bytes_per_task``, with at least one task per core."""
    return max(
        get_core_count(df.sparkSession),
        math.ceil(estimate_input_bytes(df, unknown=0) / bytes_per_task),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work. Large inputs keep their partitioning."""
    input_bytes = estimate_input_bytes(df)
    num_cores = get_core_count(df.sparkSession)
    if not _BYTES_PER_TASK < input_bytes <= num_cores * _BYTES_PER_CORE:
        return df
    return df.repartition(
        min(num_cores, math.ceil(input_bytes / _BYTES_PER_TASK)), *keys
    )
