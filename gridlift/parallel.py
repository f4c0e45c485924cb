"""Submit independent Spark jobs concurrently to use cores that would otherwise sit idle."""

from __future__ import annotations

import gc
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Above this count, long-lived objects are assumed to come from imported libraries rather than from a task.
_LIBRARY_OBJECTS = 20_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently under the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def freeze_worker_gc() -> None:
    """Exclude imported libraries from garbage collection. Call this from within a task.

    Python workers run a full collection after every task, which delays each job in a long series of short jobs.
    """
    if len(gc.get_objects(2)) > _LIBRARY_OBJECTS:
        gc.collect()
        gc.freeze()
