"""Job registry used by the CLI and schedulers to look up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridlift.plans import (
    charts,
    comparison,
    evaluation,
    explanation,
    exploration,
    features,
    ingestion,
    inspection,
    linking,
    profiling,
    recommendation,
    scoring,
    splitting,
    study,
    training,
    tuning,
    wrangling,
)
from gridlift.streaming import feeds, monitors

JOB_MODULES = (
    *(
        study,
        ingestion,
        wrangling,
        linking,
        profiling,
        inspection,
        charts,
        exploration,
        features,
        splitting,
    ),
    *(
        training,
        tuning,
        comparison,
        evaluation,
        scoring,
        explanation,
        recommendation,
        feeds,
        monitors,
    ),
)


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_MODULES`` that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_") and _is_job(member)
    }
