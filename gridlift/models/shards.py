"""Hash-partition training rows into shards of bounded size.

Every model here is fitted the same way: tasks reduce their shards to partial sums whose size depends only on the
model, Spark tree-reduces them, and the total determines the next parameters. The shard count depends only on the data
size, and a row's shard only on its key, so a lost shard is recomputed deterministically.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlift.functions.draws import seeded_hash
from gridlift.models import sparse
from gridlift.models.design import FeatureSpec
from gridlift.operators.sizing import get_core_count
from gridlift.sources.storage import checkpoint

MAX_SHARD_ROWS = 1 << 15
MAX_SHARD_CELLS = 1 << 23
SHARDS_PER_TASK = 16
# Maximum number of partial sums received by any task or by the driver.
FAN_IN = 8
# Matrices wider than DENSE_WIDTH are processed SPARSE_ROWS rows at a time, omitting all-zero indicator columns.
DENSE_WIDTH, SPARSE_ROWS = 1024, 256

# A shard holds its ID (``number``), its matrix ``width``, and per-row ``numbers`` (numeric features), ``lot`` (hash),
# ``part`` (data split) and ``labels`` by name. ``flags`` is the (row, column) of each nonzero indicator, sorted by row.
Shard = dict[str, Any]
_SCHEMA = "shard binary, number int"


@dataclass(frozen=True)
class Target:
    """The label, training splits and feature subset (all features by default) for one model.

    Errors are tracked on each split in ``watch``; the first one is used for early stopping.
    """

    label: str
    train: tuple[int, ...]
    watch: tuple[int, ...] = ()
    features: tuple[int, ...] | None = None

    def rows(self, shard: Shard, parts: Sequence[int] | None = None) -> np.ndarray:
        """Return a mask of the shard's labelled rows in ``parts``, which defaults to the training splits."""
        return np.isin(
            shard["part"], self.train if parts is None else parts
        ) & ~np.isnan(shard["labels"][self.label])

    def usable(self, width: int) -> np.ndarray:
        """Return a mask of the features the model may use."""
        return (
            np.ones(width, bool)
            if self.features is None
            else np.isin(np.arange(width), self.features)
        )


def feature_matrix(shard: Shard) -> np.ndarray:
    """Return the shard's dense feature matrix in column-major order."""
    x = np.zeros(
        (len(shard["part"]), shard["width"]), shard["numbers"].dtype, order="F"
    )
    x[:, : len(shard["numbers"])] = shard["numbers"].T
    x[*shard["flags"]] = 1
    return x


def iter_matrix_slices(shard: Shard) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield feature matrix slices as (rows, columns, values), omitting indicators that are all zero in the slice."""
    num_rows = len(shard["part"])
    num_numeric = len(shard["numbers"])
    step = num_rows if shard["width"] <= DENSE_WIDTH else SPARSE_ROWS
    for start in range(0, num_rows, step):
        flag_rows, flag_cols = shard["flags"][
            :, slice(*shard["flags"][0].searchsorted([start, start + step]))
        ]
        columns = np.union1d(np.arange(num_numeric), flag_cols)
        x = np.zeros((min(step, num_rows - start), len(columns)), order="F")
        x[:, :num_numeric] = shard["numbers"][:, start : start + step].T
        x[flag_rows - start, columns.searchsorted(flag_cols)] = 1
        yield slice(start, start + step), columns, x


def _concat_shards(shards: Sequence[Shard]) -> Shard:
    offsets = np.cumsum([0, *(len(shard["part"]) for shard in shards)], dtype=np.int32)
    return {
        **shards[0],
        **{
            name: np.concatenate([shard[name] for shard in shards], axis=-1)
            for name in ("numbers", "lot", "part")
        },
        "flags": np.hstack(
            [
                shard["flags"] + np.int32([[offset], [0]])
                for shard, offset in zip(shards, offsets)
            ]
        ),
        "labels": {
            name: np.concatenate([shard["labels"][name] for shard in shards])
            for name in shards[0]["labels"]
        },
    }


def shard_count(rows: int, width: int) -> int:
    """Return a shard count that bounds shard size. Small tables get fewer shards so each has enough training rows."""
    if rows < 8192:
        return 2 if rows < 2048 else 4
    return 8 * math.ceil(
        rows / min(MAX_SHARD_ROWS, MAX_SHARD_CELLS // max(1, width)) / 8
    )


def _merge_sums(a: Any, b: Any) -> Any:
    """Add arrays, scalars or sparse sums. Dictionaries are merged recursively over the union of their keys."""
    if isinstance(a, dict):
        return {
            **a,
            **{
                key: _merge_sums(a[key], value) if key in a else value
                for key, value in b.items()
            },
        }
    return sparse.total(a, b) if isinstance(a, tuple) else a + b


def _deserialise_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    """Deserialise one shard per row, adding any other columns as extra shard entries."""
    for batch in batches:
        for row in zip(*batch.columns):
            fields = {
                name: pickle.loads(payload.as_buffer())
                for name, payload in zip(batch.column_names, row)
            }
            yield fields.pop("shard") | fields


def serialise_row(**fields: Any) -> pa.RecordBatch:
    """Return a single-row batch with each object pickled into a binary column."""
    payloads = (
        pickle.dumps(value, pickle.HIGHEST_PROTOCOL) for value in fields.values()
    )
    return pa.record_batch(
        [pa.array([payload], pa.binary()) for payload in payloads], list(fields)
    )


def _merge_serialised_sums(sums: pa.Table) -> dict:
    """Merge partial sums in task order, so floating-point results are exactly reproducible."""
    return reduce(
        _merge_sums,
        (pickle.loads(payload.as_buffer()) for payload in sums.sort_by("task")["sums"]),
        {},
    )


def _tree_reduce_sums(sums: DataFrame, tasks: int, max_partials: int) -> dict:
    """Tree-reduce each ``piece`` in Spark to at most ``max_partials`` partial sums, then merge them on the driver."""

    def merge_group(group: pa.Table) -> pa.Table:
        merged = serialise_row(sums=_merge_serialised_sums(group))["sums"]
        return pa.table(
            {"task": group["parent"][:1], "piece": group["piece"][:1], "sums": merged}
        )

    sums = sums.selectExpr("spark_partition_id() AS task", "piece", "sums")
    while tasks > max_partials:
        grouped = sums.withColumn("parent", F.expr(f"int(task DIV {FAN_IN})")).groupBy(
            "parent", "piece"
        )
        sums = grouped.applyInArrow(merge_group, "task int, piece binary, sums binary")
        tasks = math.ceil(tasks / FAN_IN)
    return _merge_serialised_sums(sums.toArrow())


@contextmanager
def _map_with_broadcast(
    table: DataFrame, run: Callable, schema: str
) -> Iterator[DataFrame]:
    """Broadcast ``run`` for ``mapInArrow``, so its model parameters ship once per executor, outside the query plan."""
    broadcast_fn = table.sparkSession.sparkContext.broadcast(cloudpickle.dumps(run))
    try:
        yield table.mapInArrow(
            lambda batches: pickle.loads(broadcast_fn.value)(batches), schema
        )
    finally:
        broadcast_fn.destroy()


@dataclass(frozen=True)
class Shards:
    """A table with one serialised shard per row. As a context manager, it is cached until the block exits."""

    table: DataFrame
    design: FeatureSpec
    rows: int
    count: int
    tasks: int

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        spec: FeatureSpec,
        labels: Sequence[str],
        rows: int,
        key: str = "row_id",
    ) -> Shards:
        """Shard a DataFrame of ``rows`` rows. Requires a unique bigint ``key`` and a small integer ``part`` column."""
        count = shard_count(rows, len(spec.names))
        tasks = max(
            min(count, get_core_count(df.sparkSession)),
            math.ceil(count / SHARDS_PER_TASK),
        )

        def build_shard(group: pa.Table) -> pa.Table:
            group = group.sort_by("lot")
            numeric_values, indicator_coords = spec.entries(
                group["inputs"].combine_chunks()
            )
            shard = {
                "number": group["number"][0].as_py(),
                "width": len(spec.names),
                "numbers": numeric_values,
                "flags": indicator_coords,
                "lot": group["lot"].to_numpy().view(np.uint64),
                "part": group["part"].to_numpy().astype(np.int8),
                "labels": {name: group[f"label_{name}"].to_numpy() for name in labels},
            }
            return pa.table(serialise_row(shard=shard)).append_column(
                "number", group["number"][:1]
            )

        hashed_df = df.select(
            seeded_hash(0, "shard", key).alias("lot"),
            spec.inputs().alias("inputs"),
            "part",
            *(F.expr(f"double({name}) AS label_{name}") for name in labels),
        )
        sharded_df = hashed_df.withColumn(
            "number", F.expr(f"int(pmod(lot, {count}))")
        ).repartitionById(tasks, "number")
        return cls(
            sharded_df.groupBy("number").applyInArrow(build_shard, _SCHEMA),
            spec,
            rows,
            count,
            tasks,
        )

    def __enter__(self) -> Shards:
        self.table.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.table.unpersist()

    def total(self, aggregate_fn: Callable[[Shard], dict], large: bool = False) -> dict:
        """Apply ``aggregate_fn`` to each shard and sum the results in a single pass.

        With ``large`` set, partial sums are shuffled by key and only the final totals are collected to the driver.
        """

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = reduce(
                _merge_sums, map(aggregate_fn, _deserialise_shards(batches)), {}
            )
            chunks = (
                {key: {key: value} for key, value in sums.items()}
                if large
                else {None: sums}
            )
            return (
                serialise_row(piece=chunk_key, sums=chunk)
                for chunk_key, chunk in chunks.items()
            )

        with _map_with_broadcast(
            self.table.drop("number"), aggregate_partition, "piece binary, sums binary"
        ) as sums:
            return _tree_reduce_sums(sums, self.tasks, 1 if large else FAN_IN)

    def regroup(self, count: int, transform: Callable[[Shard], Shard]) -> Shards:
        """Merge the shards into at most ``count`` larger ones and apply ``transform`` to each."""
        count = min(count, self.count)
        tasks = min(count, self.tasks)

        def merge(group: pa.Table) -> pa.Table:
            shards = sorted(
                _deserialise_shards(group.select(["shard"]).to_batches()),
                key=lambda shard: shard["number"],
            )
            return pa.table(
                serialise_row(shard=transform(_concat_shards(shards)))
            ).append_column("number", group["number"][:1])

        sharded_df = self.table.withColumn(
            "number", F.col("number") % count
        ).repartitionById(tasks, "number")
        return replace(
            self,
            table=sharded_df.groupBy("number").applyInArrow(merge, _SCHEMA),
            count=count,
            tasks=tasks,
        )

    def with_state(self, current: Shards, state_fn: Callable[[Shard], Any]) -> Shards:
        """Return these shards cached, each with a ``state`` computed by ``state_fn`` from its ``current`` version.

        Only the states are checkpointed; a lost shard is recomputed and rejoined to its state.
        """

        def compute_states(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, shard in enumerate(
                    _deserialise_shards([batch.drop_columns("number")])
                ):
                    yield serialise_row(state=state_fn(shard)).append_column(
                        "number", batch["number"][i : i + 1]
                    )

        with _map_with_broadcast(
            current.table, compute_states, "state binary, number int"
        ) as states_df:
            checkpointed_df = checkpoint(states_df)
        joined_df = self.table.repartition(self.tasks, "number").join(
            checkpointed_df.hint("merge"), "number"
        )
        return replace(self, table=joined_df.coalesce(self.tasks).persist())

    def sample(self, size: int, parts: Sequence[int]) -> np.ndarray:
        """Return the features of about ``size`` randomly sampled rows, for landmark selection."""
        per_shard = math.ceil(size / self.count)

        def sample_shard(shard: Shard) -> dict:
            if shard["number"] >= size:
                return {}
            return {
                shard["number"]: feature_matrix(shard)[
                    np.flatnonzero(np.isin(shard["part"], parts))[:per_shard]
                ]
            }

        samples = self.total(sample_shard)
        empty_matrix = np.zeros((0, len(self.design.names)))
        return np.vstack(
            [empty_matrix, *(samples[shard_id] for shard_id in sorted(samples))]
        )
