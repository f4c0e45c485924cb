"""Row numbering, rank lookups and exact quantiles for tables and groups of any size.

Rows are range-partitioned and counted per partition. Only the partition totals are combined, so no task has to
hold an entire table or group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlift.operators.sizing import get_shuffle_partitions, estimate_task_count
from gridlift.sources.storage import checkpoint, materialise
from gridlift.sources.tables import create_small_df

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# Sorted values are counted in blocks of 2^18, and only blocks containing a requested rank are searched.
BLOCK_BITS = 18
# Stored input bytes per task when aggregating or sorting value counts, where every input cell may become a row.
TALLY_THRESHOLD_BYTES = 4 << 20

# ``monotonically_increasing_id`` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[str], output_column: str) -> DataFrame:
    """Sort by ``order`` and add consecutive row numbers from 0. ``order`` must uniquely identify each row."""
    indexed = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_ROW_OFFSET_MASK} AS _place",
        )
    )
    partition_sizes = dict(sorted(indexed.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets_df = F.broadcast(
        create_small_df(df.sparkSession, offsets, "_range int, _start bigint")
    )
    return indexed.join(offsets_df, "_range").select(
        F.expr("_start + _place").alias(output_column), *df.columns
    )


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, output_column: str = "ranking"
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, numbered from 1. Each task keeps only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(output_column, F.row_number().over(Window.orderBy(*order)))
    )


def tally(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each distinct ``value`` per group with its row count as ``weight``, excluding null keys and values."""
    non_null = df.dropna(subset=[*keys, column])
    return non_null.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count("*").alias("weight")
    )


def sort_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort value counts by group and value, assign block ids and materialise the result."""
    num_tasks = estimate_task_count(counts, TALLY_THRESHOLD_BYTES)
    partition_args = (
        [num_tasks] if num_tasks > get_shuffle_partitions(counts.sparkSession) else []
    )
    ordered = counts.repartitionByRange(
        *partition_args, *keys, "value"
    ).sortWithinPartitions(*keys, "value")
    return materialise(
        ordered.selectExpr(
            "*", f"monotonically_increasing_id() >> {BLOCK_BITS} AS block"
        ),
        "tally",
    )


def get_values_at_ranks(
    blocks: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's ``total`` row count and the value at each rank, given sorted value counts.

    Ranks are zero-based SQL expressions that may reference ``total``.
    """
    group_window = Window.partitionBy(*keys)
    contains_rank = " OR ".join(
        f"({rank}) - start BETWEEN 0 AND rows - 1" for rank in ranks.values()
    )
    target_blocks = (
        blocks.groupBy(*keys, "block")
        .agg(F.sum("weight").alias("rows"))
        .withColumn(
            "start", F.sum("rows").over(group_window.orderBy("block")) - F.col("rows")
        )
        .withColumn("total", F.sum("rows").over(group_window))
        .filter(contains_rank)
    )
    block_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.join(target_blocks, [*keys, "block"])
        .withColumn(
            "below",
            F.col("start") + F.sum("weight").over(block_window) - F.col("weight"),
        )
        .groupBy(*keys, "total")
        .agg(
            *(
                F.expr(f"max(value) FILTER (WHERE below <= {rank})").alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def quantiles_from_counts(
    blocks: DataFrame, keys: Sequence[str], probs: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact quantiles per group from sorted value counts, interpolating at position ``p * (n - 1)``."""
    positions = {name: f"({prob}D * (total - 1))" for name, prob in probs.items()}
    ranks = {
        f"{name}_{rounding}": rounding + pos
        for name, pos in positions.items()
        for rounding in ("floor", "ceil")
    }
    return get_values_at_ranks(blocks, keys, ranks).selectExpr(
        *keys,
        *(
            f"{q}_floor + ({pos} - floor{pos}) * ({q}_ceil - {q}_floor) AS {q}"
            for q, pos in positions.items()
        ),
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probs: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute a column's exact quantiles per group. Avoids Spark's ``percentile``, which holds a group in one task."""
    return quantiles_from_counts(
        sort_value_counts(tally(df, keys, column), keys), keys, probs
    )
