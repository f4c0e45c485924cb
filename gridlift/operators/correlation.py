"""Pairwise Pearson correlations, and feature redundancy with respect to a label."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlift.functions.text import quoted, text_array
from gridlift.operators.ordering import sort_value_counts, get_values_at_ranks
from gridlift.operators.profile import tally_numbers
from gridlift.operators.sizing import spread
from gridlift.sources.tables import create_small_df

# Variance this small relative to the signal's mean square is rounding error, so the signal is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-24
# Per-partition statistics of a column pair, over rows where both are non-null. Squares and products are mean-centred.
_MOMENTS = (
    "rows",
    "mean_a",
    "mean_b",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
    "aa",
    "bb",
    "ab",
)


def column_pairs(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    dtype: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into its non-null column pairs: ``pair_no``, values ``a`` and ``b``, and ``keep`` columns."""
    columns = sorted({name for pair in pairs for name in pair})
    casts = ", ".join(f"CAST({quoted(name)} AS {dtype})" for name in columns)
    indices_a, indices_b = (
        f"array({', '.join(str(columns.index(pair[side])) for pair in pairs)})"
        for side in (0, 1)
    )
    return (
        df.selectExpr(*keep, f"array({casts}) AS _values")
        .selectExpr("*", f"explode(sequence(0, {len(pairs) - 1})) AS pair_no")
        .selectExpr(
            *keep,
            "pair_no",
            f"_values[{indices_a}[pair_no]] AS a",
            f"_values[{indices_b}[pair_no]] AS b",
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )


def _join_pair_names(
    stats: DataFrame, pairs: Sequence[tuple[str, str]], prefix: str
) -> DataFrame:
    pair_rows = [(pair_no, *pair) for pair_no, pair in enumerate(pairs)]
    names = create_small_df(
        stats.sparkSession,
        pair_rows,
        f"pair_no int, {prefix}_a string, {prefix}_b string",
    )
    return names.join(stats, "pair_no", "left").drop("pair_no")


def _batch_moments(
    pairs: Sequence[tuple[int, int]], batch: pa.RecordBatch
) -> np.ndarray:
    """Compute a batch's moments as an array with one row per entry of ``_MOMENTS`` and one column per pair."""
    values = [column.fill_null(0).to_numpy() for column in batch.columns]
    not_null = [
        column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns
    ]

    def compute_moments(index_a: int, index_b: int) -> tuple:
        valid_rows = np.flatnonzero(not_null[index_a] & not_null[index_b])
        if not len(valid_rows):
            return 0, 0, 0, np.nan, np.nan, -np.inf, -np.inf, 0, 0, 0
        a = values[index_a].take(valid_rows)
        b = values[index_b].take(valid_rows)
        # Match Spark's ordering, where NaN is greater than any other value.
        stats = (
            len(valid_rows),
            a.mean(),
            b.mean(),
            np.fmin.reduce(a),
            np.fmin.reduce(b),
            a.max(),
            b.max(),
        )
        a, b = a - stats[1], b - stats[2]
        return *stats, a @ a, b @ b, a @ b

    return (
        np.array([compute_moments(*pair) for pair in pairs], float)
        .reshape(len(pairs), len(_MOMENTS))
        .T
    )


def _merge_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint sets of rows (Chan et al. 1983)."""
    counts = one[0] + other[0]
    deltas = other[1:3] - one[1:3]
    weight = other[0] / np.maximum(1, counts)
    products = (
        one[7:] + other[7:] + one[0] * weight * deltas[[0, 1, 0]] * deltas[[0, 1, 1]]
    )
    extremes = np.fmin(one[3:5], other[3:5]), np.maximum(one[5:7], other[5:7])
    return np.vstack([counts, one[1:3] + weight * deltas, *extremes, products])


def _task_moments(
    pairs: Sequence[tuple[int, int]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with np.errstate(all="ignore"):
        partial_moments = (_batch_moments(pairs, batch) for batch in batches)
        moments = reduce(_merge_moments, partial_moments, next(partial_moments, None))
    if moments is not None:
        (pair_indices,) = moments[0].nonzero()
        yield pa.record_batch(
            [pair_indices.astype(np.int32), *moments.take(pair_indices, axis=1)],
            ["pair_no", *_MOMENTS],
        )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation per pair over rows where both are non-null; null if either is constant there.

    Moments are computed column-wise within each partition and then merged, which avoids exploding rows per pair.
    """
    columns = sorted({name for pair in pairs for name in pair})
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS value_{i}" for i, name in enumerate(columns))
    )
    compute_moments = partial(
        _task_moments, [(columns.index(a), columns.index(b)) for a, b in pairs]
    )
    moments = numeric_df.mapInArrow(
        compute_moments,
        ", ".join(["pair_no int", *(f"{name} double" for name in _MOMENTS)]),
    )
    over = "OVER (PARTITION BY pair_no)"
    deltas = (
        f"mean_{side} - sum(rows * mean_{side}) {over} / sum(rows) {over} AS gap_{side}"
        for side in "ab"
    )
    aa, bb, ab = (
        f"sum({x}{y} + rows * gap_{x} * gap_{y})" for x, y in ("aa", "bb", "ab")
    )
    has_variance = F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b)")
    coefficient = F.expr(
        f"greatest(-1D, least(1D, try_divide({ab}, sqrt({aa}) * sqrt({bb}))))"
    )
    stats = (
        moments.selectExpr("*", *deltas)
        .groupBy("pair_no")
        .agg(
            F.expr("bigint(sum(rows)) AS pair_count"),
            F.when(has_variance, coefficient).alias("correlation"),
        )
    )
    return _join_pair_names(stats, pairs, "column").fillna({"pair_count": 0})


def with_rank_bins(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Replace each value with its quantile bin, ``floor(bins * fraction of smaller values)``. Nulls go to bin -1."""
    # A value is in bin k or higher if it exceeds the maximum of the lowest k / bins of the values.
    ranks = {
        f"edge_{k}": f"({k} * total + {bins - 1}) DIV {bins} - 1"
        for k in range(1, bins)
    }
    sorted_counts = sort_value_counts(
        tally_numbers({"": df.select(*columns)}), ["column_no"]
    )
    edges = {
        columns[i]: values
        for i, _, *values in get_values_at_ranks(
            sorted_counts, ["column_no"], ranks
        ).collect()
    }

    def build_bin_sql(name: str) -> str:
        comparisons = [
            f"int(double({quoted(name)}) > {edge!r}D)"
            for edge in edges.get(name, [0.0])
        ]
        return f"coalesce({' + '.join(comparisons)}, -1)"

    return df.withColumns({name: F.expr(build_bin_sql(name)) for name in columns})


def redundancy(
    df: DataFrame, features: Sequence[str], label: str, bins: int = 10
) -> DataFrame:
    """Compute a distance per feature pair with respect to the label, from 0 (fully redundant) to 1 (not redundant).

    A feature's signal is its target encoding: the mean label of the row's bin. ``a_given_b`` is the fraction of the
    variance of a's signal left unexplained by b's bins. Only row counts and label sums per pair of bins are needed.
    """
    pairs = list(combinations(sorted(features), 2))
    binned = spread(with_rank_bins(df.select(*features, label), features, bins))
    bin_stats = (
        column_pairs(binned, pairs, "int", [label])
        .groupBy("pair_no", "a", "b")
        .agg(F.count("*").alias("rows"), F.sum(label).alias("amount"))
        .selectExpr(
            "pair_no",
            "rows",
            "amount",
            "stack(2, true, a, b, false, b, a) AS (of_a, own, given)",
        )
        .repartition("pair_no")
    )

    def weighted_mean(total_sql: str, *partition_by: str) -> Column:
        window = Window.partitionBy("pair_no", "of_a", *partition_by)
        return F.sum(F.expr(total_sql)).over(window) / F.sum("rows").over(window)

    def build_unexplained_variance_sql(condition: str) -> str:
        residual_ss, total_ss, raw_ss = (
            f"sum(rows * pow(signal - {centre}, 2)) FILTER (WHERE {condition})"
            for centre in ("local", "overall", "0")
        )
        return f"if({total_ss} > {_ZERO_VARIANCE_TOLERANCE}D * {raw_ss}, least(1D, {residual_ss} / {total_ss}), 1D)"

    variance_ratios = (
        bin_stats.withColumn("signal", weighted_mean("amount", "own"))
        .withColumns(
            {
                "local": weighted_mean("rows * signal", "given"),
                "overall": weighted_mean("amount"),
            }
        )
        .groupBy("pair_no")
        .agg(
            F.expr(f"{build_unexplained_variance_sql('of_a')} AS a_given_b"),
            F.expr(f"{build_unexplained_variance_sql('NOT of_a')} AS b_given_a"),
        )
    )
    pair_ratios = _join_pair_names(variance_ratios, pairs, "feature").fillna(1.0)
    return pair_ratios.withColumn("distance", F.greatest("a_given_b", "b_given_a"))


def redundant_clusters(
    distances: DataFrame, features: Iterable[str], max_distance: float
) -> list[list[str]]:
    """Cluster features by single linkage, merging pairs within ``max_distance``. Each cluster is sorted."""
    cluster_by_feature = {name: frozenset([name]) for name in features}
    for a, b in (
        distances.filter(F.col("distance") <= max_distance)
        .select("feature_a", "feature_b")
        .collect()
    ):
        merged = cluster_by_feature[a] | cluster_by_feature[b]
        cluster_by_feature.update(dict.fromkeys(merged, merged))
    return sorted(sorted(cluster) for cluster in set(cluster_by_feature.values()))


def pair_names(pairs: Sequence[tuple[str, str]]) -> list[Column]:
    """Map the ``pair_no`` from ``column_pairs`` to the pair's names, as ``column_a`` and ``column_b``."""
    return [
        text_array(pair[side] for pair in pairs)[F.col("pair_no")].alias(name)
        for side, name in enumerate(("column_a", "column_b"))
    ]
