"""Assign items to positions one-to-one within each group, maximising the sum of a model's predictions.

A tree model splits items and positions into a limited number of equivalence classes, identified by leaf signature.
For a large group, Spark counts each class, one task solves the transport problem, and Spark assigns positions by rank.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlift.models.design import Scorer
from gridlift.models.leaves import LeafModel
from gridlift.operators.explain import predict_variants
from gridlift.operators.joins import lookup_join
from gridlift.operators.ordering import number_rows
from gridlift.operators.sizing import get_shuffle_partitions
from gridlift.operators.transport import solve_optimal_transport
from gridlift.sources.storage import materialise

# Largest group that one task solves directly. Larger groups are solved by leaf signature, with the same total score.
POSITIONS_PER_BLOCK = 2048
# The signature score matrix is precomputed up to this many cells; above that, rows are computed on demand.
TABLE_CELLS = 1 << 24

_RUN_SCHEMA = pa.schema(dict.fromkeys(("rank", "new_rank", "length"), pa.int64()))


def solve_assignment(scores: np.ndarray) -> np.ndarray:
    """Return each row's column in a maximum-score assignment, using shortest augmenting paths (Crouse 2016)."""
    size = len(scores)
    row_to_col = np.full(size, -1)
    col_to_row = np.full(size, -1)
    potentials = np.zeros(size)
    for start in range(size):
        distances = potentials - scores[start]
        predecessors = np.full(size, start)
        frontier = distances.copy()
        visited = np.zeros(size, bool)
        while True:
            nearest = np.flatnonzero(frontier == frontier.min())
            column = nearest[col_to_row[nearest].argmin()]
            if (row := col_to_row[column]) < 0:
                break
            visited[column], frontier[column] = True, np.inf
            new_distances = potentials - scores[row]
            new_distances += distances[column] - new_distances[column]
            improved = (new_distances < distances) & ~visited
            distances[improved] = frontier[improved] = new_distances[improved]
            predecessors[improved] = row
        potentials[visited] += distances[column] - distances[visited]
        while column >= 0:
            row = col_to_row[column] = predecessors[column]
            row_to_col[row], column = column, row_to_col[row]
    return row_to_col


def _tie_break_bonus(max_abs_score: float) -> float:
    """Return a bonus just large enough to break ties in favour of the current position despite rounding error."""
    return 1e-12 * (1 + max_abs_score)


def _runs(
    flows: list[dict[int, int]],
    site_ids: np.ndarray,
    starts: list[int],
    counts: list[int],
) -> Iterator[tuple]:
    """Yield moves as (rank, new rank, length) runs. Unmoved items rank first in each row; the rest vacate positions."""
    vacancies, next_ranks = [[] for _ in flows], []
    for row, site in enumerate(site_ids):
        num_unmoved = flows[site].get(row, 0)
        yield starts[row], starts[row], num_unmoved
        next_ranks.append(starts[row] + num_unmoved)
        vacancies[site].append((next_ranks[row], counts[row] - num_unmoved))
    for site, inflows in enumerate(flows):
        for row, remaining in inflows.items():
            while remaining and site_ids[row] != site:
                rank, capacity = vacancies[site].pop()
                length = min(remaining, capacity)
                yield next_ranks[row], rank, length
                next_ranks[row], remaining = (
                    next_ranks[row] + length,
                    remaining - length,
                )
                if length < capacity:
                    vacancies[site].append((rank + length, capacity - length))


def _plan_moves(leaf_values: np.ndarray, stats: pa.Table) -> pa.Table:
    """Compute a group's optimal moves from the ``count`` and ``first`` rank of each (``kind``, ``site``) pair.

    These are the item and position signatures, one bit per leaf. A pair scores the sum of its shared ``leaf_values``.
    """
    stats = stats.sort_by("first")
    item_bits, site_bits = (
        np.frombuffer(b"".join(stats[name].to_pylist()), np.uint8).reshape(
            len(stats), (len(leaf_values) + 7) // 8
        )
        for name in ("kind", "site")
    )
    site_ids = np.append(0, (site_bits[1:] != site_bits[:-1]).any(axis=1).cumsum())
    site_offsets = np.unique(site_ids, return_index=True)[1]
    counts = stats["count"].to_numpy()
    site_leaf_values = (
        np.unpackbits(site_bits[site_offsets], axis=1, count=len(leaf_values))
        * leaf_values
    ).T
    bonus = _tie_break_bonus(np.abs(leaf_values).sum())

    def compute_scores(rows: np.ndarray) -> np.ndarray:
        scores = (
            np.unpackbits(item_bits[rows], axis=1, count=len(leaf_values)).astype(float)
            @ site_leaf_values
        )
        scores[np.arange(len(rows)), site_ids[rows]] += bonus
        return scores

    precompute = len(item_bits) * max(site_leaf_values.shape) <= TABLE_CELLS
    get_scores = (
        partial(compute_scores(np.arange(len(item_bits))).take, axis=0)
        if precompute
        else compute_scores
    )
    flows = solve_optimal_transport(
        get_scores, counts, np.add.reduceat(counts, site_offsets)
    )
    chunks = (
        (rank + offset, new_rank + offset, min(POSITIONS_PER_BLOCK, length - offset))
        for rank, new_rank, length in _runs(
            flows, site_ids, stats["first"].to_pylist(), counts.tolist()
        )
        for offset in range(0, length, POSITIONS_PER_BLOCK)
    )
    return pa.table(list(map(list, zip(*chunks))), schema=_RUN_SCHEMA)


def _reassign_by_leaf_signature(
    df: DataFrame, scorer: Scorer, group_col: str, key: str, fixed_idx: list[int]
) -> DataFrame:
    """Reassign items using the leaves that test both item and position features; other leaves only add a constant."""
    spec, model = scorer.design, scorer.model
    is_position_test = np.isin(model.feature, fixed_idx)
    test_masks = {
        "kind": np.append(~is_position_test, False),
        "site": np.append(is_position_test, False),
    }
    is_joint = test_masks["kind"][model.paths].any(axis=1) & test_masks["site"][
        model.paths
    ].any(axis=1)
    output_cols = [key, "prediction", f"new_{key}", "new_prediction"]

    def encode_signatures(test_mask: np.ndarray, x: np.ndarray) -> pa.Array:
        satisfied, reachable = model.holds(x) | ~test_mask[:, None], np.ones(
            (is_joint.sum(), len(x)), bool
        )
        for test_ids in model.paths[is_joint].T:
            reachable &= satisfied[test_ids]
        return pa.array(
            [bits.tobytes() for bits in np.packbits(reachable.T, axis=1)], pa.binary()
        )

    def score_moves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = spec.matrix(batch["inputs"])
            current_scores = model.predict(x)
            x[:, fixed_idx] = spec.matrix(batch["new_inputs"])[:, fixed_idx]
            yield pa.record_batch(
                [batch["place"], current_scores, batch["new_place"], model.predict(x)],
                output_cols,
            )

    signatures = [
        spec.apply(partial(encode_signatures, mask), "binary").alias(name)
        for name, mask in test_masks.items()
    ]
    base_cols = (
        F.col(group_col).alias("group"),
        F.col(key).alias("place"),
        spec.inputs().alias("inputs"),
    )
    signatures_df = materialise(df.select(*base_cols, *signatures), "kinds")
    ranked_df = number_rows(signatures_df, ["group", "site", "kind", "place"], "rank")
    stats_df = ranked_df.groupBy("group", "site", "kind").agg(
        F.count("*").alias("count"), F.min("rank").alias("first")
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    schema = "rank bigint, new_rank bigint, length bigint"
    grouped = stats_df.repartition(num_partitions, "group").groupBy("group")
    # Materialise so the source and destination of every move come from the same solution, even if a task is retried.
    runs_df = materialise(
        grouped.applyInArrow(
            lambda stats: _plan_moves(model.values[is_joint], stats), schema
        ),
        "moves",
    )
    steps_df = runs_df.repartition(num_partitions, "rank").withColumn(
        "step", F.expr("explode(sequence(0, length - 1))")
    )
    moves_df = steps_df.selectExpr("rank + step AS rank", "new_rank + step AS new_rank")
    lookup_df = ranked_df.select("rank", "place", "inputs")
    joined_df = moves_df.join(lookup_df, "rank").join(
        lookup_df.toDF("new_rank", "new_place", "new_inputs"), "new_rank"
    )
    return joined_df.mapInArrow(
        score_moves, "{} bigint, {} double, {} bigint, {} double".format(*output_cols)
    )


def optimise_positions(
    df: DataFrame, scorer: Scorer, group_col: str, key: str, fixed_cols: Sequence[str]
) -> DataFrame:
    """Return each item's position (``key``), ``prediction``, optimal position (``new_<key>``) and ``new_prediction``.

    Features in ``fixed_cols`` belong to the position; all others move with the item. Every group is solved optimally
    regardless of size, and ties favour the current position. Non-tree models have no leaf signatures, so a single
    task holds the group's full item-by-position score matrix.
    """
    spec, model = scorer.design, scorer.model
    fixed_idx = [i for i, name in enumerate(spec.names) if name in fixed_cols]

    def solve_group(block: pa.Table) -> pa.Table:
        block = block.sort_by(key)
        x = spec.matrix(block["inputs"].combine_chunks())
        scores = predict_variants(model, x, fixed_idx, x[:, fixed_idx])
        assignment = solve_assignment(
            scores + _tie_break_bonus(np.abs(scores).max()) * np.eye(len(x))
        )
        result_cols = (
            scores.diagonal().copy(),
            block[key].take(assignment),
            scores[np.arange(len(x)), assignment],
        )
        return pa.table(
            [block[key], *result_cols],
            [key, "prediction", f"new_{key}", "new_prediction"],
        )

    def reassign_directly(positions_df: DataFrame) -> DataFrame:
        inputs_df = positions_df.select(group_col, key, spec.inputs().alias("inputs"))
        schema = (
            f"{key} bigint, prediction double, new_{key} bigint, new_prediction double"
        )
        num_partitions = get_shuffle_partitions(positions_df.sparkSession)
        return (
            inputs_df.repartition(num_partitions, group_col)
            .groupBy(group_col)
            .applyInArrow(solve_group, schema)
        )

    valid_df = df.filter(F.col(group_col).isNotNull())
    large_groups = materialise(
        valid_df.groupBy(group_col)
        .count()
        .filter(F.col("count") > POSITIONS_PER_BLOCK)
        .select(group_col),
        "groups",
    )
    if not isinstance(model, LeafModel) or large_groups.isEmpty():
        return reassign_directly(valid_df)
    large_df, small_df = (
        lookup_join(valid_df, large_groups, group_col, how, spread_by=key)
        for how in ("left_semi", "left_anti")
    )
    return reassign_directly(small_df).union(
        _reassign_by_leaf_signature(large_df, scorer, group_col, key, fixed_idx)
    )
