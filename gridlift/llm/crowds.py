"""Count similarity edges in dense vector clusters exactly, without enumerating them and with most comparisons pruned.

Two unit vectors match if they are within a given distance of each other. By the triangle inequality, a match is
guaranteed if their distances from the centroid sum to at most that distance. Each cluster is therefore split into
blocks by radius. Guaranteed matches are counted with a single running sum, and only the remaining block pairs are
compared, in tiles. A tight cluster of near duplicates thus costs only a sort, regardless of its size.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlift.llm.cosines import count_links
from gridlift.operators.joins import lookup_join
from gridlift.operators.ordering import number_rows
from gridlift.operators.sizing import get_shuffle_partitions
from gridlift.sources.storage import materialise

# Quantise distances to integers, rounding conservatively, so two blocks agree on whether they must be compared.
_QUANTISATION_STEPS = 1 << 24


def _with_centroid_distance(members: DataFrame) -> DataFrame:
    """Add ``radius``, the quantised distance from each normalised vector to its cluster's centroid."""
    norm = F.expr("aggregate(vector, 0D, (sum, x) -> hypot(sum, x))")
    with_norm = materialise(members.withColumn("norm", norm), "crowds")
    components = with_norm.selectExpr(
        "crowd", "norm", "posexplode(vector) AS (axis, x)"
    )
    axis_means = components.groupBy("crowd", "axis").agg(
        F.expr("avg(x / norm) AS mean")
    )
    centroids = axis_means.groupBy("crowd").agg(
        F.expr("sort_array(collect_list(struct(axis, mean))).mean AS centre")
    )
    with_centroid = lookup_join(
        with_norm, materialise(centroids, "centres"), "crowd", "inner", spread_by="node"
    )
    distance = "sqrt(aggregate(zip_with(vector, centre, (x, mean) -> x / norm - mean), 0D, (sum, x) -> sum + x * x))"
    return with_centroid.selectExpr(
        *members.columns, f"ceil({distance} * {_QUANTISATION_STEPS}) + 1 AS radius"
    )


def _comparison_ranges(blocked: DataFrame, threshold: float) -> DataFrame:
    """Return each block's guaranteed match count (``certain``) and the blocks to compare (``first`` to ``last``)."""
    max_distance = math.floor(math.sqrt(2 - 2 * threshold) * _QUANTISATION_STEPS)
    blocks = blocked.groupBy("crowd", "part").agg(
        F.max("radius").alias("radius"), F.sum("copies").alias("copies")
    )
    sweep_events = blocks.selectExpr(
        "crowd",
        "part",
        f"stack(2, radius, copies, false, {max_distance} - radius, 0L, true) AS (mark, copies, asking)",
    )
    cluster_window = Window.partitionBy("crowd")
    running_window = cluster_window.orderBy("mark").rangeBetween(
        Window.unboundedPreceding, 0
    )
    ranges = sweep_events.select(
        "crowd",
        "part",
        "asking",
        F.sum("copies").over(running_window).alias("certain"),
        (
            F.min("part").over(cluster_window)
            + F.count_if(~F.col("asking")).over(running_window)
        ).alias("first"),
        F.max("part").over(cluster_window).alias("last"),
    )
    return materialise(ranges.filter("asking").drop("asking"), "parts")


def dense_cluster_link_counts(
    members: DataFrame, threshold: float, tile: int
) -> DataFrame:
    """Count within-cluster matches, weighted by copies, for members (``crowd``, ``node``, ``copies``, ``vector``).

    Returns partial counts (``node``, ``others``) to be summed by node: one row for guaranteed matches, and one for
    each ``tile`` x ``tile`` comparison tile containing the node.
    """
    ranked = number_rows(
        _with_centroid_distance(members), ["crowd", "radius", "node"], "place"
    )
    blocked = ranked.withColumn("part", F.expr(f"place div {tile}"))
    with_ranges = blocked.join(
        _comparison_ranges(blocked, threshold), ["crowd", "part"]
    )
    guaranteed = with_ranges.selectExpr(
        "node", "certain - if(part < first, copies, 0) AS others"
    )
    tiles = (
        with_ranges.filter("first <= last")
        .withColumn("facing", F.explode(F.sequence("first", "last")))
        .withColumn(
            "group",
            F.expr("xxhash64(crowd, least(part, facing), greatest(part, facing))"),
        )
        .selectExpr(
            "group", "int(sign(part - facing)) AS side", "node", "copies", "vector"
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "group")
        .sortWithinPartitions("group")
    )
    return guaranteed.union(
        tiles.mapInArrow(
            partial(count_links, threshold=threshold), "node bigint, others bigint"
        )
    )
