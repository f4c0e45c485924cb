"""Find near-duplicate embeddings with NN-descent (Dong et al. 2011), an approximate nearest-neighbour search.

The leaves of random projection trees provide each vector's initial neighbour list. Each iteration then compares a
vector's neighbours with each other and keeps the top k per list. A list is saturated when even its last entry reaches
the threshold; it is then expanded to hold every link, and the expanded lists of a dense region are merged and
self-joined once, at a hub vector. Recall is estimated by brute force on a sample, and the search continues until the
recall target is met and the links have converged.

List expansion is bounded. In a *dense cluster*, a region that exceeds the bound, NN-descent only keeps enough links to
connect the cluster. Its members' links are then counted exactly, without being materialised (see ``crowds``).
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlift.llm.components import component_roots, assign_component_ids
from gridlift.llm.cosines import count_true_links, offer_neighbours, projection_codes
from gridlift.llm.crowds import dense_cluster_link_counts
from gridlift.operators.joins import lookup_join
from gridlift.operators.sizing import get_shuffle_partitions
from gridlift.sources.storage import materialise

_VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class NNDescentSettings:
    """Configuration for the NN-descent search.

    A neighbour list has ``neighbours`` entries, and a saturated one expands up to ``max_neighbours``. The initial lists
    come from ``trees`` trees with ``leaf`` vectors per leaf; the same number of trees is added whenever the links
    converge with recall below ``min_recall``. The links have converged when the fraction added by an iteration is at
    most ``min_gain``. Recall is estimated on ``audit_vectors`` random vectors. Dense clusters are compared in tiles of
    ``tile`` by ``tile`` vectors.
    """

    threshold: float = 0.98
    neighbours: int = 6
    max_neighbours: int = 256
    trees: int = 10
    leaf: int = 128
    tile: int = 512
    min_recall: float = 0.99
    min_gain: float = 0.001
    max_steps: int = 12
    audit_vectors: int = 2000
    seed: int = 0


class NearDuplicates(NamedTuple):
    """Search result. ``classes`` has one row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``links`` has the ``cosine`` of each linked pair of distinct vectors, where ``vec_id`` and ``other_id`` are the
    lowest ids among their exact duplicates. Within a dense cluster, it only includes the pairs that NN-descent found.
    ``recall`` is the mean fraction of true links found per sampled vector.
    """

    classes: DataFrame
    links: DataFrame
    recall: float


def _candidate_edges(groups: DataFrame, settings: NNDescentSettings) -> DataFrame:
    find_candidates = partial(
        offer_neighbours, threshold=settings.threshold, keep=settings.neighbours
    )
    members = groups.selectExpr(
        "group", "0 AS side", "node", "floor", "grown", "vector"
    )
    return members.mapInArrow(
        find_candidates, "source bigint, target bigint, cosine double"
    )


def _partition_by_group(members: DataFrame) -> DataFrame:
    return members.repartition(
        get_shuffle_partitions(members.sparkSession), "group"
    ).sortWithinPartitions("group", "node")


def _assign_tree_leaves(
    nodes: DataFrame, settings: NNDescentSettings, step: int
) -> DataFrame:
    """Split each tree's sorted vectors into leaves of equal size, regardless of skew in labels or directions."""

    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return projection_codes(
            vectors, settings.trees, settings.seed * (settings.max_steps + 1) + step
        )

    encoded = nodes.withColumn(
        "codes",
        F.arrow_udf(encode_vectors, "array<bigint>").asNondeterministic()("vector"),
    )
    sort_cols = ("tree", "space", "code", "tie")
    exploded = encoded.selectExpr("*", "posexplode(codes) AS (tree, code)").drop(
        "codes"
    )
    exploded = exploded.withColumn("tie", F.xxhash64("node", "tree", F.lit(step)))
    ordered = exploded.repartitionByRange(
        get_shuffle_partitions(nodes.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    leaf_expr = (
        f"xxhash64(tree, space, monotonically_increasing_id() div {settings.leaf})"
    )
    return ordered.selectExpr(
        f"{leaf_expr} AS group", "node", "-2D AS floor", "false AS grown", "vector"
    )


def _symmetrise_links(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def _top_k_edges(
    edges: DataFrame, partition_col: str, neighbour_col: str, k: int
) -> DataFrame:
    """Keep the top ``k`` edges per node. Ranking uses single precision so that a pair computed twice gets one rank."""
    rank = F.dense_rank().over(
        Window.partitionBy(partition_col).orderBy(
            F.col("cosine").cast("float").desc(), neighbour_col
        )
    )
    return edges.withColumn("rank", rank).filter(F.col("rank") <= k).drop("rank")


def _neighbourhoods(knn_edges: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Return the neighbours and nearest reverse neighbours of each vector that has a new neighbour."""
    reverse_edges = _top_k_edges(
        knn_edges, "target", "source", settings.neighbours
    ).select("target", "source", "fresh")
    all_edges = knn_edges.select("source", "target", "fresh").union(reverse_edges)
    updated = all_edges.withColumn(
        "fresh", F.max("fresh").over(Window.partitionBy("source"))
    ).filter("fresh")
    return updated.distinct().selectExpr(
        "source AS group", "target AS node", "false AS grown"
    )


def _expanded_neighbourhoods(links: DataFrame, saturated: DataFrame) -> DataFrame:
    """Group each saturated vector's links by the lowest node within two hops: ``group``, ``node``, ``members``."""
    edges = _symmetrise_links(links)
    min_neighbours = materialise(
        edges.groupBy("source").agg(F.least("source", F.min("target")).alias("via")),
        "hubs",
    )
    hubs = lookup_join(
        min_neighbours.join(saturated, "source"),
        min_neighbours.toDF("via", "hub"),
        "via",
        "inner",
        spread_by="source",
    )
    hub_edges = lookup_join(edges, hubs, "source", "inner", spread_by="target")
    groups = hub_edges.selectExpr(
        "xxhash64(hub) AS group", "explode(array(source, target)) AS node"
    ).distinct()
    group_sizes = groups.groupBy("group").agg(F.count("*").alias("members"))
    return materialise(
        lookup_join(groups, group_sizes, "group", "inner", spread_by="node"), "pools"
    )


def _nn_descent_step(
    nodes: DataFrame,
    knn_edges: DataFrame,
    links: DataFrame,
    settings: NNDescentSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return the next candidate edges and the nodes in dense clusters. ``floor`` is a full list's lowest cosine."""
    list_stats = knn_edges.groupBy("source").agg(
        F.min("cosine").alias("floor"), F.count("*").alias("entries")
    )
    min_cosines = list_stats.filter(F.col("entries") >= settings.neighbours).drop(
        "entries"
    )
    expanded = _expanded_neighbourhoods(
        links, min_cosines.filter(F.col("floor") >= settings.threshold).select("source")
    )
    within_limit = F.col("members") <= settings.max_neighbours
    expanded_members = expanded.filter(within_limit).selectExpr(
        "group", "node", "true AS grown"
    )
    members = materialise(
        _neighbourhoods(knn_edges, settings).union(expanded_members), "circles"
    )
    enriched_nodes = nodes.join(
        min_cosines.toDF("node", "floor"), "node", "left"
    ).fillna({"floor": -2.0})
    groups = _partition_by_group(
        lookup_join(members, enriched_nodes, "node", "inner", spread_by="group")
    )
    return (
        _candidate_edges(groups, settings),
        expanded.filter(~within_limit).select("node").distinct(),
    )


def _union_with_previous(current: DataFrame, previous: DataFrame | None) -> DataFrame:
    flagged = current.withColumn("fresh", F.lit(True))
    return (
        flagged
        if previous is None
        else flagged.union(previous.withColumn("fresh", F.lit(False)))
    )


def _materialise_pairs(edges: DataFrame, label: str) -> DataFrame:
    pairs = edges.groupBy("source", "target").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    return materialise(pairs, label)


def _exclude_intra_cluster_links(links: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drop links with both endpoints in the same cluster. ``clusters`` has columns ``node`` and ``crowd``."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        links = lookup_join(
            links,
            clusters.toDF(endpoint, f"{endpoint}_crowd"),
            endpoint,
            spread_by=other_endpoint,
        )
    return links.filter("(source_crowd = target_crowd) IS NOT TRUE").drop(
        "source_crowd", "target_crowd"
    )


def _sample_ground_truth(nodes: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Count the true links (``expected``) of a bounded random sample of vectors, omitting vectors with none."""
    queries = (
        nodes.orderBy(F.xxhash64("node", F.lit(settings.seed)))
        .limit(settings.audit_vectors)
        .toArrow()
    )
    count_links = partial(
        count_true_links, queries=queries, threshold=settings.threshold
    )
    counts = nodes.mapInArrow(count_links, "node bigint, expected bigint")
    return materialise(
        counts.groupBy("node").agg(F.sum("expected").alias("expected")), "audit"
    )


def _estimate_recall(ground_truth: DataFrame, counts: DataFrame) -> float:
    """Estimate recall from link counts. There are no false positives, so this is equivalent to comparing links."""
    node_recalls = ground_truth.join(counts, "node", "left").selectExpr(
        "least(nvl(others, 0) / expected, 1D) AS share"
    )
    return node_recalls.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def _run_nn_descent(
    distinct_vectors: DataFrame, settings: NNDescentSettings
) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Return the links (``source`` < ``target``), component roots, link counts and estimated recall.

    Each iteration is materialised before the next. The dense nodes of one component form one dense cluster.
    """
    nodes = distinct_vectors.drop("copies")
    ground_truth = _sample_ground_truth(distinct_vectors, settings)
    candidates = _candidate_edges(_assign_tree_leaves(nodes, settings, 0), settings)
    knn_edges = None
    links = None
    dense_nodes = nodes.select("node").limit(0)
    for step in count():
        candidates = materialise(candidates, "offers")
        matches = candidates.filter(F.col("cosine") >= settings.threshold)
        ordered_pairs = matches.selectExpr(
            "least(source, target) source", "greatest(source, target) target", "cosine"
        )
        links = _materialise_pairs(_union_with_previous(ordered_pairs, links), "links")
        converged = step == settings.max_steps
        if step and not converged:
            sparse_links = _exclude_intra_cluster_links(
                links, dense_nodes.withColumn("crowd", F.lit(0))
            )
            (converged,) = sparse_links.agg(
                F.count_if("fresh") <= settings.min_gain * F.count("*")
            ).first()
        if converged:
            roots = component_roots(links.select("source", "target"))
            dense_with_roots = dense_nodes.join(roots, "node", "left")
            clusters = materialise(
                dense_with_roots.selectExpr("node", "nvl(root, node) AS crowd"),
                "crowds",
            )
            counts = materialise(
                _link_counts(distinct_vectors, links, clusters, settings), "counts"
            )
            recall = _estimate_recall(ground_truth, counts)
            if recall >= settings.min_recall or step == settings.max_steps:
                return links, roots, counts, recall
        knn_edges = _materialise_pairs(
            _top_k_edges(
                _union_with_previous(candidates, knn_edges),
                "source",
                "target",
                settings.neighbours,
            ),
            "lists",
        )
        candidates, dense_nodes = _nn_descent_step(nodes, knn_edges, links, settings)
        if converged:
            candidates = candidates.union(
                _candidate_edges(_assign_tree_leaves(nodes, settings, step), settings)
            )


def _link_counts(
    nodes: DataFrame, links: DataFrame, clusters: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Count the rows linked to each node (``others``): exactly within its dense cluster, and from ``links`` outside."""
    edges = _symmetrise_links(_exclude_intra_cluster_links(links, clusters))
    weighted_edges = lookup_join(
        edges,
        nodes.selectExpr("node AS target", "copies"),
        "target",
        spread_by="source",
    )
    counts = weighted_edges.selectExpr("source AS node", "copies AS others")
    if not clusters.isEmpty():
        members = clusters.join(nodes.drop("space"), "node")
        counts = counts.union(
            dense_cluster_link_counts(members, settings.threshold, settings.tile)
        )
    return counts.groupBy("node").agg(F.sum("others").alias("others"))


def near_duplicate_vectors(
    vectors: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> NearDuplicates:
    """Link same-label vectors (``vec_id``, ``embedding``, ``label``) whose cosine similarity reaches the threshold.

    Every link is computed in double precision, so there are no false positives. ``n_links`` counts a vector's direct
    links, ``component_id`` is the lowest id in its connected component, and the vector with that id is marked ``kept``.
    Identical vectors are deduplicated by a 64-bit hash before the search.

    A vector has no links if its label is null, or if it is null, empty or zero or has a null or non-finite element.
    Vectors of different lengths never link. Each input row produces one output row, and duplicate rows link with each
    other. A row with a null id links normally but is never kept. Empty input returns no rows and a recall of 1. Other
    columns are ignored, regardless of their names.
    """
    node = F.when(F.expr(_VALID_VECTOR_FILTER), F.xxhash64("label", "embedding")).alias(
        "node"
    )
    space = F.xxhash64("label", F.size("embedding")).alias("space")
    rows = vectors.select("vec_id", node, space, F.col("embedding").alias("vector"))
    by_vector = rows.filter("node IS NOT NULL").groupBy("node", "space", "vector")
    nodes = materialise(
        by_vector.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "vectors",
    )
    links, roots, counts, recall = _run_nn_descent(nodes.drop("first_id"), settings)
    if recall < settings.min_recall:
        warnings.warn(
            f"the neighbour search ended at a recall of {recall:.3f}", stacklevel=2
        )

    nodes_with_counts = nodes.join(counts, "node", "left")
    components = assign_component_ids(
        nodes_with_counts.selectExpr(
            "node", "first_id", "copies - 1 + nvl(others, 0) AS n_links"
        ),
        roots,
    )
    classes = (
        lookup_join(
            rows.select("vec_id", "node"), components, "node", spread_by="vec_id"
        )
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("nvl(vec_id = component_id, false)"))
    )
    for endpoint, id_col in (("source", "vec_id"), ("target", "other_id")):
        ids = nodes.select("node", "first_id").toDF(endpoint, id_col)
        links = links.join(ids, endpoint)
    return NearDuplicates(classes, links.select("vec_id", "other_id", "cosine"), recall)
