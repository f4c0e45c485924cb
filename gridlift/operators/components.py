"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter. No step
collects a node's neighbours; each only aggregates their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlift.operators.joins import lookup_join
from gridlift.sources.storage import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_df = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(edges, min_df, "low", spread_by="high").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_df = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = lookup_join(edges, min_df, "high", "inner", spread_by="low")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract materialised edges (``high > low``) until every node points directly to its component's minimum."""
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "edges")
    return edges


def clusters_by_shared_key(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Cluster nodes linked transitively by shared keys, returning ``node_col``, ``cluster_id`` and ``cluster_size``.

    The cluster ID is its smallest node ID. Null keys create no edges, and null nodes are dropped.
    """
    node_keys = materialise(
        df.select(node_col, key).dropna(subset=[node_col]).distinct(), "holdings"
    )
    keyed_df = node_keys.dropna()
    # Linking each node to the smallest node with the same key needs only one edge per (node, key) pair.
    roots = keyed_df.groupBy(key).agg(F.min(node_col).alias("low"))
    root_edges = lookup_join(keyed_df, roots, key, "inner", spread_by=node_col).select(
        F.col(node_col).alias("high"), "low"
    )
    edges = contract_to_stars(
        materialise(root_edges.filter("high > low").distinct(), "edges")
    )

    cluster_sizes = edges.groupBy(F.col("low").alias("cluster_id")).agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    nodes = (
        node_keys.select(node_col)
        .distinct()
        .join(edges.toDF(node_col, "low"), node_col, "left")
    )
    clustered_df = nodes.select(
        node_col, F.coalesce("low", node_col).alias("cluster_id")
    )
    result_df = lookup_join(
        clustered_df, cluster_sizes, "cluster_id", spread_by=node_col
    ).fillna({"cluster_size": 1})
    return result_df.select(node_col, "cluster_id", "cluster_size")
