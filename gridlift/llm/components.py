"""Connected components of a similarity graph: contract each partition locally, then merge by star contraction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlift.operators.components import contract_to_stars
from gridlift.operators.joins import lookup_join
from gridlift.sources.storage import materialise

# Number of edges that a task contracts at a time.
TASK_LINKS = 1_000_000


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the edges with one edge from each non-root node to the minimum node of its local component."""
    edges = pa.concat_batches(batches)
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while (is_unmerged := parents[endpoints[0]] != parents[endpoints[1]]).any():
        endpoints = parents[endpoints[:, is_unmerged]]
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_child], "low": nodes[parents[is_child]]})


def _contract_edges(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's minimum node, ``root``, given materialised pairs of bigints."""
    limit = TASK_LINKS
    partitioned = edges.repartition(max(1, math.ceil(edges.count() / limit)))
    contracted = partitioned.mapInArrow(
        lambda batches: _contract_edges(batches, limit), "high bigint, low bigint"
    )
    return contract_to_stars(materialise(contracted, "links")).toDF("node", "root")


def assign_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component_id``: the minimum ``first_id`` among nodes with the same root."""
    joined = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    nodes_with_roots = materialise(joined, "components")
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(
        nodes_with_roots, component_ids, "root", "inner", spread_by="node"
    ).drop("root", "first_id")
