"""Probe posting lists whose entries are grouped into blocks by set size and sorted by position within each block.

A posting's ``limit`` is the size of the largest set it could still match, assuming its shingle is the first one the
two sets share. The limit decreases with position, so a probe scans only blocks within its size bounds and skips the
rest of each block at the first entry whose limit is too low (Wang et al. 2017).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlift.llm.texts import chunk_by_weight, concat_ranges, rebatch_by_key
from gridlift.operators.joins import lookup_join
from gridlift.operators.sizing import get_shuffle_partitions
from gridlift.sources.storage import materialise

# Target number of index entries, and of probes, per tile of a long posting list.
TILE_ROWS = 4096
_MAX_PAIRS_PER_BATCH = 1 << 19
_CANDIDATE_SCHEMA = "leader bigint, other bigint, other_leader bigint"


def _batched_index_pairs(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index ``i`` with ``counts[i]`` consecutive indices from ``starts[i]``, in batches of bounded size."""
    for chunk in chunk_by_weight(counts, _MAX_PAIRS_PER_BATCH):
        yield np.repeat(
            np.arange(chunk.start, chunk.stop), counts[chunk]
        ), concat_ranges(starts[chunk], counts[chunk])


def _probe_postings(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_key(batches, "tile"):
        set_id, leader, weight, size, limit, is_probe = (
            batch[name].to_numpy(zero_copy_only=False).astype(np.int64)
            for name in ("set_id", "leader", "weight", "size", "limit", "probing")
        )
        tile = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) << 32
        probes = np.flatnonzero(is_probe)
        entries = np.flatnonzero(is_probe == 0)
        entries = entries[np.lexsort((-limit[entries], tile[entries] + size[entries]))]
        block_keys, block_starts, block_ids = np.unique(
            tile[entries] + size[entries], True, True
        )
        entry_keys = (block_ids << 32) - limit[entries]

        start_block = np.searchsorted(
            block_keys, tile[probes] + (percent * size[probes] + 99) // 100
        )
        end_block = np.searchsorted(block_keys, tile[probes] + limit[probes], "right")
        for probe_idx, block_idx in _batched_index_pairs(
            start_block, np.maximum(end_block - start_block, 0)
        ):
            stops = np.searchsorted(
                entry_keys, (block_idx << 32) - size[probes[probe_idx]], "right"
            )
            for pair_idx, entry_idx in _batched_index_pairs(
                block_starts[block_idx], stops - block_starts[block_idx]
            ):
                probe = probes[probe_idx[pair_idx]]
                entry = entries[entry_idx]
                probe_ranks_higher = (
                    weight[probe] + (leader[probe] > leader[entry]) > weight[entry]
                )
                candidates = pa.table(
                    {
                        "leader": leader[probe],
                        "other": set_id[entry],
                        "other_leader": leader[entry],
                    }
                )
                yield from candidates.filter(probe_ranks_higher).group_by(
                    candidates.column_names, False
                ).aggregate([]).to_batches()


def leader_group_candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Find candidate sets (``other``, ``other_leader``) that may match a member of each ``leader``'s group.

    ``postings`` holds the set prefixes: ``shingle``, ``set_id``, ``size``, ``limit``, ``leader`` and ``weight`` (the
    group's member count). Each group probes a posting list once, using the loosest bounds of its members. The larger
    of two groups is the probe side, so a list's largest group is not indexed. Long lists are split into tiles.
    """
    group_bounds = postings.groupBy("shingle", "leader", "weight").agg(
        F.min("size").alias("size"),
        F.max("limit").alias("limit"),
        F.count("*").alias("members"),
    )
    probes = materialise(group_bounds, "probes")
    shingle_stats = probes.groupBy("shingle").agg(
        F.count("*").alias("probes"),
        F.sum("members").alias("members"),
        F.min("size").alias("smallest"),
        F.max(F.struct("weight", "leader", "members")).alias("top"),
    )
    shared_shingles = shingle_stats.filter("probes > 1").selectExpr(
        "shingle",
        "smallest",
        "top.leader AS top",
        f"ceil(probes / {TILE_ROWS}) AS across",
        f"ceil((members - top.members) / {TILE_ROWS}) AS down",
    )
    list_stats = materialise(shared_shingles, "lists")
    columns = ("shingle", "leader", "weight", "size", "limit")
    combined = probes.selectExpr(*columns, "leader AS set_id", "true AS probing")
    combined = combined.union(postings.selectExpr(*columns, "set_id", "false"))
    joined = lookup_join(combined, list_stats, "shingle", "inner", spread_by="set_id")
    tiled = (
        joined.filter("limit >= smallest AND (probing OR leader != top)")
        .selectExpr("*", "pmod(set_id, if(probing, across, down)) AS own")
        .selectExpr(
            "*", "explode(sequence(0L, if(probing, down, across) - 1)) AS facing"
        )
        .selectExpr(
            "xxhash64(shingle, if(probing, own, facing), if(probing, facing, own)) AS tile",
            *columns[1:],
            "set_id",
            "probing",
        )
    )
    partitioned = tiled.repartition(
        get_shuffle_partitions(postings.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        partial(_probe_postings, percent=percent), _CANDIDATE_SCHEMA
    ).distinct()
