"""An exact Jaccard self-join on word shingles that exploits relations between sets (Wang et al. 2017).

1. Identical sets are deduplicated, and sets with too many unique shingles to reach the threshold are pruned.
2. The remaining sets are sorted rarest shingle first and indexed by their prefixes.
3. A set that links with the most central set in its posting lists becomes a follower of that leader, and is stored
   as a diff of added and removed shingles.
4. Only leaders probe the index (see ``skipping``) and have their overlaps computed directly. A follower's overlap
   with each of its leader's candidates is derived from the leader's overlap, using only the diffs.

The cost of a group of near-duplicates therefore scales with the size of its diffs rather than its number of pairs.
Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridlift.llm.components import component_roots, assign_component_ids
from gridlift.llm.skipping import leader_group_candidates
from gridlift.llm.tables import join_documents, row_key, unique_column_name
from gridlift.llm.texts import (
    WHITE_SPACE,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from gridlift.operators.joins import (
    lookup_join,
    sample_for_skew,
    tiled_join,
    with_signature_counts,
)
from gridlift.sources.storage import materialise

# Leader election runs up to ``MAX_ELECTIONS`` rounds, as long as at least ``CROWD`` sets fail to link with the same
# chosen leader and each retry assigns at least ``CROWD`` sets. Both values only affect performance, not results: an
# unassigned set becomes its own leader.
CROWD = 256
MAX_ELECTIONS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A member's overlap with a candidate, derived from the leader's overlap with it and both diffs against the leader.
_DERIVED_OVERLAP = "overlap + size(array_intersect(added, extra)) - size(array_except(removed, missing))"


class SimilarPairs(NamedTuple):
    """``members`` has one row per document: ``doc_id``, ``n_shingles`` and the ``set_id`` shared by its duplicates.

    ``pairs`` has one row per link between distinct sets: ``set_id``, the higher ``other_set_id``, their ``overlap`` in
    shingles and their Jaccard ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def _shingle_hashes(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's sorted, distinct shingle hashes. Texts are zero-padded so a short text yields one shingle."""
    words = split_words(pc.ascii_lower(texts), WHITE_SPACE)
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.bounds[1:], width - 1), 0
    )
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        windows = (windows ^ windows >> 32) * _HASH_MULTIPLIER + padded[
            position : position + len(windows)
        ]

    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles = windows[
        concat_ranges(words.bounds[:-1] + (width - 1) * np.arange(len(texts)), counts)
    ].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_first)[offsets].astype(np.int32), shingles[is_first[:-1]]
    )


def _build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    shingles = map_texts(
        "text", pa.list_(pa.int64()), lambda: partial(_shingle_hashes, width=width)
    )
    shingled = docs.select(
        "doc_id", row_key().alias("row_key"), shingles.alias("shingles")
    )
    return shingled.selectExpr(
        "*", "xxhash64(shingles) AS set_id", "bigint(size(shingles)) AS size"
    )


def _unique_shingle_counts(sets: DataFrame, percent: int) -> DataFrame:
    """Return a lower bound on the number of shingles unique to each set.

    A set can be pruned once more than ``100 - percent`` percent of its shingles are unique, so it is enough to count
    within a slightly larger fraction of the hash range. If the bound is too weak, the set simply stays in the join.
    """
    max_hash = int(min(1.0, 0.05 + 1.2 * (100 - percent) / 100) * 2**64) - 2**63 - 1
    postings = sets.select("set_id", F.explode("shingles").alias("shingle")).filter(
        F.col("shingle") <= max_hash
    )
    set_id_ranges = postings.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
    )
    return (
        set_id_ranges.filter("set_id = last")
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )


def _rank_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Collect each set's ``shared`` shingles, rarest first, and score its centrality (``central``) by frequency."""
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared = lookup_join(
        postings,
        materialise(frequencies, "shingles"),
        "shingle",
        "inner",
        spread_by="set_id",
    )
    ranked = shared.groupBy("set_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle")))["shingle"].alias(
            "shared"
        ),
        (F.sum(F.log("holders")) / F.col("size")).cast("float").alias("central"),
    )
    return materialise(
        ranked.filter(f"100L * size(shared) >= {percent} * size"), "ranked"
    )


def _prefixes(ranked: DataFrame, percent: int) -> DataFrame:
    """Explode each set's prefix, which holds its first common shingle with any match. Unique shingles count first."""
    prefix_expr = (
        f"slice(shared, 1, int(size(shared) - ({percent} * size + 99) div 100 + 1))"
    )
    postings = ranked.selectExpr(
        "* EXCEPT (shared)",
        "size(shared) rest",
        f"posexplode({prefix_expr}) AS (position, shingle)",
    )
    limit_expr = f"(rest - position) * {100 + percent}L div {percent} - size AS limit"
    return postings.selectExpr("* EXCEPT (rest, position)", limit_expr)


def _similarity_condition(
    overlap: str, size: str, other_size: str, percent: int
) -> str:
    return f"{100 + percent}L * ({overlap}) >= {percent} * ({size} + {other_size})"


def _compare_to_leaders(
    pairs: DataFrame, member_col: str, ranked: DataFrame, percent: int
) -> DataFrame:
    """Diff each member against its ``leader``, adding ``size``, ``added``, ``removed``, ``overlap`` and ``linked``."""
    materialised_pairs = materialise(pairs, "pairs")
    members = ranked.selectExpr(f"set_id AS {member_col}", "size", "shared")
    leaders = ranked.selectExpr(
        "set_id AS leader", "size AS leader_size", "shared AS leading"
    )
    with_members = lookup_join(
        materialised_pairs, members, member_col, "inner", spread_by="leader"
    )
    with_leaders = lookup_join(
        with_members,
        leaders,
        "leader",
        "inner",
        spread_by=member_col,
        probe=sample_for_skew(materialised_pairs),
    )
    diffs = with_leaders.selectExpr(
        "*",
        "array_except(shared, leading) AS added",
        "array_except(leading, shared) AS removed",
    ).selectExpr("* EXCEPT (shared, leading)", "size(shared) - size(added) AS overlap")
    is_linked = _similarity_condition("overlap", "size", "leader_size", percent)
    return materialise(
        diffs.selectExpr("* EXCEPT (leader_size)", f"{is_linked} AS linked"), "overlaps"
    )


def _elect_leaders(ranked: DataFrame, percent: int) -> DataFrame:
    """Return the links from sets to their most central posting-list head that passes the positional filter."""
    unassigned, links = ranked, None
    for _ in range(MAX_ELECTIONS):
        postings = _prefixes(unassigned, percent)
        heads = postings.groupBy("shingle").agg(
            F.max(F.struct("central", "set_id", "size", "limit")).alias("head")
        )
        with_heads = lookup_join(
            postings, heads, "shingle", "inner", spread_by="set_id"
        )
        candidates = with_heads.filter("limit >= head.size AND head.limit >= size")
        chosen_leaders = (
            candidates.groupBy("set_id")
            .agg(F.max("head")["set_id"].alias("leader"))
            .filter("set_id != leader")
        )
        compared = _compare_to_leaders(chosen_leaders, "set_id", ranked, percent)
        links = (
            compared.filter("linked")
            if links is None
            else links.union(compared.filter("linked"))
        )
        unmatched = compared.filter("NOT linked")
        stalled = unassigned is not ranked and compared.filter("linked").count() < CROWD
        if (
            stalled
            or unmatched.groupBy("leader")
            .count()
            .filter(F.col("count") >= CROWD)
            .isEmpty()
        ):
            break
        retry_ids = unmatched.select("set_id").subtract(compared.select("leader"))
        unassigned = materialise(ranked.join(retry_ids, "set_id"), "ranked")
    return links


def _derived_links(
    members: DataFrame, candidates: DataFrame, percent: int, how: str
) -> DataFrame:
    """Join each leader's candidates to the group members they link with. The join key ``signature`` is the leader."""
    candidate_side = candidates.selectExpr(
        "leader AS signature",
        "other",
        "other_leader",
        "overlap",
        "size AS other_size",
        "added AS extra",
        "removed AS missing",
    )
    member_side = members.selectExpr(
        "leader AS signature", "set_id", "size", "added", "removed"
    )
    max_overlap = "overlap + least(size(added), size(extra)) - greatest(size(removed) - size(missing), 0)"
    condition = " AND ".join(
        _similarity_condition(overlap, "size", "other_size", percent)
        for overlap in (max_overlap, _DERIVED_OVERLAP)
    )
    return tiled_join(
        *with_signature_counts(candidate_side, member_side),
        ("other", "set_id"),
        F.expr(condition),
        how,
    )


def _build_leader_groups(
    ranked: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the followers, the leader-to-leader links found during election, and the leaders' index candidates."""
    elected = _elect_leaders(ranked, percent)
    leaders = elected.selectExpr("leader AS set_id").distinct()
    followers = materialise(elected.join(leaders, "set_id", "left_anti"), "followers")
    follower_counts = followers.groupBy("leader").agg(F.count("*").alias("weight"))
    with_leaders = ranked.join(followers.select("set_id", "leader"), "set_id", "left")
    with_leaders = with_leaders.withColumn("leader", F.coalesce("leader", "set_id"))
    members = materialise(
        lookup_join(with_leaders, follower_counts, "leader", spread_by="set_id").fillna(
            {"weight": 0}
        ),
        "families",
    )

    candidates = _compare_to_leaders(
        leader_group_candidates(_prefixes(members, percent), percent),
        "other",
        ranked,
        percent,
    )
    return (
        followers,
        elected.join(leaders, "set_id", "left_semi").select("leader", "set_id"),
        candidates,
    )


def _set_roots(ranked: DataFrame, percent: int) -> DataFrame:
    """Map sets (``node``) to their component's ``root``. Leader groups that are already linked aren't compared."""
    followers, leader_links, candidates = _build_leader_groups(ranked, percent)
    direct_links = (
        candidates.filter("linked").select("leader", "other_leader").union(leader_links)
    )
    linked_groups = materialise(
        direct_links.union(direct_links.select("other_leader", "leader")).distinct(),
        "links",
    )
    unresolved = lookup_join(
        candidates,
        linked_groups,
        ["leader", "other_leader"],
        "left_anti",
        spread_by="other",
    )
    derived_links = _derived_links(followers, unresolved, percent, "left_semi").select(
        "signature", "other_leader"
    )

    roots = component_roots(
        linked_groups.union(materialise(derived_links.distinct(), "links"))
    )
    follower_roots = lookup_join(
        followers.select("set_id", "leader"),
        roots.toDF("leader", "root"),
        "leader",
        spread_by="set_id",
    )
    return roots.union(follower_roots.selectExpr("set_id", "coalesce(root, leader)"))


def _set_pairs(ranked: DataFrame, percent: int) -> DataFrame:
    """Return each link once. A leader is a member with an empty diff, and its candidates include its own followers."""
    followers, _, candidates = _build_leader_groups(ranked, percent)
    empty_diff = F.array().cast("array<bigint>")
    leaders = ranked.join(followers, "set_id", "left_anti").select(
        "set_id", "set_id", "size", empty_diff, empty_diff
    )
    members = followers.select("leader", "set_id", "size", "added", "removed").union(
        leaders
    )
    follower_candidates = followers.selectExpr(
        "* EXCEPT (set_id)", "set_id AS other", "leader AS other_leader"
    )
    links = _derived_links(
        members, candidates.unionByName(follower_candidates), percent, "inner"
    )
    unique_links = links.filter(
        "signature != other_leader OR set_id = signature OR set_id < other"
    )
    return unique_links.withColumn(
        "overlap", F.expr(_DERIVED_OVERLAP).cast("long")
    ).selectExpr(
        "least(set_id, other) AS set_id",
        "greatest(set_id, other) AS other_set_id",
        "overlap",
        "overlap / (size + other_size - overlap) AS similarity",
    )


def _prepare_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row-to-set mapping, the distinct sets, and the sets left after pruning with their shingles ranked."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word at least, and the similarity is a percentage above 0"
        )
    doc_texts = docs.select("doc_id", "text")
    members = materialise(
        _build_shingle_sets(doc_texts, width).drop("shingles"), "sets"
    )
    by_set = members.filter("size > 0").groupBy("set_id", "size")
    distinct_sets = materialise(
        by_set.agg(
            F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key")
        ),
        "sets",
    )
    with_unique_counts = distinct_sets.join(
        _unique_shingle_counts(_build_shingle_sets(doc_texts, width), percent),
        "set_id",
        "left",
    )
    candidate_keys = with_unique_counts.filter(
        f"100 * (size - coalesce(private, 0)) >= {percent} * size"
    ).select("row_key")
    candidate_sets = _build_shingle_sets(
        join_documents(doc_texts, row_key(), candidate_keys, "left_semi"), width
    )
    ranked = _rank_shingles(
        materialise(
            candidate_sets.select("set_id", "size", "shingles").distinct(), "shingles"
        ),
        percent,
    )
    return members, distinct_sets, ranked


def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    members, distinct_sets, ranked = _prepare_sets(docs, width, percent)
    components = assign_component_ids(
        distinct_sets.selectExpr("set_id AS node", "first_id"),
        _set_roots(ranked, percent),
    )
    classes = lookup_join(
        members,
        components.toDF("set_id", "component_id"),
        "set_id",
        spread_by="row_key",
    )
    return classes.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "row_key",
    )


def similarity_classes(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingles have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A set holds the distinct ``width``-word shingles
    of the whole text, without truncation; a shorter text is a single shingle. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the lowest id in the connected component. The threshold is inclusive.

    A text that is null or has no words has an empty set and no links. Each input row produces one output row, so a
    duplicate id appears again with the class of that row's text. A row with a null id links normally but never
    supplies the ``component_id``. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    return _assign_components(docs, width, percent).drop("row_key")


def similar_pairs(docs: DataFrame, width: int = 5, percent: int = 75) -> SimilarPairs:
    """Return the links underlying ``similarity_classes`` with their exact similarity. The same edge cases apply.

    Duplicates share a set and aren't expanded into pairs, but every link between distinct sets is included. The output
    grows with the number of links, so prefer ``similarity_classes`` if only the groups are needed. A text without
    words has a null ``set_id``.
    """
    members, _, ranked = _prepare_sets(docs, width, percent)
    doc_sets = members.selectExpr(
        "doc_id", "size AS n_shingles", "if(size > 0, set_id, NULL) AS set_id"
    )
    return SimilarPairs(doc_sets, _set_pairs(ranked, percent))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Deduplicate documents, keeping the lowest-id row of each of the ``similarity_classes`` unchanged.

    Rows with the same id and text are reduced to one. If all ids in a class are null, each distinct text is kept.
    """
    classes = _assign_components(docs, width, percent).withColumn(
        "wins", F.expr("doc_id <=> component_id")
    )
    key_counts = classes.groupBy("row_key", "wins").count()
    duplicate_keys = materialise(
        key_counts.filter("NOT wins OR count > 1"), "duplicates"
    )
    unique_docs = join_documents(
        docs, row_key(), duplicate_keys.select("row_key"), "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("wins").select("row_key")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    exact_duplicates = join_documents(
        docs, row_key(), repeated_canonical_keys, "left_semi"
    ).withColumn(key_col, row_key())
    return unique_docs.union(exact_duplicates.dropDuplicates([key_col]).drop(key_col))
