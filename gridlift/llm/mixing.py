"""Mix a corpus to target weights by allocating a token budget over a hierarchy, such as domain, language and source.

Each node's budget is split among its children by weight. A child's shortfall is redistributed to its siblings, and
only propagates upwards once they are all exhausted. This module uses only the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlift.llm.tables import join_documents, row_key, with_running_total
from gridlift.operators.joins import lookup_join
from gridlift.sources.storage import materialise


class MixtureLevel(NamedTuple):
    """One level of the hierarchy: the column assigning documents to nodes, and node weights relative to siblings."""

    node: Column | str
    weights: Mapping[str, float] = {}
    other_weight: float = 1.0


class Mixture(NamedTuple):
    """The allocated token budgets and the documents sampled to fill them.

    ``budgets`` has one row per leaf: ``path``, ``documents``, ``tokens``, ``budget``.

    ``selection`` has one row per document and epoch: ``doc_id``, ``row_key``, ``path``, ``epoch``, ``draw`` (sort key
    within the epoch), ``tokens`` and ``tokens_taken``, which is less than ``tokens`` only for a leaf's last document.
    """

    budgets: DataFrame
    selection: DataFrame


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words as an approximation of the token count."""
    return F.regexp_count(text, F.lit(r"\S+"))


def _node_weight(level: MixtureLevel, node_name: Column) -> Column:
    weight_map = F.create_map(
        *(F.lit(item) for item in chain(*level.weights.items()))
    ).cast("map<string, double>")
    return F.coalesce(
        F.try_element_at(weight_map, node_name), F.lit(float(level.other_weight))
    )


def _allocate_budgets(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``allowance`` by ``weight`` into integer budgets, capped at each child's ``capacity``.

    Sorting by capacity-to-weight ratio puts the exhausted children first, so a single running sum finds them all.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    running_window, preceding_window = (
        ordered_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    remaining_budget = (
        F.col("allowance") - F.sum("capacity").over(running_window) + F.col("capacity")
    )
    remaining_weight = F.sum("weight").over(sibling_window) - F.coalesce(
        F.sum("weight").over(preceding_window), F.lit(0.0)
    )
    is_exhausted = F.col("dry")
    return (
        children.withColumn(
            "dry",
            F.col("capacity") * remaining_weight <= remaining_budget * F.col("weight"),
        )
        .withColumn(
            "rest",
            F.col("allowance")
            - F.sum(F.when(is_exhausted, F.col("capacity")).otherwise(0)).over(
                sibling_window
            ),
        )
        .withColumn(
            "reach",
            F.sum(F.when(is_exhausted, 0.0).otherwise(F.col("weight"))).over(
                running_window
            ),
        )
        .withColumn(
            "handed",
            F.round(
                F.col("rest")
                * F.try_divide("reach", F.max("reach").over(sibling_window))
            ),
        )
        .withColumn(
            "share",
            (F.col("handed") - F.lag("handed", 1, 0).over(ordered_window)).cast("long"),
        )
        .select(
            "path",
            F.when(is_exhausted, F.col("capacity"))
            .otherwise(F.least("capacity", "share"))
            .alias("budget"),
        )
    )


def _leaf_budgets(
    leaves: DataFrame,
    levels: list[MixtureLevel],
    total_budget: Column,
    max_epochs: float,
) -> DataFrame:
    """Sum capacities bottom-up and allocate budgets top-down. ``total_budget`` is an aggregate over ``leaves``."""
    weights = [
        _node_weight(level, F.col("path")[depth]) for depth, level in enumerate(levels)
    ]
    eligible_leaves = leaves.filter(F.array_min(F.array(*weights)) > 0)
    budgets = leaves.agg(total_budget.cast("long").alias("budget")).select(
        F.array().cast("array<string>"), "budget"
    )
    for depth, weight in enumerate(weights):
        nodes = eligible_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        capacities = nodes.agg(
            F.sum(F.floor(F.col("tokens") * max_epochs)).alias("capacity")
        )
        children = capacities.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        budgets = _allocate_budgets(
            children.join(budgets.toDF("parent", "allowance"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna({"budget": 0})


def _sample_to_budget(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Select documents epoch by epoch until each leaf's budget is filled. Only the final, partial epoch needs sorting.

    A leaf of ``n`` documents is split into ``sqrt(n)`` blocks, so no step sorts much more than ``sqrt(n)`` rows.
    """

    def random_sort_key(epoch_col: str) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch_col, "row_key"), 11)
            / 2.0**53
        )

    sampling_plan = budgets.filter("budget > 0").selectExpr(
        "path",
        "budget div tokens AS epochs",
        "budget % tokens AS rest",
        "ceil(sqrt(documents)) AS blocks",
    )
    with_sort_keys = lookup_join(
        token_counts, sampling_plan, "path", "inner", spread_by="row_key"
    ).withColumn("draw", random_sort_key("epochs"))
    with_blocks = with_sort_keys.withColumn(
        "block", F.floor(F.col("draw") * F.col("blocks"))
    )
    with_offsets = with_running_total(
        with_blocks, "path", "block", ["draw", "row_key"], "tokens"
    )
    selected_docs = with_offsets.withColumn(
        "uses", F.expr("epochs + if(before < rest, 1, 0)")
    ).filter("uses > 0")
    return selected_docs.withColumn(
        "epoch", F.expr("explode(sequence(0L, uses - 1))")
    ).select(
        "doc_id",
        "row_key",
        "path",
        "epoch",
        random_sort_key("epoch").alias("draw"),
        "tokens",
        F.expr(
            "if(epoch < epochs, tokens, least(tokens, rest - before)) AS tokens_taken"
        ),
    )


def build_mixture(
    docs: DataFrame,
    levels: list[MixtureLevel],
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    token_count: Column | None = None,
) -> Mixture:
    """Sample ``budget`` tokens (default: ``share`` times the corpus size) from documents (``doc_id``, ``text``).

    Each leaf is used at most ``max_epochs`` times; if the budget exceeds that capacity, all available tokens are taken.
    ``token_count`` gives the tokens per document and defaults to the word count. Sampling is deterministic for a given
    seed and set of rows.

    Null is a valid node name and gets ``other_weight``; a weight of 0 excludes a subtree. Documents without tokens
    (null or empty texts) are never selected, and long documents are counted in full. Rows are deduplicated by id, text
    and leaf. Empty input gives empty results. Other columns are ignored.
    """
    path = F.array(
        *(F.col(node) if isinstance(node, str) else node for node, *_ in levels)
    ).cast("array<string>")
    n_tokens = (word_count("text") if token_count is None else token_count).cast("long")
    doc_metadata = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        path.alias("path"),
        n_tokens.alias("tokens"),
    )
    doc_token_counts = materialise(doc_metadata.distinct(), "token-counts").filter(
        "tokens > 0"
    )
    leaves = doc_token_counts.groupBy("path").agg(
        F.count("*").alias("documents"), F.sum("tokens").alias("tokens")
    )
    total_budget = (
        F.round(F.sum("tokens") * share) if budget is None else F.max(F.lit(budget))
    )
    budgets = materialise(
        _leaf_budgets(materialise(leaves, "leaves"), levels, total_budget, max_epochs),
        "budgets",
    )
    return Mixture(budgets, _sample_to_budget(doc_token_counts, budgets, seed))


def selected_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the full, unchanged rows of ``docs`` that contribute any tokens to the mixture."""
    return join_documents(
        docs,
        row_key(),
        mixture.selection.filter("epoch = 0").select("row_key"),
        "left_semi",
    )
