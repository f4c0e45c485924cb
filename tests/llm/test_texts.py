"""Tests for the helpers shared by the operators."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlift.llm import components, tables
from gridlift.llm.texts import (
    WHITE_SPACE,
    WordCache,
    chunk_by_weight,
    split_words,
    rebatch_by_key,
)
from gridlift.sources.tables import create_small_df
from tests.llm.support import find_component_ids
from tests.support import get_physical_plan


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n😀"), min_size=1))
def test_split_words_matches_reference_regex(texts):
    result = split_words(pa.array(["skipped", *texts], pa.string())[1:], WHITE_SPACE)
    words = result.distinct.take(result.codes).to_pylist()
    expected = [re.findall(r"[^ \n]+", text or "") for text in texts]
    assert [
        words[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ] == expected


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_by_weight(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@pytest.mark.parametrize("max_bytes, computed", [(1000, "abc"), (0, "abcba")])
def test_word_cache_returns_correct_values_regardless_of_capacity(max_bytes, computed):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist())
        or pa.compute.utf8_upper(words),
        max_bytes,
    )
    for batch in ("ab", "cba"):
        assert cache(pa.array(list(batch), pa.large_string())).to_pylist() == list(
            batch.upper()
        )
    assert "".join(cache_misses) == computed


def test_rebatch_by_key_never_splits_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    actual = [
        (batch["key"].to_pylist(), bounds.tolist())
        for batch, bounds in rebatch_by_key(batches, "key")
    ]
    assert actual == [([1, 1, 1], [0, 3]), ([2, 2, 2, 3], [0, 3, 4]), ([4], [0, 1])]


@pytest.mark.parametrize("limit", [tables.BROADCAST_BYTES, 0])
def test_join_documents_broadcasts_only_below_threshold(
    spark, monkeypatch, capsys, limit
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = tables.join_documents(
        session.range(10), F.col("id"), session.range(3), "left_anti"
    )
    assert ("Broadcast" in get_physical_plan(joined_df, capsys)) == bool(
        limit
    ) and joined_df.count() == 7


@pytest.mark.parametrize("task_links", [components.TASK_LINKS, 100])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, monkeypatch, task_links
):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    rng = random.Random(0)
    edges = [(rng.randrange(500), rng.randrange(500)) for _ in range(280)] + [(7, 7)]
    roots = dict(
        components.component_roots(
            create_small_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert [roots.get(node, node) for node in range(500)] == find_component_ids(
        range(500), edges
    )
