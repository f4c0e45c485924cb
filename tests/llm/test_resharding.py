"""Tests for min-cost flow against brute force, and for resharding by reading the shard files back."""

import random
import zlib
from itertools import product

import pandas as pd
import pytest

from gridlift.llm import jobs
from gridlift.llm.flow import Arc, min_cost_flow
from gridlift.llm.resharding import ShardLayout, plan_transfers, reshard
from tests.llm.support import EDGE_CASE_ROWS, assert_passed_through, documents
from tests.support import assert_same_rows, to_pandas


@pytest.mark.parametrize("seed", range(40))
def test_finds_maximum_flow_at_minimum_cost(seed):
    rng = random.Random(seed)
    pairs = [(0, 1), (0, 2), (1, 2), (2, 1), (1, 3), (2, 3), (1, 3)]
    arcs = [Arc(*pair, rng.randrange(3), rng.randrange(6)) for pair in pairs]

    def compute_net_inflow(flows, node):
        return sum(
            flow * ((arc.head == node) - (arc.tail == node))
            for arc, flow in zip(arcs, flows)
        )

    def compute_objective(flows):
        return compute_net_inflow(flows, 3), -sum(
            flow * arc.cost for arc, flow in zip(arcs, flows)
        )

    feasible_flows = [
        flows
        for flows in product(*(range(arc.capacity + 1) for arc in arcs))
        if compute_net_inflow(flows, 1) == compute_net_inflow(flows, 2) == 0
    ]
    actual = tuple(min_cost_flow(arcs, 0, 3))
    assert actual in feasible_flows and compute_objective(actual) == max(
        map(compute_objective, feasible_flows)
    )


def test_moves_only_excess_data_across_thousands_of_shards():
    rng = random.Random(0)
    sizes = {shard: rng.randrange(1000) for shard in range(3000)}
    capacities = [800] * 2000
    transfers = pd.DataFrame(plan_transfers(sizes, capacities))
    assert dict(transfers.groupby("source")["size"].sum()) == {
        shard: size for shard, size in sizes.items() if size
    }
    assert transfers.groupby("target")["size"].sum().max() <= 800
    surplus = sum(max(0, size - 800 * (shard < 2000)) for shard, size in sizes.items())
    assert transfers.query("source != target")["size"].sum() == surplus


def test_transfers_prefer_same_site_and_require_enough_capacity():
    sites = {0: "east", 1: "west", 2: "west", 3: "east"}
    assert plan_transfers({0: 20, 1: 20}, [10] * 4, sites) == [
        (0, 0, 10),
        (0, 3, 10),
        (1, 1, 10),
        (1, 2, 10),
    ]
    with pytest.raises(ValueError, match="can hold"):
        plan_transfers({0: 20}, [19])


def assert_contiguous_slots(pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


def test_reshard_reuses_files_with_no_outgoing_rows(spark, tmp_path):
    (tmp_path / "old shards").mkdir()
    for name, ids in {
        "a": range(600),
        "b": range(600, 900),
        "c": range(900, 1000),
    }.items():
        pd.DataFrame({"doc_id": ids, "text": "four"}).to_parquet(
            tmp_path / "old shards" / f"{name}.parquet"
        )
    old_layout = ShardLayout.of_table(spark.read.parquet(str(tmp_path / "old shards")))
    new_layout = reshard(spark, old_layout, [3, 3, 2, 2], str(tmp_path / "new"))
    assert new_layout.sizes() == {0: 6000, 1: 6000, 2: 4000, 3: 4000} and set(
        old_layout.files
    ) & set(new_layout.files) == set(old_layout.files[1:])
    before, after = (
        to_pandas(layout.read(spark), "doc_id") for layout in (old_layout, new_layout)
    )
    assert (
        list(after.doc_id) == list(range(1000))
        and (before.shard != after.shard).sum() == 300
    )
    assert_contiguous_slots(after)

    coalesced = to_pandas(
        reshard(
            spark,
            ShardLayout.load(spark, tmp_path / "new"),
            [1, 1],
            str(tmp_path / "two"),
        ).read(spark)
    )
    assert dict(coalesced.shard.value_counts()) == {0: 500, 1: 500}
    assert (
        coalesced.sort_values("doc_id").shard.to_numpy() != after.shard
    ).sum() == 400


def test_rebalance_preserves_edge_case_rows(spark):
    result_df = jobs.rebalance_shards(documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(result_df.select("doc_id", "text").collect(), EDGE_CASE_ROWS)
    assert_contiguous_slots(to_pandas(result_df))
    assert_passed_through(result_df, replaced=["shard", "slot"])


def test_empty_input_returns_empty_result(spark):
    assert jobs.rebalance_shards(documents(spark, [])).isEmpty()


def test_job_balances_forty_shards_to_within_one_document(spark, medium_dir):
    texts = (
        pd.read_parquet(f"{medium_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.str.encode("utf-8")
    )
    actual = to_pandas(jobs.document_shards(spark, medium_dir), "doc_id")
    assert list(actual["size"]) == list(texts.map(len) + 16) and list(
        actual.text_crc32
    ) == list(texts.map(zlib.crc32))
    shard_sizes = actual.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and (shard_sizes - shard_sizes.mean()).abs().max() <= actual["size"].max()
    )
    assert_contiguous_slots(actual)
