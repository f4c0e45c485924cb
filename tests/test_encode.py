"""Tests for the physical plan used to encode features on a large table."""

from gridlift.operators import joins
from gridlift.operators.encode import FeatureEncoder
from gridlift.sources.tables import read_table
from tests.support import get_physical_plan


def test_materialised_game_counts_are_broadcast_to_avoid_shuffle(
    spark, small_dir, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "_needs_no_care", lambda facts, lookup: False)
    history_df = read_table(spark, small_dir, "position_history")
    plan = get_physical_plan(
        FeatureEncoder.fit(history_df).transform(history_df, "row_id"), capsys
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
