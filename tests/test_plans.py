"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest

from gridlift.catalogue import discover_jobs
from gridlift.operators import sizing
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, small_dir, capsys, monkeypatch):
    """Return a function that gets a job's physical plan as if its input were large enough to use all cores."""
    monkeypatch.setattr(sizing, "_BYTES_PER_CORE", 0)
    return lambda name: get_physical_plan(
        discover_jobs()[name](spark, small_dir), capsys
    )


@pytest.mark.parametrize(
    "name", ["match_search_names_approx", "edit_distance_pairs", "grid_heatmap"]
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan, name):
    assert not re.search("Cartesian|NestedLoop", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "collapse_rare_games",
        "repeated_theme_rows",
        "zone_move_effect",
        "exact_name_link",
    ],
)
def test_hot_keys_are_partially_aggregated_before_shuffle(plan, name):
    physical_plan = plan(name)
    assert "Window" not in physical_plan and "partial_min" in physical_plan


def test_worst_errors_applies_group_limit_before_shuffle(plan):
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan("worst_errors"))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "LessThan(turnover,50.0)" in plan("low_turnover_rows")
    assert "ReadSchema: struct<track_date:string>" in plan("parse_feed_days")


def test_lookup_game_days_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan(
        "lookup_game_days"
    ) and "rangepartitioning" not in plan("lookup_game_days")
