"""Test the physical plan for finding unmatched tracking rows."""

from gridlift.plans.linking import unmatched_tracking
from tests.support import get_physical_plan


def test_unmatched_tracking_joins_materialised_performance_and_games(
    spark, small_dir, capsys
):
    plan = get_physical_plan(unmatched_tracking(spark, small_dir), capsys)
    assert plan.count("FileScan") == 3 and "begin_time" not in plan
