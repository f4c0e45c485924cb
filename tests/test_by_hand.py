"""Tests for jobs on small synthetic tables with hand-calculated expected results."""

import datetime
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from gridlift.operators import assignment
from gridlift.operators.transport import solve_optimal_transport
from gridlift.plans import charts, linking
from gridlift.sources.schemas import TABLE_SCHEMAS, schema_of
from tests.support import assert_same_rows, collect_sorted_rows

DAY = datetime.date(2022, 1, 3)


def write_tables(folder, **tables):
    """Write Parquet tables, each given as a header followed by rows. Omitted columns are null; omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        header, *rows = tables.get(table, [""])
        records = [dict(zip(header.split(), row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema_of(table))),
            folder / f"{table}.parquet",
        )
    return folder


@pytest.fixture(scope="module")
def feeds_dir(spark, tmp_path_factory):
    titles = ["Comet", "Gold Rusj", "LANTERN", "Unheard Of", None, "Quiet"]
    metadata_rows = [
        (1, "Comet", "Maker"),
        (2, "Gold Rush", "Rival"),
        (3, "Lantern", "Maker"),
        (4, "Quiet", "Maker"),
    ]
    tiles = [
        *((search_string_id, "3/1/22") for search_string_id in (1, *range(1, 8))),
        (1, "4/1/22"),
        (1, "?"),
        (9, "3/1/22"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        partner_brands=["brand", ["Maker"], ["Idle"]],
        games=[
            "search_string_id game_id game brand",
            *(
                (search_string_id, 1, title, "Maker")
                for search_string_id, title in enumerate(titles, start=1)
            ),
            (7, None, "Tin Soldiers", "Newcomer Studio"),
        ],
        game_themes=["line_no game_id", (1, 1), (2, 1)],
        daily_tracking=[
            "line_no search_string_id track_date",
            *((line_no, *tile) for line_no, tile in enumerate(tiles, 1)),
        ],
        performance_metadata=[
            "game_group_id game_group_name game_provider_name",
            *metadata_rows,
            metadata_rows[0],
            (5, "Tin Soldier", "Newcomer Studios"),
        ],
        performance_daily=[
            "line_no game_group_id begin_time turnover",
            *(
                (
                    20 + group_id,
                    group_id,
                    "2022-01-03",
                    None if group_id == 4 else 10.0 * group_id,
                )
                for group_id in range(1, 7)
            ),
        ],
    )


def test_match_rates(spark, feeds_dir):
    assert collect_sorted_rows(linking.match_rate_by_brand(spark, feeds_dir)) == [
        ("Idle", 0, 0, 0, 0, 0, None),
        ("Maker", 9, 2, 3, 4, 6, 3 / 9),
    ]


def test_reasons_for_unmatched_tiles(spark, feeds_dir):
    reasons = dict(
        linking.unmatched_tracking(spark, feeds_dir)
        .select("line_no", "reason")
        .collect()
    )
    assert reasons.pop(4) == reasons.pop(5) == "unknown_name"
    assert reasons == {6: "no_name", 7: "no_turnover", 9: "day_missing", 10: "no_day"}


def test_join_audit(spark, feeds_dir):
    audits = {
        row[:3]: row[3:] for row in linking.join_audit(spark, feeds_dir).collect()
    }
    assert audits["daily_tracking", "games", "search_string_id"] == (
        11,
        1,
        11,
        7,
        0,
        True,
    )
    assert audits["daily_tracking", "games", "game_id"] == (11, 11, 11, 1, 1, True)
    assert audits["games", "game_themes", "game_id"] == (7, 1, 13, 1, 1, False)
    assert audits["performance_daily", "performance_metadata", "game_group_id"] == (
        6,
        1,
        7,
        5,
        1,
        False,
    )


def test_zone_move_effect(spark, tmp_path):
    history = [
        ("a", 1, 4, 10),
        ("a", 2, 5, 40),
        ("a", 2, 1, 99),
        ("a", 4, 5, 7),
        ("a", 5, None, 14),
    ]
    history += [("b", 1, 1, 30), ("b", 2, 8, 30), ("b", 3, 8, 0)]
    rows = [
        (row_id, game, DAY.replace(day=day), grid_row, 1, turnover)
        for row_id, (game, day, grid_row, turnover) in enumerate(history)
    ]
    data_dir = write_tables(
        tmp_path,
        position_history=["row_id game play_date grid_row grid_col turnover", *rows],
    )
    expected = [(1, 2, 2, 2, 20.0, 35.0, 2.0), (2, 4, 1, 1, 7.0, 14.0, 2.0)]
    assert_same_rows(charts.zone_move_effect(spark, data_dir).collect(), expected)


def test_box_stats(spark, tmp_path):
    rows = [(1, None, turnover) for turnover in (-1, 2, 3, 4, 8)] + [
        (None, 2, 1),
        (None, 2, 5),
        (None, 3, 6),
    ]
    data_dir = write_tables(
        tmp_path, position_history=["tile_no grid_row turnover", *rows]
    )
    assert collect_sorted_rows(charts.position_box_stats(spark, data_dir)) == [
        ("grid_row", 2, 2, 2.0, 3.0, 4.0, 1.0, 5.0, 0),
        ("grid_row", 3, 1, 6.0, 6.0, 6.0, 6.0, 6.0, 0),
        ("tile_no", 1, 5, 2.0, 3.0, 4.0, -1.0, 4.0, 1),
    ]


@pytest.mark.parametrize("size", [1, 2, 6])
def test_assignment_matches_brute_force_optimum(size):
    all_assignments = np.array(list(permutations(range(size))))
    rows = np.arange(size)
    for weights in np.random.default_rng(size).normal(0, 3, (200, size, size)).round():
        actual = assignment.solve_assignment(weights)
        assert (
            sorted(actual) == list(rows)
            and weights[rows, actual].sum()
            == weights[rows, all_assignments].sum(axis=1).max()
        )


def test_optimal_transport_matches_unit_assignment_objective():
    rng = np.random.default_rng(0)
    for weights in rng.normal(0, 3, (200, 7, 5)).round():
        rows = rng.integers(7, size=30)
        columns = rng.integers(5, size=30)
        supply = np.bincount(rows, minlength=7)
        demand = np.bincount(columns, minlength=5)
        transport_plan, unit_weights = (
            solve_optimal_transport(weights.__getitem__, supply, demand),
            weights[rows][:, columns],
        )
        flows = np.array(
            [
                [column_flows.get(row, 0) for column_flows in transport_plan]
                for row in range(7)
            ]
        )
        assert (
            flows.min() >= 0
            and (flows.sum(axis=1) == supply).all()
            and (flows.sum(axis=0) == demand).all()
        )
        assert (flows * weights).sum() == unit_weights[
            np.arange(30), assignment.solve_assignment(unit_weights)
        ].sum()
