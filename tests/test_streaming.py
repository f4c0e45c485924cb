"""Streams resume after a stop, take in later files, and count no row twice."""

import datetime
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridlift.sources.stages import StageError, Workspace
from gridlift.sources.tables import create_small_df
from gridlift.streaming import feeds, monitors, source, tables
from gridlift.streaming.tables import LogTable
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows

# Each job, and the table whose commit of the second batch is made to fail.
LAST_WRITTEN_TABLES = {
    feeds.upsert_performance: "rejected",
    feeds.refresh_name_matches: "best_matches",
    feeds.stream_brand_exposure: "exposure",
    feeds.stream_link_feeds: "links",
    monitors.stream_grid_turnover: "grid_turnover",
    monitors.stream_error_monitor: "daily_errors",
}


@pytest.fixture(scope="module")
def resumed(spark, small_dir, tmp_path_factory):
    """Every job stopped and run again, all at the same time."""
    write_json = tables.write_json
    folders = {
        job: tmp_path_factory.mktemp(job.__name__) for job in LAST_WRITTEN_TABLES
    }
    failing = {
        f"{folders[job]}/{table}/batch=1/_commit.json"
        for job, table in LAST_WRITTEN_TABLES.items()
    }

    def stop_once(session, path, content):
        if path in failing:
            failing.remove(path)
            raise OSError("stopped on purpose")
        write_json(session, path, content)

    def stop_and_resume(job):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(spark, small_dir, folders[job])
        return job(spark, small_dir, folders[job]), folders[job]

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(LAST_WRITTEN_TABLES)
    ) as pool:
        patch.setattr(tables, "write_json", stop_once)
        return {job: pool.submit(stop_and_resume, job) for job in LAST_WRITTEN_TABLES}


def count_parquet_rows(folder):
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


def test_a_replayed_batch_changes_nothing_and_other_keys_are_left_alone(
    spark, tmp_path
):
    def append(batch, rows):
        table = LogTable(
            Workspace(spark, tmp_path),
            "sums",
            "key int, total bigint",
            partial(tables.add_up, ["key"]),
        )
        table.append(batch, create_small_df(spark, rows, table.schema))
        return collect_sorted_rows(table.read())

    append(0, [(1, 10), (2, 20)])
    assert (
        append(1, [(2, 5)])
        == append(1, [(2, 5)])
        == append(2, [])
        == [(1, 10), (2, 25)]
    )
    assert count_parquet_rows(tmp_path / "sums" / "batch=1") == 1


def test_twenty_batches_with_late_rows_write_a_small_multiple_of_their_input(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(source, "BATCHES", 20)
    assert_matches_sql(
        feeds.upsert_performance(spark, small_dir, tmp_path),
        small_dir,
        "upsert_performance",
    )
    assert len(list((tmp_path / "takings").glob("batch=*"))) == 20
    assert count_parquet_rows(tmp_path / "takings") < 3 * count_parquet_rows(
        tmp_path / "landing"
    )
    assert (
        len(LogTable(Workspace(spark, tmp_path), "takings", "line_no bigint").runs())
        <= 2 * tables.FAN_IN
    )


def test_a_batch_asks_the_stored_table_only_for_its_days_and_keys(
    spark, tmp_path, capsys
):
    table = LogTable(Workspace(spark, tmp_path), "seen", "play_date date, key bigint")
    day = datetime.date(2022, 1, 3)
    table.append(
        0,
        create_small_df(
            spark, [(day, 1), (day, 5), (day, 9), (day.replace(day=4), 5)], table.schema
        ),
    )
    nearby = table.read(
        tables.build_range_filter(
            create_small_df(spark, [(day, 4), (day, 6)], table.schema), "key"
        )
    )
    assert collect_sorted_rows(nearby) == [
        (day, 5)
    ] and "EqualTo(play_date,2022-01-03)" in get_physical_plan(nearby, capsys)


def test_rows_added_to_a_one_file_table_are_taken_in_and_changed_rows_are_refused(
    spark, small_dir, tmp_path
):
    history = pq.read_table(f"{small_dir}/position_history.parquet")
    path = tmp_path / "position_history.parquet"
    for rows in (history[:300], pa.concat_tables([history, history[:5]])):
        pq.write_table(rows, path)
        result = monitors.stream_grid_turnover(spark, tmp_path, tmp_path / "out")
        assert_matches_sql(result, tmp_path, "stream_grid_turnover")
    pq.write_table(history[1:], path)
    with pytest.raises(StageError, match="have changed"):
        monitors.stream_grid_turnover(spark, tmp_path, tmp_path / "out")


def test_a_lower_line_that_arrives_in_a_later_run_withdraws_a_link(
    spark, small_dir, tmp_path
):
    def deliver(table, name, **row):
        folder = tmp_path / "in" / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist([row], pq.read_schema(f"{small_dir}/{table}.parquet")),
            folder / f"{name}.parquet",
        )

    def links():
        return collect_sorted_rows(
            feeds.stream_link_feeds(spark, tmp_path / "in", tmp_path / "out")
        )

    deliver(
        "games",
        "all",
        search_string_id=1,
        search_name_id=1,
        game="Comet",
        brand="Maker",
    )
    deliver("partner_brands", "all", brand="Maker")
    deliver("performance_metadata", "all", game_group_id=5, game_group_name="Comet")
    deliver(
        "daily_tracking",
        "first",
        line_no=1,
        tracking_id=1,
        track_date="3/1/22",
        search_string_id=1,
    )
    deliver(
        "performance_daily",
        "first",
        line_no=20,
        begin_time="2022-01-03",
        game_group_id=5,
        turnover=9.0,
    )
    assert links() == [
        (1, 20, datetime.date(2022, 1, 3), "Comet", None, None, None, 9.0)
    ]
    deliver(
        "performance_daily",
        "late",
        line_no=10,
        begin_time="03/01/2022",
        game_group_id=5,
    )
    assert links() == []
    assert (
        count_parquet_rows(tmp_path / "out" / "links")
        == count_parquet_rows(tmp_path / "out" / "tiles")
        == 1
    )
