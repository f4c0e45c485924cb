"""Test that prefiltering avoids unnecessary work in inner joins whose lookup table is too large to broadcast."""

from gridlift.operators import feeds, joins
from gridlift.sources.tables import create_small_df
from tests.support import get_physical_plan


def test_prefilter_drops_only_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "_needs_no_care", lambda facts, lookup: False)
    facts_df = create_small_df(
        spark, enumerate([1, 1, 2, 3, None]), "line_no int, key int"
    )
    lookup_df = create_small_df(
        spark, [(1, "a"), (1, "b"), (3, None), (None, "c")], "key int, name string"
    )
    filtered_df = joins.prefilter_for_join(facts_df, lookup_df, "key")
    assert sorted(row.line_no for row in filtered_df.collect()) == [0, 1, 3]
    assert sorted(filtered_df.join(lookup_df, "key").collect()) == sorted(
        facts_df.join(lookup_df, "key").collect()
    )


def test_prefilter_reduces_rows_when_join_keys_cannot_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "will_be_broadcast", lambda df: False)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 32, raising=False)
    facts_df = spark.range(6000).selectExpr(
        "id AS line_no", "nullif(id % 3000 - 1500, 0) AS key"
    )
    lookup_df = spark.range(600).selectExpr(
        "nullif(id % 300 * 10 - 1500, 0) AS key", "id AS name"
    )
    filtered_df = joins.prefilter_for_join(facts_df, lookup_df, "key")
    assert 598 <= filtered_df.count() < 2000
    assert sorted(filtered_df.join(lookup_df, "key").collect()) == sorted(
        facts_df.join(lookup_df, "key").collect()
    )


def test_tracking_join_parses_dates_once_and_only_for_given_games(spark, capsys):
    tracking_df = spark.range(1, 9).selectExpr(
        "id line_no", "id % 2 search_string_id", "id || '/1/22' track_date"
    )
    games_df = create_small_df(
        spark, [(1, "Gems")], "search_string_id bigint, game string"
    )
    date_expr = "date_add(DATE '2022-01-01', int(id)) AS play_date"
    linked_df = feeds.join_tracking_to_performance(
        tracking_df,
        games_df,
        spark.range(4).selectExpr("id AS line_no", date_expr, "'Gems' AS game"),
    )
    assert (
        sum(
            "RLIKE" in line
            for line in get_physical_plan(linked_df, capsys).splitlines()
        )
        == 1
    )
    assert sorted(linked_df.select("line_no", "performance_line_no").collect()) == [
        (1, 0),
        (3, 2),
    ]
