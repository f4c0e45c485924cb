"""Tests for the number of rows entering the join between the feeds. All tile and turnover data is synthetic."""

from gridlift.operators.feeds import DAY_GAME_KEY
from gridlift.operators.joins import lookup_join
from gridlift.plans import linking
from gridlift.sources.tables import create_small_df
from tests.support import get_physical_plan, collect_sorted_rows


def test_deduplicates_lookups_when_match_rules_yield_same_name(
    spark, monkeypatch, capsys
):
    titles = list(enumerate(["Gold Rush", "Golt Rush", "GOLD RUSH", None]))
    tiles = [
        (line_no, line_no % len(titles), "01/12/2021")
        for line_no in range(2 * len(titles))
    ]
    games = [(search_string_id, "Acme", title) for search_string_id, title in titles]
    tables = {
        "daily_tracking": create_small_df(
            spark, tiles, "line_no long, search_string_id long, track_date string"
        ),
        "games": create_small_df(
            spark, games, "search_string_id long, brand string, game string"
        ),
        "partner_brands": create_small_df(
            spark, [("Acme",), ("Idle",)], "brand string"
        ),
    }
    scores = [
        ("Gold Rush", 100, True),
        ("Golt Rush", 89, False),
        ("GOLD RUSH", 100, False),
    ]
    matches_df = create_small_df(
        spark, scores, "name string, score int, is_candidate boolean"
    )
    turnover_df = spark.sql(
        "SELECT DATE'2021-12-01' play_date, 'Gold Rush' game_group_name, 5D turnover"
    )
    join_calls = []

    def lookup_join_spy(facts, lookup, on, **kwargs):
        if on == DAY_GAME_KEY:
            join_calls.append((facts, kwargs.get("probe")))
        return lookup_join(facts, lookup, on, **kwargs)

    monkeypatch.setattr(linking, "read_tables", lambda *_: tables)
    monkeypatch.setattr(
        linking,
        "game_matches",
        lambda _: matches_df.selectExpr("*", "'Gold Rush' AS match_name"),
    )
    monkeypatch.setattr(linking, "takings_of", lambda _: turnover_df)
    monkeypatch.setattr(linking, "lookup_join", lookup_join_spy)
    rates = collect_sorted_rows(linking.match_rate_by_brand(spark, ""))
    assert rates == [("Acme", 8, 2, 4, 6, 4, 0.5), ("Idle", 0, 0, 0, 0, 0, None)]
    ((facts_df, probe_df),) = join_calls
    assert dict(facts_df.groupBy("game").count().collect()) == {
        "Gold Rush": 3,
        "Golt Rush": 1,
        "GOLD RUSH": 1,
        None: 1,
    }
    plan = get_physical_plan(probe_df, capsys)
    assert plan.index("HashAggregate") < plan.index("Sample")
