"""Test operators on small handwritten datasets, including the code paths used above size thresholds."""

import datetime
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlift.functions.days import calendar_features, parse_date
from gridlift.functions.grid import grid_zone
from gridlift.functions.text import split_tags
from gridlift.operators import encode, evaluate, feeds, joins, ordering
from gridlift.operators.correlation import correlations
from gridlift.operators.relational import drop_columns, keep_first
from gridlift.operators.sizing import TooLargeError, collect_small
from gridlift.plans.linking import exact_name_link
from gridlift.sources.tables import SchemaError, create_small_df
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_PROBE", 1.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_parse_date_accepts_day_first_and_iso_formats(spark):
    dec_1 = datetime.date(2021, 12, 1)
    cases = {
        "01/12/21": dec_1,
        " 1/12/2021 ": dec_1,
        "2021-12-01": dec_1,
        "29/2/24": datetime.date(2024, 2, 29),
    }
    cases |= dict.fromkeys(
        [
            "12/31/2021",
            "29/2/23",
            "2021-12-1",
            "1/12/021",
            "1/12/21\n",
            "1/1/0000",
            "",
            None,
        ]
    )
    df = create_small_df(spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", parse_date("text")).collect()) == cases


def test_calendar_features_and_legacy_weekday(spark):
    df = create_small_df(spark, [(datetime.date(2021, 8, 31),)], "day date")
    assert tuple(df.select(*calendar_features("day").values()).first()) == (
        "2021",
        "August",
        "Tuesday",
    )
    assert (
        df.select(calendar_features("day", legacy_weekday=True)["weekday"]).first()[0]
        == "Wednesday"
    )


def test_zones_are_nested_squares(spark):
    cells = [
        (4, 4, 1),
        (4, 5, 2),
        (8, 8, 2),
        (9, 1, 3),
        (12, 12, 3),
        (13, 1, 4),
        (None, 1, 4),
    ]
    zones_df = create_small_df(
        spark, cells, "grid_row int, grid_col int, zone int"
    ).select("zone", grid_zone())
    assert all(expected == actual for expected, actual in zones_df.collect())


@pytest.mark.parametrize("kind, later", [("double", 1.0), ("string", "later")])
def test_keep_first_preserves_nulls(spark, kind, later):
    df = create_small_df(
        spark,
        [(1, 9, later), (1, 2, None), (None, 5, later), (None, 7, None)],
        f"k int, n int, v {kind}",
    )
    assert collect_sorted_rows(
        keep_first(df, ["k"], "n", F.count("*").alias("seen"))
    ) == [(1, 2, None, 2), (None, 5, later, 2)]


def test_drop_columns_raises_on_unknown_column(spark):
    with pytest.raises(SchemaError, match="typo"):
        drop_columns(spark.range(1), "typo")


def test_collect_small_raises_above_row_limit(spark):
    assert len(collect_small(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError):
        collect_small(spark.range(4), 3, "rows")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, capsys, how):
    facts_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    )
    lookup_df = create_small_df(
        spark,
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (99, "e")],
        "key int, label string",
    )
    salted_df = joins.lookup_join(facts_df, lookup_df, "key", how, spread_by="id")
    assert "_salt" in get_physical_plan(salted_df, capsys)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_skewed_key_gets_many_salt_buckets(spark, nothing_is_small):
    facts_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    ((_, num_salts),) = joins.hot_keys(facts_df, ["key"])
    assert num_salts >= 8


def test_aggregate_themes_excludes_unknown_games(spark):
    games_df = create_small_df(spark, [(1,), (None,)], "game_id bigint")
    rows = [
        (3, 1, "b"),
        (1, 1, "a"),
        (2, 1, None),
        (4, 1, ""),
        (5, 2, "x"),
        (6, None, "y"),
    ]
    themes_df = create_small_df(
        spark, rows, "line_no bigint, game_id bigint, theme string"
    )
    assert collect_sorted_rows(feeds.aggregate_themes(games_df, themes_df)) == [
        (1, "a,b,")
    ]


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_ranges):
    df = spark.range(1000).selectExpr("if(id % 3 = 0, 5, id % 11) AS day", "id")
    numbered_rows = ordering.number_rows(df, ["day", "id"], "row_no").collect()
    assert [row.row_no for row in numbered_rows] == list(range(1000))
    assert [row[1:] for row in numbered_rows] == sorted(
        row[1:] for row in numbered_rows
    )


def test_quantiles_are_exact_across_blocks(spark, many_ranges, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.normal(size=1001),
        "ties": rng.integers(0, 3, 500),
        "one": [4],
        "two": [1, 2],
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("one", None), (None, 1.0)]
    actual = ordering.exact_quantiles(
        create_small_df(spark, rows, "name string, x double"), ["name"], "x"
    ).collect()
    assert sorted(row.name for row in actual) == sorted(groups)
    for name, *quartiles in actual:
        assert quartiles == pytest.approx(
            np.quantile(groups[name], [0.25, 0.5, 0.75]), rel=1e-12
        )


def test_correlation_is_null_when_column_is_constant_on_complete_pairs(spark):
    df = spark.range(30, numPartitions=7).selectExpr(
        "if(id < 20, 0.1D, id) AS a", "if(id < 20, id, NULL) AS b"
    )
    assert collect_sorted_rows(correlations(df, [("a", "b")])) == [("a", "b", 20, None)]


def test_band_upper_bound_is_inclusive(spark):
    df = create_small_df(
        spark,
        [(y, 0.0) for y in (-1.0, 5000.0, 5000.01, 35000.0, 35000.01)],
        "y double, p double",
    )
    bands_df = evaluate.compute_mae_by_band(
        df, "y", "p", (5000, 10_000, 15_000, 25_000, 35_000)
    )
    assert [band.row_count for band in sorted(bands_df.collect())] == [2, 1, 0, 0, 1, 1]


def test_tags_differing_in_case_or_whitespace_get_separate_columns(spark):
    df = create_small_df(
        spark, enumerate(["a, b,a", None, "b,,B"]), "n int, tags string"
    ).withColumn("tags", split_tags("tags"))
    (encoded_df,) = encode.multi_hot_encode(
        df, "n", "tags", encode.fit_vocabulary(df, "tags"), "tag"
    )
    assert len({name.lower() for name in encoded_df.columns}) == 5
    assert collect_sorted_rows(encoded_df) == [
        (0, 1, 0, 1, 0),
        (1, 0, 0, 0, 0),
        (2, 0, 1, 0, 1),
    ]


@pytest.mark.parametrize("widest", [1, 100])
def test_large_vocabulary_join_fallback_gives_same_result(spark, monkeypatch, widest):
    monkeypatch.setattr(encode, "BLOCK_COLUMNS", widest)
    known_tokens = ["${spark.app.name}", "a", "it's"]
    df = create_small_df(
        spark,
        enumerate([[*known_tokens, "new"], [], ["a"]]),
        "n int, flags array<string>",
    )
    vocabulary_df = create_small_df(
        spark, [(token,) for token in known_tokens], "token string"
    )
    expected = [(0, known_tokens, ["new"]), (1, [], []), (2, ["a"], [])]
    assert (
        collect_sorted_rows(encode.split_by_vocabulary(df, "n", "flags", vocabulary_df))
        == expected
    )


def test_hot_key_detection_samples_file_scan(
    spark, awkward_dir, nothing_is_small, monkeypatch, capsys
):
    probes, original_hot_keys = {}, joins.hot_keys
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda probe, on: original_hot_keys(probes.setdefault(tuple(on), probe), on),
    )
    assert_matches_sql(
        exact_name_link(spark, awkward_dir), awkward_dir, "exact_name_link"
    )
    assert re.search(
        r"Sample .*\n[^\n]*FileScan",
        get_physical_plan(probes["play_date", "game"], capsys),
    )
