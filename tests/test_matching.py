"""Test name scoring, similarity joins, edit distances and clustering against brute force, using synthetic typos."""

import os
import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from gridlift.operators import joins
from gridlift.operators.components import clusters_by_shared_key
from gridlift.operators.edit_distance import edit_distance_join
from gridlift.plans.linking import match_game_names, match_search_names_approx
from gridlift.sources.tables import read_table, create_small_df
from tests.awkward import EDGE_CASE_NAMES
from tests.support import collect_sorted_rows


def normalise(name):
    return re.sub(r"\W", " ", name.encode("ascii", "ignore").decode()).lower().strip()


def reference_ratio(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[-1]))
    return round(Fraction(200 * row[-1], len(a) + len(b))) if a and b else 0


def reference_score(a, b):
    short, long = sorted((a, b), key=len)
    if 2 * len(long) < 3 * len(short):
        tokens_a = set(a.split())
        tokens_b = set(b.split())
        phrases = [
            " ".join(sorted(tokens_a & tokens_b) + sorted(rest))
            for rest in (set(), tokens_a - tokens_b, tokens_b - tokens_a)
        ]
        pairs = [
            *combinations(phrases, 2),
            (" ".join(sorted(a.split())), " ".join(sorted(b.split()))),
        ]
        weight = Fraction("0.95")
    else:
        pairs = [
            (short, long[start : start + len(short)])
            for start in range(len(long) - len(short) + 1)
        ]
        weight = Fraction("0.6" if len(long) > 8 * len(short) else "0.9")
    return round(
        max(
            reference_ratio(a, b),
            weight * max(reference_ratio(*pair) for pair in pairs),
        )
    )


def reference_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def misspell(name, rng, alphabet="abcdefghilmnorstu   -é"):
    words = name.split()
    mutation = rng.randrange(6)
    if mutation == 0:
        name = " ".join(rng.sample(words, len(words)))
    elif mutation == 1:
        name = " ".join(
            [*words, rng.choice([*words, "ii", "mobile", "the daily jackpot edition"])]
        )
    elif mutation == 2:
        name = (
            "x" * rng.randrange(len(name) + 1)
            + name
            + "y" * rng.randrange(len(name) + 1)
        )
    letters = list(name)
    for _ in range(rng.randrange(2 + len(name) // 6)):
        pos = rng.randrange(len(letters) + 1)
        letters[pos : pos + rng.randrange(2)] = rng.choice(["", rng.choice(alphabet)])
    return "".join(letters)


def generate_names(seed):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(1, 9)))
        for _ in range(90)
    ]
    titles = [
        " ".join(rng.sample(words, rng.choice([1, 1, 2, 2, 3, 4, 7])))
        for _ in range(130)
    ]
    return [
        [misspell(title, rng) for title in titles * copies] + EDGE_CASE_NAMES + [None]
        for copies in (3, 1)
    ]


def column(spark, name, values):
    return create_small_df(spark, [(value,) for value in values], f"{name} string")


@pytest.mark.parametrize("edits, tile_rows", [(2, 3), (1, joins.TILE_ROWS)])
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, edits, tile_rows):
    monkeypatch.setattr(joins, "TILE_ROWS", tile_rows)
    left, right = generate_names(4)
    candidates = (
        (a, b)
        for a in set(left) - {None}
        for b in set(right) - {None}
        if abs(len(a) - len(b)) <= edits
    )
    expected = [
        (a, b, distance)
        for a, b in candidates
        if (distance := reference_distance(a, b)) <= edits
    ]
    result_df = edit_distance_join(
        column(spark, "a", left), column(spark, "b", right), edits
    )
    assert sorted(collect_sorted_rows(result_df)) == sorted(expected)


def test_clustering_handles_long_chains_and_hot_keys(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    members = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    members += [(node, "hot") for node in range(1000, 1200)] + [
        (5, None),
        (6, None),
        (None, "hot"),
        (None, "link 3"),
    ]
    result_df = clusters_by_shared_key(
        create_small_df(spark, members, "node bigint, key string"), "node", "key"
    )
    expected = [
        (5, 5, 1),
        (6, 6, 1),
        *((n, 100, 60) for n in chain),
        *((n, 1000, 200) for n in range(1000, 1200)),
    ]
    assert sorted(collect_sorted_rows(result_df)) == sorted(expected)
