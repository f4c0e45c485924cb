"""Test the Jaccard similarity join on shingles against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from gridlift.llm import jaccard, jobs, skipping
from gridlift.llm.jaccard import drop_near_duplicates, similar_pairs, similarity_classes
from gridlift.operators import joins
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    assert_passed_through,
    documents,
    find_component_ids,
    generate_text,
    words,
)
from tests.support import assert_same_rows


def compute_shingles_and_edges(rows, width, percent):
    """Return each row's shingle set, and the overlap and Jaccard similarity of similar pairs, keyed by row indices."""
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
            }
        )
    return shingle_sets, {
        (i, j): (overlap, overlap / (len(a) + len(b) - overlap))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    }


def brute_force_clusters(rows, width, percent):
    shingle_sets, edges = compute_shingles_and_edges(rows, width, percent)
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, map(len, shingle_sets), find_component_ids(ids, edges)))


def generate_near_duplicates(rng):
    """Generate texts by editing earlier ones, so many pairs are near the threshold and form transitive chains."""
    texts = [words(rng.randrange(20, 120), seed) for seed in range(12)]
    for _ in range(400):
        edited = list(rng.choice(texts))
        for _ in range(rng.randrange(1, 4)):
            pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[max(0, pos - rng.randrange(4)) : pos] = words(
                rng.randrange(4), rng.random()
            )
        texts.append(edited)
    shared_prefix = words(40, "passage")
    texts += [
        shared_prefix + words(rng.randrange(3, 25), -seed) for seed in range(1, 60)
    ]
    texts += [words(200, "slide")[start : start + 60] for start in range(0, 140, 7)]
    return [" ".join(text) for text in texts]


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    boundary_words = words(8, "tie")
    texts = [
        *generate_near_duplicates(rng),
        " ".join(boundary_words),
        " ".join(boundary_words[:7]),
        "Two Words",
        "two\twords",
        "two",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (-5, f"{LONG_TEXT} and more"),
        (None, texts[0]),
        (9007, texts[1]),
    ]
    assert_same_rows(
        similarity_classes(documents(spark, rows)).collect(),
        brute_force_clusters(rows, 5, 75),
    )


@pytest.mark.parametrize("width, percent", [(1, 60), (2, 85)])
def test_clusters_are_unchanged_by_tiling_and_extra_election_rounds(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(skipping, "TILE_ROWS", 9)
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    monkeypatch.setattr(jaccard, "CROWD", 2)
    monkeypatch.setattr(jaccard, "MAX_ELECTIONS", 2)
    rng = random.Random(width)
    overlapping_texts = [
        " ".join(words(rng.randrange(1, 14), seed, vocabulary=22))
        for seed in range(300)
    ]
    rows = list(enumerate(overlapping_texts + generate_near_duplicates(rng)))
    result_df = similarity_classes(documents(spark, rows), width, percent)
    assert_same_rows(result_df.collect(), brute_force_clusters(rows, width, percent))


def test_similar_pairs_lists_each_pair_of_distinct_sets_once_with_similarity(spark):
    texts = generate_near_duplicates(random.Random(3))
    rows = list(
        enumerate([*texts, texts[0].upper(), *(text for _, text in EDGE_CASE_ROWS)])
    )
    result, (shingle_sets, edges) = similar_pairs(
        documents(spark, rows)
    ), compute_shingles_and_edges(rows, 5, 75)
    set_ids = dict(result.members.select("doc_id", "set_id").collect())
    assert [set_ids[doc_id] is None for doc_id, _ in rows] == [
        not shingles for shingles in shingle_sets
    ]
    expected = {
        (*sorted((set_ids[a], set_ids[b])), *metrics)
        for (a, b), metrics in edges.items()
        if shingle_sets[a] != shingle_sets[b]
    }
    assert len(expected) > len(rows)
    assert_same_rows(result.pairs.collect(), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(100, 1)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (3, text),
            (1, f"{text} end"),
            (2, text.upper()),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        {*EDGE_CASE_ROWS, (1, f"{text} end")},
    )
    assert_passed_through(deduplicated_df)


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_reference_sql(jobs.shingle_classes, spark, small_dir)
