"""Test suffix automaton decontamination against a brute-force n-gram search. Benchmark items are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlift.llm import jobs
from gridlift.llm.automaton import SuffixAutomaton
from gridlift.llm.decontamination import decontaminate, find_contamination
from gridlift.sources.tables import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    assert_passed_through,
    documents,
    generate_text,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=12).map(bytes)


@settings(max_examples=500, deadline=None)
@given(st.lists(SEQUENCES, max_size=5), SEQUENCES)
def test_automaton_finds_longest_match_at_each_position(items, text):
    match_lengths = [length for _, length in SuffixAutomaton(items, 4).matches(text)]
    suffixes_by_end = [
        [text[start:end] for start in range(end)] for end in range(1, len(text) + 1)
    ]
    assert match_lengths == [
        max([0, *(len(s) for s in suffixes if any(s in item for item in items))])
        for suffixes in suffixes_by_end
    ]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = split_words(text)
        for start in range(max(len(tokens) - window + 1, min(len(tokens), 1))):
            item_ids_by_ngram.setdefault(
                tuple(tokens[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in rows:
        tokens = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)


@pytest.mark.parametrize("max_words", [1_000_000, 90])
def test_contamination_matches_brute_force_with_one_or_multiple_automata(
    spark, max_words
):
    rng = random.Random(0)

    def generate_random_text(num_words):
        return "".join(
            rng.choice("aBéÉ7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [(i % 25, generate_random_text(rng.randrange(3, 14))) for i in range(30)]
    items += [
        (40, None),
        (41, " ... "),
        (None, "twice over"),
        (42, LONG_TEXT[-90:]),
        (43, "solo"),
        (43, "solo"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_random_text(rng.randrange(90))) for doc_id in range(150)),
    ]
    rows += [
        (200, f"solo {generate_text(19, 0)}"),
        (201, f"solo {generate_text(20, 0)}"),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        create_small_df(spark, items, ITEMS_SCHEMA),
        window=5,
        max_words=max_words,
    )
    actual = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert_same_rows(actual, brute_force_search(rows, items, 5))
    assert_passed_through(result_df, replaced=["spans"])


def test_drops_contaminated_documents_and_removes_long_spans_from_the_rest(spark):
    item = generate_text(20, "item")
    prefix = "é😀 " + generate_text(600, 1)
    suffix = generate_text(600, 2)
    rows = [
        (1, f"{generate_text(50, 3)} {item}"),
        (2, f"{prefix}: {item.upper()}; {suffix} {item}"),
        (3, f"{suffix} short item"),
    ]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *rows])
    clean_df = decontaminate(
        docs_df, create_small_df(spark, [(1, item), (2, "short item")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(),
        [*EDGE_CASE_ROWS, (2, f"{prefix}: \n; {suffix} \n"), rows[2]],
    )
    assert_passed_through(clean_df)


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), create_small_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    assert decontaminate(
        documents(spark, EDGE_CASE_ROWS), create_small_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_reference_sql(jobs.contamination_report, spark, small_dir)
