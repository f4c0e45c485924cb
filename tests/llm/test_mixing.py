"""Test token budgets against hand-computed values, and document selection against its specification."""

from collections import Counter

import pytest

from gridlift.llm import jobs
from gridlift.llm.mixing import MixtureLevel, build_mixture, selected_documents
from gridlift.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, to_pandas

SCHEMA = "doc_id bigint, text string, domain string, lang string, source string"
LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
]
# Number of documents per leaf. Each document has ten tokens.
SUPPLY = {
    ("web", "en", "a"): 100,
    ("web", "en", "b"): 5,
    ("web", "de", "a"): 60,
    ("books", "en", "c"): 4,
    ("books", "de", "c"): 30,
    ("spam", "en", "a"): 50,
}


@pytest.fixture(scope="module")
def corpus(spark):
    leaves = [leaf for leaf, count in SUPPLY.items() for _ in range(count)]
    return create_small_df(
        spark,
        [
            (doc_id, generate_text(10, doc_id), *leaf)
            for doc_id, leaf in enumerate(leaves)
        ],
        SCHEMA,
    )


def get_leaf_budgets(mixture):
    budget_by_path = {tuple(row.path): row.budget for row in mixture.budgets.collect()}
    return [budget_by_path[leaf] for leaf in SUPPLY]


@pytest.mark.parametrize(
    "budget, max_epochs, expected",
    [
        (120, 1, [30, 30, 30, 20, 10, 0]),
        # The two small leaves' shortfall is reallocated to a sibling source and language; domain shares are unchanged.
        (1200, 1, [550, 50, 300, 40, 260, 0]),
        # Budget is reallocated to the web domain only after the books domain is exhausted.
        (1840, 1, [950, 50, 500, 40, 300, 0]),
        (1200, 2.5, [475, 125, 300, 100, 200, 0]),
        (10**9, 2, [2000, 100, 1200, 80, 600, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    corpus, budget, max_epochs, expected
):
    assert (
        get_leaf_budgets(build_mixture(corpus, LEVELS, budget, max_epochs=max_epochs))
        == expected
    )


def test_each_leaf_selects_a_prefix_of_its_seeded_epoch_order(corpus):
    mixture = build_mixture(corpus, LEVELS, 1207, max_epochs=2.5)
    assert collect_sorted_rows(
        build_mixture(corpus.repartition(5), LEVELS, 1207, max_epochs=2.5).selection
    ) == collect_sorted_rows(mixture.selection)
    candidates = to_pandas(
        build_mixture(corpus, LEVELS, 10**9, max_epochs=3).selection, "epoch", "draw"
    )
    selection = to_pandas(mixture.selection, "epoch", "draw")
    budgets = get_leaf_budgets(mixture)
    assert sum(budgets) == 1207
    for leaf, budget in zip(SUPPLY, budgets):
        leaf_selection, leaf_candidates = (
            pdf[pdf.path.map(tuple) == leaf] for pdf in (selection, candidates)
        )
        assert list(leaf_selection.doc_id) == list(
            leaf_candidates.doc_id[: len(leaf_selection)]
        )
        assert (
            leaf_selection.tokens_taken.sum() == budget
            and (leaf_selection.tokens_taken[:-1] == 10).all()
        )
    assert list(candidates.doc_id[candidates.epoch == 0]) != list(
        candidates.doc_id[candidates.epoch == 1]
    )
    assert set(
        to_pandas(
            build_mixture(corpus, LEVELS, 1207, max_epochs=2.5, seed=1).selection
        ).doc_id
    ) != set(selection.doc_id)


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        create_small_df(
            spark,
            [(*row, None, "en" if row[0] else None, None) for row in EDGE_CASE_ROWS],
            SCHEMA,
        )
    )
    mixture = build_mixture(docs_df, LEVELS)
    selection_counts = Counter(
        (row.doc_id, row.tokens_taken) for row in mixture.selection.collect()
    )
    assert selection_counts == Counter(
        [(9004, 60_000), (9005, 6), (9006, 7), (9007, 6), (9007, 7), (None, 8)]
    )
    selected_df = selected_documents(docs_df, mixture)
    assert selected_df.columns == docs_df.columns and selected_df.count() == 7
    assert_passed_through(selected_df)


def test_handles_empty_input(spark):
    mixture = build_mixture(create_small_df(spark, [], SCHEMA), LEVELS, budget=100)
    assert mixture.budgets.isEmpty() and mixture.selection.isEmpty()


def test_job_matches_domain_weights_without_python_udfs(spark, medium_dir, capsys):
    result_df = jobs.source_mixture(spark, medium_dir, share=0.5)
    tokens_by_domain = to_pandas(result_df).groupby("domain").tokens_taken.sum()
    assert dict(10 * tokens_by_domain / tokens_by_domain.sum()) == pytest.approx(
        jobs.DOMAIN_WEIGHTS, abs=1e-3
    )
    assert not any(
        operator in get_physical_plan(result_df, capsys)
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )
