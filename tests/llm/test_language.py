"""Test language identification against brute-force segmentation, and check its accuracy on held-out documents."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gridlift.llm import jobs
from gridlift.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from gridlift.llm.lattice import Lattice, Vocabulary
from gridlift.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, assert_passed_through, documents
from tests.support import collect_sorted_rows, to_pandas

PIECES = [
    b"a",
    b"b",
    b" ",
    b"ab",
    b"ba",
    b" a",
    b"abab",
    b" abb",
    "é".encode(),
    b"\xc3",
    b"\xa9",
]
WORDS = ["a", "abab", "abbaéab", "bbababab"]


def segmentations(word_bytes):
    if not word_bytes:
        return [[]]
    prefix_ids = [
        piece_id
        for piece_id, piece in enumerate(PIECES)
        if word_bytes.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(word_bytes[len(PIECES[piece_id]) :])
    ]


def test_lattice_likelihoods_and_expected_counts_match_brute_force():
    vocabulary = Vocabulary(PIECES)
    weights = np.array([1, 2, 3, 4])
    probs = np.random.default_rng(0).dirichlet(np.ones(vocabulary.size), 2).T
    log_probs = np.vstack([np.log(probs), [[-np.inf] * 2]])
    lattice = Lattice(vocabulary, pa.array(WORDS))
    expected_log_likelihoods = []
    expected_counts = np.zeros(vocabulary.size)
    for word, weight in zip(WORDS, weights):
        paths = segmentations(f" {word}".encode())
        likelihood = sum(probs[path].prod(axis=0) for path in paths)
        expected_log_likelihoods.append(np.log(likelihood))
        for path in paths:
            np.add.at(
                expected_counts, path, weight * probs[path, 0].prod() / likelihood[0]
            )
    assert lattice.log_likelihoods(log_probs) == pytest.approx(
        np.array(expected_log_likelihoods)
    )
    assert lattice.expected_counts(log_probs[:, 0], weights) == pytest.approx(
        expected_counts
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    ground_truth = pd.read_parquet(f"{medium_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )
    predictions = to_pandas(jobs.document_languages(spark, medium_dir), "doc_id")
    assert (
        0.25 < predictions.held_out.mean() < 0.4
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == ground_truth.lang)[
        predictions.held_out
    ].mean() >= 0.98
    ground_truth.assign(
        lang=ground_truth.lang.mask(predictions.held_out, "xx")
    ).to_parquet(tmp_path / "documents.parquet")
    pd.testing.assert_frame_equal(
        to_pandas(jobs.document_languages(spark, tmp_path), "doc_id"),
        predictions,
        atol=1e-4,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("x", "aa aaa a"),
        ("x", "aa aaa a"),
        ("y", "bb bbb b"),
        ("twin", "bb bbb b"),
        (None, "ab"),
        ("z", None),
    ]
    return fit_language_model(
        create_small_df(spark, [*rows, ("digits", "123")], "lang string, text string"),
        Vocabulary(PIECES),
    )


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = "aaa " * 1000 + "bbb " * 3000
    rows = [
        *EDGE_CASE_ROWS,
        (1, "AAA, a!"),
        (2, "bbb"),
        (3, mixed_language_text),
        (4, "12 34 … 😀"),
        (5, "a" * 20_000),
    ]
    result_df = identify_languages(documents(spark, rows), model)
    actual = result_df.select("doc_id", "lang_pred", "score").collect()
    predictions = {doc_id: (language, score) for doc_id, language, score in actual}
    assert model.languages == ["twin", "x", "y"]
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(predictions[doc_id] == ("und", 0.0) for doc_id in (9001, 9002, 9003, 4))
    assert predictions[1][0] == predictions[5][0] == "x" and all(
        math.isfinite(row.score) for row in actual
    )
    assert (
        predictions[2] == ("twin", pytest.approx(0.5, abs=0.01))
        and predictions[3][0] == "twin"
    )
    assert_passed_through(result_df, replaced=["score"])


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, model):
    docs_df = documents(spark, [(1, "aaa"), (2, "bbb"), (3, None)])
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, ["x"])
    ) == collect_sorted_rows(docs_df.where("doc_id = 1"))


def test_unseen_script_scores_zero_and_is_filtered_out(spark, model):
    docs_df = documents(
        spark,
        [
            (1, "这是 一个 句子 " * 50),
            (2, "это просто текст aaa"),
            (3, "aaa aaa aaa я"),
        ],
    )
    scores = dict(
        identify_languages(docs_df, model).select("doc_id", "score").collect()
    )
    assert model.alphabet == "ab" and scores == pytest.approx(
        {1: 0, 2: 3 / 17, 3: 0.9}, abs=0.01
    )
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [3]


def test_handles_empty_inputs(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = fit_language_model(
        create_small_df(spark, [], "lang string, text string"),
        Vocabulary(PIECES),
        passes=1,
    )
    assert (
        identify_languages(documents(spark, [(1, "aaa")]), empty_model).first()[
            "lang_pred"
        ]
        == "und"
    )
