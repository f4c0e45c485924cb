"""Tests for each pipeline stage on the previous stage's output, using the sample corpus plus injected cases."""

import shutil

import pandas as pd
import pytest

import corpus_pipeline
from gridlift.sources.storage import materialise
from gridlift.sources.tables import create_small_df
from tests.llm.support import assert_passed_through, with_conflicting_columns
from tests.llm.test_decontamination import brute_force_search
from tests.llm.test_jaccard import brute_force_clusters
from tests.support import to_pandas


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    sample_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    english_words = (
        to_pandas(sample_df.where("lang = 'en'"), "n_chars").text.iloc[-1].split()
    )
    benchmark_text = pd.read_parquet(f"{small_dir}/benchmark.parquet").text[0]
    base_texts = [" ".join(english_words[::-step]) for step in (1, 2, 3, 5, 40)]
    texts = [
        None,
        "",
        "12 34",
        base_texts[0] + " " + benchmark_text,
        base_texts[1],
        base_texts[1] + " more",
        base_texts[4] + " " + benchmark_text,
    ]
    injected_rows = [
        (1000 + i, text, "en", "planted", len(text or ""))
        for i, text in enumerate(texts)
    ]
    injected_rows += [(1010, base_texts[2], None, None, None)] * 2 + [
        (None, base_texts[3], None, None, None)
    ]
    outputs = {
        "input": with_conflicting_columns(
            sample_df.union(create_small_df(spark, injected_rows, sample_df.schema))
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = materialise(
            stage(spark, [*outputs.values()][-1], small_dir), name
        )
    return outputs


def collect_texts(df):
    return [tuple(row) for row in df.select("doc_id", "text").collect()]


def test_columns_pass_through_every_stage(stages):
    for name, output_df in stages.items():
        assert output_df.columns == stages["input"].columns
        assert_passed_through(
            output_df, replaced=["shard", "slot"] if name == "sharding" else []
        )


def test_language_id_drops_only_texts_with_no_detected_language(stages):
    dropped = set(collect_texts(stages["input"])) - set(
        collect_texts(stages["language_id"])
    )
    assert {doc_id for doc_id, _ in dropped} == {1000, 1001, 1002}


def test_deduplication_keeps_one_document_per_cluster(stages):
    expected_ids = {
        doc_id
        for doc_id, _, min_id in brute_force_clusters(
            collect_texts(stages["language_id"]), 5, 75
        )
        if doc_id == min_id
    }
    actual_ids = [doc_id for doc_id, _ in collect_texts(stages["near_duplicates"])]
    assert (
        set(actual_ids) == expected_ids
        and len(actual_ids) == len(expected_ids)
        and {1004, 1010, None} <= expected_ids
        and 1005 not in expected_ids
    )


def test_decontamination_removes_benchmark_text_and_preserves_clean_documents(
    stages, small_dir
):
    benchmark_items = pd.read_parquet(f"{small_dir}/benchmark.parquet").values
    before = dict(collect_texts(stages["near_duplicates"]))
    after = dict(collect_texts(stages["decontamination"]))
    for doc_id, _, hit_count, _, contaminated in brute_force_search(
        before.items(), benchmark_items, 13
    ):
        assert (doc_id in after) != contaminated and (
            hit_count or after[doc_id] == before[doc_id]
        )
    assert 1006 not in after and not any(
        hit_count > 12
        for _, _, hit_count, *_ in brute_force_search(
            after.items(), benchmark_items, 13
        )
    )
    assert (
        stages["decontamination"].where("doc_id = 1003").first().n_chars
        == len(after[1003])
        < len(before[1003])
    )


def test_mixture_meets_token_budget_and_sharding_preserves_rows(stages):
    before, mixed, sharded = (
        collect_texts(stages[name])
        for name in ("decontamination", "mixing", "sharding")
    )
    token_counts = [
        sum(len(text.split()) for _, text in rows) for rows in (before, mixed)
    ]
    assert (
        set(mixed) < set(before)
        and token_counts[1] >= corpus_pipeline.TOKEN_SHARE * token_counts[0]
    )
    assert set(sharded) == set(mixed) and len(sharded) == len(mixed)


def test_empty_corpus_returns_empty_result(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/documents.parquet").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shutil.copyfile(f"{small_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
