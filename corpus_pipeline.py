"""Build training shards from raw documents: language filtering, deduplication, decontamination, mixing and sharding.

Each stage takes a session, the previous stage's output and the table directory. Intermediate results are materialised
as Parquet, so losing an executor recomputes at most part of one stage. Extra columns pass through regardless of their
names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.llm.decontamination import decontaminate
from gridlift.llm.jaccard import drop_near_duplicates
from gridlift.llm.jobs import rebalance_shards, train_language_model, mixture_levels
from gridlift.llm.language import filter_by_language
from gridlift.llm.mixing import build_mixture, selected_documents
from gridlift.llm.tables import read_corpus
from gridlift.sources.storage import materialise

# Fraction of clean tokens sampled into the training set. Downsampling leaves room to match the target weights.
TOKEN_SHARE = 0.8


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose top language probability exceeds 0.5, using a model trained on the ``lang`` labels.

    Drops texts that are null, contain no letters or are mostly in a script absent from the labelled data. If no
    document is labelled, all rows are dropped. The filter does not use a document's own label, null or otherwise;
    duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Texts without words never match."""
    return drop_near_duplicates(docs)


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% ``benchmark`` overlap, and remove long matching spans from the rest.

    ``n_chars`` is recomputed for modified texts. Null, empty and clean texts are unchanged, including duplicates.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    decontaminated = decontaminate(packed, read_corpus(spark, sf_dir, "benchmark"))
    updated = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.col("text") != F.col("document.text"), updated).otherwise(
        F.col("document")
    )
    return decontaminated.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample ``TOKEN_SHARE`` of the tokens, matching the target weights as closely as possible without upsampling.

    Texts without words are dropped. A null language or source forms its own group; duplicate rows are kept or dropped
    together.
    """
    return selected_documents(
        docs, build_mixture(docs, mixture_levels(), share=TOKEN_SHARE)
    )


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all rows, unfiltered, to equal-sized shards, overwriting any existing ``shard`` and ``slot`` columns."""
    return rebalance_shards(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_test_items),
    ("mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training set with each document's shard and slot."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
