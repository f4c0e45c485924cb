"""Jobs that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``benchmark`` (``item_id``, ``text``),
``embeddings`` (``vec_id``, ``embedding``, ``label``) and ``pages`` (``page_id``, ``url``, ``html``). Jobs with large
outputs return counts and checksums instead, which can be used to compare runs.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.llm.decontamination import find_contamination
from gridlift.llm.embeddings import near_duplicate_vectors
from gridlift.llm.jaccard import similarity_classes
from gridlift.llm.language import LanguageModel, fit_language_model, identify_languages
from gridlift.llm.lattice import Vocabulary
from gridlift.llm.lines import dedup_lines
from gridlift.llm.mixing import MixtureLevel, build_mixture
from gridlift.llm.pages import extract_main_text
from gridlift.llm.personal_data import BASE_KINDS, find_personal_data
from gridlift.llm.resharding import ShardLayout, document_size, reshard
from gridlift.llm.tables import read_corpus, tokenizer_file
from gridlift.llm.token_files import read_token_files, write_token_files
from gridlift.operators.sizing import spread
from gridlift.sources.storage import make_unique_path

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 40

# Target mixture weights, relative to sibling nodes. Unlisted languages and all sources have a weight of 1.
DOMAIN_WEIGHTS = {"brief": 1, "article": 6, "long_form": 3}
LANGUAGE_WEIGHTS = {"en": 6, "de": 2, "es": 2, "fr": 2}
# Minimum character counts for the article and long-form domains.
ARTICLE_CHARS, LONG_FORM_CHARS = 1000, 8000


def reference_sql(name: str) -> str:
    """Return a job's equivalent DuckDB SQL for cross-engine validation. It expects views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def train_language_model(
    labelled_docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Fit the language model using the multilingual byte-level vocabulary."""
    return fit_language_model(
        labelled_docs,
        Vocabulary.from_rank_file(tokenizer_file(LANGUAGE_VOCABULARY, tokenizer_dir)),
    )


def mixture_levels() -> list[MixtureLevel]:
    """Return the domain, language and source hierarchy. There is no domain column, so it is derived from text length."""
    n_chars = F.length("text")
    domain = (
        F.when(n_chars >= LONG_FORM_CHARS, "long_form")
        .when(n_chars >= ARTICLE_CHARS, "article")
        .otherwise("brief")
    )
    return [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS),
        MixtureLevel("source"),
    ]


def rebalance_shards(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Rewrite a table's files as ``SHARDS`` equally sized shards and read them back."""
    spark = docs.sparkSession
    return reshard(
        spark,
        ShardLayout.of_table(docs),
        [1] * SHARDS,
        out_dir or make_unique_path(spark, "shards"),
    ).read(spark)


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return spread(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text", *more)
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    model = train_language_model(
        read_corpus(spark, data_dir, "documents").filter(~held_out), tokenizer_dir
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98 and flag which to keep in each cluster."""
    duplicates = near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
    return duplicates.classes.withColumn("audited_recall", F.lit(duplicates.recall))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a checksum for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_path = out_dir or make_unique_path(spark, "tokens")
    tokenizer_path = tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus(spark, data_dir, "documents"), output_path, tokenizer_path, END_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mixture(
    spark: SparkSession, data_dir: str, share: float = 1.0, max_epochs: float = 2.0
) -> DataFrame:
    """Sample ``share`` times the corpus size at the target weights, with one row per selected document and epoch."""
    mixture = build_mixture(
        _read_documents(spark, data_dir, "lang", "source"),
        mixture_levels(),
        share=share,
        max_epochs=max_epochs,
    )
    level_cols = (
        F.col("path")[depth].alias(name)
        for depth, name in enumerate(("domain", "lang", "source"))
    )
    return mixture.selection.select(
        "doc_id", *level_cols, "epoch", "draw", "tokens", "tokens_taken"
    )


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reshard the corpus evenly by bytes, then read back each document's size, checksum, shard and slot.

    Shards are assigned by size rather than by key, so ``grown_shard`` (a row's shard after adding one more) is null.
    """
    return rebalance_shards(read_corpus(spark, data_dir, "documents"), out_dir).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    texts = extract_main_text(
        spread(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return similarity_classes(_read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are within one edit of an earlier line in the corpus."""
    return dedup_lines(_read_documents(spark, data_dir)).withColumn(
        "n_removed", F.size("removed")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram word overlap with the benchmark, matched items and contamination flag."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
