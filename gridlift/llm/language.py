"""Language identification using subword unigram models, marginalised over all segmentations.

All languages share one fixed vocabulary and differ only in their piece probabilities, which are fitted by
expectation maximisation (Kudo 2018). Pieces never cross word boundaries, so a text's likelihood is the product of its
word likelihoods, and each distinct word is scored once per task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlift.llm.lattice import Lattice, Vocabulary
from gridlift.llm.tables import with_struct_fields
from gridlift.llm.texts import (
    NOT_ALPHABETIC,
    WordCache,
    TokenizedTexts,
    map_texts,
    split_words,
    chunk_texts,
)
from gridlift.operators.sizing import collect_small, get_core_count
from gridlift.sources.storage import materialise
from gridlift.sources.tables import create_small_df

UNDETERMINED = "und"
# With 50,000 pieces, a model with this many languages uses 100 MB per task.
MAX_LANGUAGES = 512
# Probability mass spread uniformly over the vocabulary, so unseen pieces get the same penalty in every language.
SMOOTHING = 1e-3
# Maximum size of one lattice, measured as word bytes times languages.
_MAX_LATTICE_CELLS = 1 << 19
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


class LanguageModel(NamedTuple):
    """Per-language unigram models over a shared vocabulary.

    ``log_probabilities`` has one row per piece, a final sentinel row for "no piece", and one column per language.
    ``alphabet`` holds the letters seen in training.
    """

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray
    alphabet: str = ""


def _split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), NOT_ALPHABETIC)


def _batches_by_language(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            language_batch = batch.filter(pc.equal(batch["language"], language))
            for chunk in chunk_texts(language_batch[column], _MAX_LATTICE_CELLS):
                yield language.as_py(), language_batch[chunk]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _batches_by_language(batches, "text"):
        words = _split_lowercase_words(batch["text"])
        counts = np.bincount(words.codes)
        yield pa.record_batch(
            {
                "language": np.full(len(counts), language),
                "word": words.distinct.cast(pa.string()),
                "uses": counts,
            }
        )


def _count_pieces(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    for language, batch in _batches_by_language(batches, "word"):
        lattice = Lattice(model.vocabulary, batch["word"])
        counts = lattice.expected_counts(
            model.log_probabilities[:, language].copy(), batch["uses"].to_numpy()
        )
        piece_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(piece_ids), language),
                "piece": piece_ids,
                "uses": counts[piece_ids],
            }
        )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    log_probs = np.log((1 - SMOOTHING) * frequencies + SMOOTHING / len(counts))
    return np.vstack([log_probs, np.full((1, counts.shape[1]), -np.inf)]).astype(
        np.float32
    )


def _collect_alphabet(words: DataFrame) -> str:
    letters = words.select(
        F.explode(F.regexp_extract_all("word", F.lit(r"\p{L}"), 0))
    ).distinct()
    return "".join(
        sorted(
            letter for (letter,) in collect_small(letters, sys.maxunicode, "letters")
        )
    )


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    sample_size: int = 2000,
    max_word_bytes: int = 1024,
    passes: int = 3,
) -> LanguageModel:
    """Fit piece probabilities for each ``lang`` from its ``text`` values. No other columns are read.

    Languages with more than ``sample_size`` distinct texts are hash-sampled down to that expected size. Words longer
    than ``max_word_bytes`` are dropped, and duplicate texts count once. Rows with a null in either column or with no
    letters are ignored; if no rows remain, the model has no languages.
    """
    spark = labelled_docs.sparkSession
    valid_docs = (
        labelled_docs.select(F.col("lang").cast("string"), "text")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    text_counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    language_sizes = sorted(collect_small(text_counts, MAX_LANGUAGES, "languages"))
    uniform_log_probs = _log_probabilities(
        np.ones((vocabulary.size, len(language_sizes)))
    )
    model = LanguageModel(
        vocabulary, [lang for lang, _ in language_sizes], uniform_log_probs
    )

    sample_rates = [
        (lang, lang_id, sample_size / size)
        for lang_id, (lang, size) in enumerate(language_sizes)
    ]
    with_rates = valid_docs.join(
        F.broadcast(
            create_small_df(
                spark, sample_rates, "lang string, language bigint, rate double"
            )
        ),
        "lang",
    )
    sample = with_rates.filter(
        F.shiftrightunsigned(F.xxhash64("lang", "text"), 1) < F.col("rate") * 2.0**63
    )
    texts = sample.select("language", "text").distinct()
    partial_counts = texts.mapInArrow(
        _count_words, "language bigint, word string, uses bigint"
    )
    filtered_counts = partial_counts.filter(F.octet_length("word") <= max_word_bytes)
    word_counts = materialise(
        filtered_counts.groupBy("language", "word").agg(F.sum("uses").alias("uses")),
        "words",
    )

    for _ in range(passes):
        e_step = partial(_count_pieces, model=model)
        piece_counts = word_counts.repartition(get_core_count(spark)).mapInArrow(
            e_step, "language bigint, piece bigint, uses double"
        )
        totals = (
            piece_counts.groupBy("piece", "language")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        counts = np.zeros((vocabulary.size, len(language_sizes)))
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
            "uses"
        ].to_numpy()
        model = model._replace(log_probabilities=_log_probabilities(counts))
    return model._replace(alphabet=_collect_alphabet(word_counts))


def _word_scores(words: pa.Array, model: LanguageModel) -> pa.Array:
    """Return each word's letter count, count of letters unseen in training, and log likelihood per language."""
    n_languages = len(model.languages)
    scores = np.empty((len(words), 2 + n_languages))
    unseen_chars = pc.replace_substring_regex(words, f"[ {model.alphabet}]+", "")
    scores[:, 0], scores[:, 1] = (
        pc.count_substring_regex(strings, r"\pL").to_numpy()
        for strings in (words, unseen_chars)
    )
    for chunk in chunk_texts(words, _MAX_LATTICE_CELLS // n_languages):
        scores[chunk, 2:] = Lattice(model.vocabulary, words[chunk]).log_likelihoods(
            model.log_probabilities
        )
    return pa.FixedSizeListArray.from_arrays(scores.ravel(), 2 + n_languages)


def _build_classifier(model: LanguageModel) -> Callable[[pa.Array], pa.Array]:
    score_cache = WordCache(partial(_word_scores, model=model))
    languages = pa.array(model.languages)

    def classify(texts: pa.Array) -> pa.Array:
        words = _split_lowercase_words(texts)
        word_scores = (
            score_cache(words.distinct)
            .flatten()
            .to_numpy()
            .reshape(-1, 2 + len(languages))
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        totals = np.array(
            [
                np.bincount(text_indices, column.take(words.codes), len(texts))
                for column in word_scores.T
            ]
        )
        n_letters = totals[0]
        n_unseen = totals[1]
        log_likelihoods = totals[2:]
        score = (1 - n_unseen / np.maximum(n_letters, 1)) / np.exp(
            log_likelihoods - log_likelihoods.max(axis=0)
        ).sum(axis=0)
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        lang_pred = pc.if_else(
            has_letters, languages.take(log_likelihoods.argmax(axis=0)), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [lang_pred, pc.if_else(has_letters, score, 0.0)], type=_PREDICTION_TYPE
        )

    return classify


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole ``text``, and a confidence ``score`` from 0 to 1.

    The score is the language's posterior under a uniform prior, times the fraction of the text's letters that are in
    the model's alphabet. This keeps text in an unseen script from scoring highly for the closest known language.

    Words are lowercased runs of ASCII letters and non-ASCII characters. Null texts and texts without letters get
    ``und`` and 0, as do all texts if the model has no languages. Ties go to the language that sorts first. Each input
    row, including duplicates, produces one output row, so empty input gives empty output. Other columns pass through
    unchanged, including nulls, unless an added column replaces them. No shuffle is required.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    return with_struct_fields(
        docs, map_texts("text", _PREDICTION_TYPE, partial(_build_classifier, model))
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the unchanged rows classified as one of ``languages`` (default: any known) with at least ``min_score``."""
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("document")), model
    )
    is_target_language = F.col("lang_pred").isin(
        model.languages if languages is None else list(languages)
    )
    return predictions.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select("document.*")
