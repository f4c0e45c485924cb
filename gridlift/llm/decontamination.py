"""Remove benchmark contamination from training text by scanning documents with a suffix automaton of benchmark items.

The automaton is sent to the executors to avoid a shuffle. Its size is bounded: a larger benchmark is split across
several automata, and the corpus is scanned once per automaton.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlift.llm.automaton import SuffixAutomaton
from gridlift.llm.tables import (
    join_documents,
    row_key,
    unique_column_name,
    with_struct_fields,
    with_running_total,
)
from gridlift.llm.texts import NOT_ALPHANUMERIC, map_texts, split_words, utf8_bytes
from gridlift.sources.storage import materialise

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int32())
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def _merge_intervals(intervals: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word intervals (a start-to-end mapping) and return their starts and ends."""
    starts, ends = np.array(sorted(intervals.items())).T
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


class _ContaminationScanner:
    """Scans batches of texts for word windows from benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(
            pc.ascii_lower(items["text"].combine_chunks()), NOT_ALPHANUMERIC
        )
        self.vocabulary = words.distinct
        self.item_ids = items["item_id"].to_pylist()
        self.automaton = SuffixAutomaton(
            [words.codes[a:b].tolist() for a, b in pairwise(words.bounds)], window
        )

    def _runs(
        self, known: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each run of in-vocabulary words long enough to contain a window.

        An out-of-vocabulary word resets the match.
        """
        continues_run = np.zeros(len(known) + 1, bool)
        continues_run[1:-1] = known[:-1] & known[1:]
        continues_run[bounds] = False
        starts = np.flatnonzero(known & ~continues_run[:-1])
        ends = np.flatnonzero(known & ~continues_run[1:]) + 1
        is_long_enough = ends - starts >= self.automaton.shortest_window
        text_indices = np.searchsorted(bounds, starts[is_long_enough], "right") - 1
        return zip(
            text_indices.tolist(),
            starts[is_long_enough].tolist(),
            ends[is_long_enough].tolist(),
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
        codes = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        matches: dict[int, tuple[dict[int, int], set[int]]] = {}
        for row, first, last in self._runs(codes >= 0, words.bounds):
            for start, end, window in self.automaton.occurrences(
                codes[first:last].tolist()
            ):
                intervals, windows = matches.setdefault(row, ({}, set()))
                intervals[first + start] = first + end
                windows.add(window)

        data, offsets = utf8_bytes(texts)
        results = [(count, [], []) for count in np.diff(words.bounds).tolist()]
        for row, (intervals, windows) in matches.items():
            text_bytes = np.frombuffer(data, np.uint8)[offsets[row] : offsets[row + 1]]
            char_offsets = np.flatnonzero(text_bytes & 0xC0 != 0x80) + offsets[row]
            first, end = _merge_intervals(intervals)
            char_indices = np.searchsorted(
                char_offsets, [words.starts[first], words.ends[end - 1]]
            )
            spans = np.vstack(
                [first - words.bounds[row], end - words.bounds[row], char_indices]
            ).T.tolist()
            ids = {
                self.item_ids[item]
                for window in windows
                for item in self.automaton.items_with(window)
            }
            results[row] = (
                results[row][0],
                list(map(tuple, spans)),
                list(ids - {None}),
            )
        return pa.array(results, _SCAN_RESULT_TYPE)


def _scan_for_matches(items: DataFrame, window: int) -> Column:
    scanner = _ContaminationScanner(items.toArrow(), window)
    return map_texts("text", _SCAN_RESULT_TYPE, lambda: scanner)


def _batch_benchmark_items(benchmark: DataFrame, max_words: int) -> Sequence[DataFrame]:
    """Split the items into batches of about ``max_words`` words; the item that reaches the limit ends its batch."""
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).alias("words")
    items = benchmark.select(
        F.col("item_id").cast("string"), "text", word_count
    ).filter("words > 0")
    total_words = items.agg(F.sum("words")).first()[0] or 0
    if total_words <= max_words:
        return [items]
    num_batches = -(-total_words // max_words)
    blocks = items.withColumns(
        {
            "suite": F.lit(0),
            "block": F.pmod(F.xxhash64("item_id", "text"), F.lit(num_batches)),
        }
    )
    with_offsets = materialise(
        with_running_total(blocks, "suite", "block", ["item_id", "text"], "words"),
        "items",
    )
    return [
        with_offsets.filter(f"before div {max_words} = {batch_index}")
        for batch_index in range(num_batches)
    ]


def _merge_spans(spans: Column) -> Column:
    """Sort the spans from multiple automata and merge overlapping or adjacent ones."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", span["end_word"]).withField(
            "end", span["end"]
        )
        return (
            F.when(span["end_word"] <= last["end_word"], acc)
            .when(
                span["first_word"] <= last["end_word"],
                F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended),
            )
            .otherwise(F.array_append(acc, span))
        )

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), merge_span)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    max_words: int = 1_000_000,
) -> DataFrame:
    """Annotate documents (``doc_id``, ``text``) with their overlap with benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
    ``window`` words from an item, or an entire shorter item; every word in an occurrence of a window counts as matched.
    Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings), ``contaminated`` (at least ``max_percent`` percent of
    the words match) and ``spans``, the matched runs as word offsets (``first_word``, ``end_word``) and code point
    offsets (``start``, ``end``). Each automaton holds about ``max_words`` item words, at roughly 50 bytes per word.

    Null and empty texts have no words: such documents are clean, and such items match nothing. Long texts are not
    truncated. Items that share an id count as one; items with a null id still match but are omitted from ``item_ids``.
    Each input row yields one output row, including duplicates and rows with a null id. Other columns pass through
    unless an added column overwrites them. Empty input produces empty output, and an empty benchmark leaves all
    documents clean.
    """
    *other_batches, last_batch = _batch_benchmark_items(benchmark, max_words)
    annotated = with_struct_fields(docs, _scan_for_matches(last_batch, window))
    if other_batches:
        extra_col = unique_column_name(annotated, "more")
        matches = None
        for items in other_batches:
            scanned = with_struct_fields(
                docs.select(row_key().alias("key"), "text"),
                _scan_for_matches(items, window),
            )
            batch_matches = materialise(
                scanned.filter("size(spans) > 0").select("key", "spans", "item_ids"),
                "hits",
            )
            matches = batch_matches if matches is None else matches.union(batch_matches)
        aggs = [
            F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
        ]
        annotated = join_documents(
            annotated,
            row_key(),
            matches.groupBy("key").agg(F.struct(*aggs).alias(extra_col)),
            "left",
        )
        merged_columns = {
            name: F.coalesce(F.array_union(name, annotated[extra_col][name]), name)
            for name in ("spans", "item_ids")
        }
        annotated = (
            annotated.withColumns(merged_columns)
            .drop(extra_col)
            .withColumn("spans", _merge_spans(F.col("spans")))
        )

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    with_counts = annotated.withColumns(
        {"item_ids": F.sort_array("item_ids"), "n_hit": n_hit}
    )
    return with_counts.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {max_percent} * n_words")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a newline."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    return F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        ),
        "\n",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_span_words: int = 12,
    **match_options: int,
) -> DataFrame:
    """Drop contaminated documents, and remove matched spans longer than ``max_span_words`` words from the rest.

    See ``find_contamination`` for ``match_options`` and edge cases. The result has the same columns as ``docs``,
    regardless of their names. Texts without such a span, including nulls, are unchanged.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    clean_docs = find_contamination(packed, benchmark, **match_options).filter(
        "NOT contaminated"
    )
    long_spans = F.filter(
        "spans", lambda span: span["end_word"] - span["first_word"] > max_span_words
    )
    text = F.when(
        F.size(long_spans) > 0, _remove_spans(F.col("text"), long_spans)
    ).otherwise(F.col("text"))
    return clean_docs.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")
