"""Tokenize Arrow batches of text without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Bytes of text processed per chunk. Intermediate arrays are roughly ten times this size.
SLICE_BYTES = 4 << 20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = bytes(byte for byte in range(128) if not chr(byte).isalpha())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Word ``i`` is ``distinct[codes[i]]``; text ``t`` starts at word ``bounds[t]``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` bytes each, without splitting individual texts."""
    return chunk_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into non-empty words on any of the ``separators``, which must be ASCII characters."""
    data, offsets = utf8_bytes(texts)
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        data.translate(None, separators)
    )
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


class WordCache:
    """Size-limited cache for an expensive per-word function. Keeps a task's earliest words, usually the common ones."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self.compute, self.max_bytes = compute, max_bytes
        self.words = pa.array([], pa.large_string())
        self.values = compute(self.words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        value_indices = np.full(len(distinct_words), -1)
        value_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(value_indices < 0)
        value_indices[misses] = len(self.words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        values = pa.concat_arrays([self.values, self.compute(new_words)])
        if self.words.nbytes + new_words.nbytes + values.nbytes <= self.max_bytes:
            self.words, self.values = pa.concat_arrays([self.words, new_words]), values
        return values.take(value_indices)


def map_texts(
    text: Column | str,
    dtype: pa.DataType,
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Map each text to a ``dtype`` value with an Arrow UDF. ``factory`` runs once per task to build the transform."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = factory()
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield transform(texts[chunk])
        # Python workers are reused across tasks and would otherwise retain this task's peak memory.
        del transform
        pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, from_arrow_type(dtype)).asNondeterministic()(text)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch so that consecutive rows with the same key stay together. Yield each batch with its group offsets."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        offsets = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
        if len(offsets) > 1:
            yield pending.slice(0, offsets[-1]), offsets
            pending = pending.slice(offsets[-1])
    if pending is not None and pending.num_rows:
        yield pending, np.array([0, pending.num_rows])
