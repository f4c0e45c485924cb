"""Encode a corpus as token ids in compressed files that support random access during training.

Each task writes one file for a range of document ids. The little-endian file layout is: compressed blocks (see
``frames``); an index of block offsets plus the end offset (8 bytes each); one record per document; and a footer. The
folder's ``manifest`` table is written last and lists each file with the corpus-wide offset of its first token.
"""

from __future__ import annotations

import json
import math
import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlift.llm.frames import BLOCK_SIZE, pack, unpack
from gridlift.llm.texts import (
    WHITE_SPACE,
    WordCache,
    chunk_by_weight,
    split_words,
    chunk_texts,
)
from gridlift.operators.sizing import get_core_count, estimate_input_bytes
from gridlift.sources.storage import exists, qualify_path

# Target bytes of stored input per output file.
FILE_BYTES = 128 << 20
# The tokenizer uses a few hundred bytes of working memory per token and is fastest when that fits in the CPU cache.
_TOKENIZER_BYTES = 1 << 10
_READ_TOKENS = 1 << 19

_MAGIC = b"PFORTOK1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("nameless", "?"), ("tokens", "<u4")])
_FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    token_ids, offsets = array("I"), array("i", [0])
    for chunk in chunk_texts(texts, _TOKENIZER_BYTES):
        for encoding in tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        ):
            token_ids.fromlist(encoding.ids)
            offsets.append(len(token_ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(token_ids))


def _is_word_level_tokenizer(tokenizer: Tokenizer, definition: str) -> bool:
    """Return whether the tokenizer uses an end-of-word suffix and treats whitespace only as a word separator."""
    probe_text = "one" + "two".join(WHITE_SPACE.decode()) + " , three"
    text_ids, *ids_per_word = _encode(
        tokenizer, pa.array([probe_text, *probe_text.split()])
    ).to_pylist()
    config = json.loads(definition)
    return (
        bool(config["model"].get("end_of_word_suffix"))
        and not any(
            re.search(r"\s", added_token["content"])
            for added_token in config["added_tokens"]
        )
        and text_ids == [token_id for word_ids in ids_per_word for token_id in word_ids]
    )


def _build_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function mapping texts to token ids and offsets, with per-word caching if that gives the same result."""
    # Each task has one core, so extra threads would only add memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = WordCache(partial(_encode, tokenizer))

    def encode_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = _encode(tokenizer, texts.fill_null(""))
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()

    def encode_by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, WHITE_SPACE)
        token_ids = cache(words.distinct).take(words.codes)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[words.bounds]

    return (
        encode_by_word
        if _is_word_level_tokenizer(tokenizer, definition)
        else encode_by_text
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "/", path)))


class _TokenFileWriter:
    """Writes documents to a stream in full blocks, buffering leftover tokens until the next write."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.stream, self.percentile = stream, percentile
        self.waiting = np.empty(0, np.uint32)
        self.index = []
        self.documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def _flush(self, count: int) -> None:
        data, offsets = pack(self.waiting[:count], self.percentile)
        self.index.append(self.stream.tell() + offsets[:-1])
        self.stream.write(data)
        self.waiting = self.waiting[count:]

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            lengths,
        ]
        self.documents.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
        self.waiting = np.concatenate([self.waiting, token_ids])
        self._flush(len(self.waiting) // BLOCK_SIZE * BLOCK_SIZE)

    def finish(self) -> dict[str, int]:
        self._flush(len(self.waiting))
        index = np.concatenate([*self.index, [self.stream.tell()]]).astype("<i8")
        documents = np.concatenate(self.documents)
        for section in (
            index,
            documents,
            np.array((len(index) - 1, len(documents), _MAGIC), _FOOTER_DTYPE),
        ):
            self.stream.write(section.tobytes())
        return {
            "documents": len(documents),
            "tokens": int(documents["tokens"].sum()),
            "bytes": self.stream.tell(),
        }


class TokenFile:
    """Random-access reader: ``documents`` holds per-document metadata and ``ids`` decodes only the blocks needed."""

    def __init__(self, source: pa.NativeFile):
        end = source.size() - _FOOTER_DTYPE.itemsize
        n_blocks, n_docs, magic = np.frombuffer(
            source.read_at(_FOOTER_DTYPE.itemsize, end), _FOOTER_DTYPE
        )[0].item()
        if magic != _MAGIC:
            raise ValueError("this is not a complete token file")
        docs_offset = end - n_docs * _DOCUMENT_DTYPE.itemsize
        self.source = source
        self.index_at = docs_offset - 8 * (n_blocks + 1)
        self.documents = np.frombuffer(
            source.read_at(end - docs_offset, docs_offset), _DOCUMENT_DTYPE
        )

    def ids(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` token ids starting at token offset ``start`` in this file."""
        first = start // BLOCK_SIZE
        last = -(-(start + count) // BLOCK_SIZE)
        offsets = np.frombuffer(
            self.source.read_at(8 * (last - first + 1), self.index_at + 8 * first),
            "<i8",
        )
        data = np.frombuffer(
            self.source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return unpack(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][:count]


def _write_file(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a temporary file and rename it once complete. Task retries write identical bytes."""
    encode = _build_encoder(definition)
    file_name = f"tokens-{TaskContext.get().partitionId():08d}.pfor"
    fs, base_path = _resolve_filesystem(folder)
    fs.create_dir(base_path)
    temp_path = f"{base_path}/.{file_name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        writer = _TokenFileWriter(stream, percentile)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                token_ids, offsets = encode(batch["text"][chunk])
                writer.append(
                    batch["doc_id"][chunk],
                    np.diff(offsets) + 1,
                    np.insert(token_ids, offsets[1:], end_id),
                )
                pa.default_memory_pool().release_unused()
        stats = writer.finish()
    # Python workers are reused across tasks and would otherwise retain the word cache's memory.
    del encode
    pa.default_memory_pool().release_unused()
    fs.move(temp_path, f"{base_path}/{file_name}")
    yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and write the token ids to a new folder in ascending ``doc_id`` order.

    ``folder`` must be on a filesystem accessible to both Spark and Arrow; ``tokenizer_path`` is a ``tokenizers``
    JSON file. Returns the manifest: ``file``, ``documents``, ``tokens``, ``bytes``, ``start``.

    Null or empty texts produce only ``end_id``, and long texts are not truncated. Rows are not deduplicated; ties on
    ``doc_id`` are ordered by text, and null ids sort last. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    df = docs.select(F.col("doc_id").cast("long"), "text")
    order = F.asc_nulls_last("doc_id")
    n_partitions = max(
        get_core_count(spark),
        math.ceil(estimate_input_bytes(df, unknown=0) / FILE_BYTES),
    )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    write_partition = partial(
        _write_file,
        folder=folder,
        definition=definition,
        end_id=end_id,
        percentile=percentile,
    )
    # Include a text prefix in the partition key so that a skewed doc_id can span multiple files.
    sorted_df = df.repartitionByRange(
        n_partitions, order, F.left("text", F.lit(32))
    ).sortWithinPartitions(order, "text")
    stats_df = sorted_df.mapInArrow(
        write_partition, "file string, documents bigint, tokens bigint, bytes bigint"
    )
    start = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    stats_df.filter("documents > 0").withColumn("start", start).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def _read_file(source: pa.NativeFile, corpus_offset: int) -> Iterator[pa.RecordBatch]:
    token_file, position = TokenFile(source), 0
    for chunk in chunk_by_weight(token_file.documents["tokens"], _READ_TOKENS):
        documents = token_file.documents[chunk]
        lengths = documents["tokens"].astype(np.int64)
        offsets = np.cumulative_sum(lengths, include_initial=True)
        token_ids = token_file.ids(position, int(offsets[-1])).astype("<u4", copy=False)
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["nameless"].copy()
                ),
                "start": corpus_offset + position + offsets[:-1],
                "n_tokens": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )
        position += len(token_ids)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens``, ``ids`` (little-endian uint32)."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_filesystem(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_file(f"{base_path}/{entry['file']}") as source:
                    yield from _read_file(source, entry["start"])

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
