"""Exact round-trip tests for token files, using the tokenizer's output on full texts as the reference."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridlift.llm.__main__ import main
from gridlift.llm.frames import pack, unpack
from gridlift.llm.tables import tokenizer_file
from gridlift.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_ROWS, documents

# Fragments whose tokenization may depend on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85 'sStT1é,.$<|>_",
    "́",
    "̸",
    "ΟΔΟΣ",
    "İ",
    "ǅ",
    "'ll",
    "'RE",
    "😀",
    "日本",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "ᄀ",
    "ᅡ",
    "\x00",
    "J̌",
    "=",
    ";",
]


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.floats(0, 1),
    st.sampled_from([1, 50, 90, 100]),
    st.integers(0, 99),
)
def test_pack_unpack_round_trip_is_lossless(
    count, bit_width, outlier_rate, percentile, seed
):
    rng = np.random.default_rng(seed)
    values = rng.integers(
        0, np.where(rng.random(count) < outlier_rate, 2**32, 2**bit_width)
    )
    data, offsets = pack(values, percentile)
    assert np.array_equal(unpack(data, offsets[:-1])[:count], values)
    assert np.array_equal(
        unpack(data, offsets[1:-1])[: max(0, count - 128)], values[128:]
    )


def test_pack_subtracts_minimum_and_patches_outliers():
    values = 1_000_000 + np.arange(128) % 8
    values[[5, 77]] += 60_000
    assert len(pack(values)[0]) == 7 + 3 * 16 + 2 * 3
    assert len(pack(values, percentile=100)[0]) == 7 + 16 * 16
    assert len(pack(np.full(128, 9))[0]) == 7


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name):
    rng = random.Random(0)
    output_dir = str(tmp_path / "token files")
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rows = [
        *EDGE_CASE_ROWS,
        *((-i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=14))) for i in range(3000)),
    ]
    manifest = sorted(
        write_token_files(
            documents(spark, rows), output_dir, tokenizer_file(name), end_id=2
        ).collect()
    )

    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1] is not None, row[1]))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = zip(
        (row[0] for row in rows),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        token_ids,
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == list(expected)

    token_stream = np.concatenate(token_ids)
    last_entry = manifest[-1]
    assert len(manifest) > 1 and sum(entry.bytes for entry in manifest) < 2.5 * len(
        token_stream
    )
    with pa.OSFile(f"{output_dir}/{last_entry.file}") as source:
        assert np.array_equal(
            TokenFile(source).ids(1000, 300),
            token_stream[last_entry.start + 1000 :][:300],
        )


def test_write_accepts_empty_input_and_rejects_existing_output(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_file("word_bpe_49k.json"),
        2,
    )
    assert (
        write_token_files(*args).isEmpty()
        and read_token_files(spark, args[1]).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_cli_job_reports_offsets_and_checksums(spark, small_dir, tmp_path):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id")
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in docs.text
    ]
    expected = zip(
        docs.doc_id,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    main(["token_id_files", "--data", small_dir, "--out", str(tmp_path)])
    assert sorted(map(tuple, pd.read_parquet(tmp_path / "result").values)) == list(
        expected
    )
    assert list((tmp_path / "files").glob("tokens-*.pfor"))
