"""Tests for PII detection against reference regexes. All addresses, numbers and accounts are fictitious."""

import hashlib
import re
import time

import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlift.llm import jobs
from gridlift.llm.personal_data import (
    BASE_KINDS,
    _scan,
    _detect_spans,
    find_personal_data,
    redact,
)
from gridlift.llm.texts import SLICE_BYTES
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_passed_through,
    documents,
)
from tests.support import collect_sorted_rows


def is_luhn_valid(digits):
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [*"a@.-+ (01é\n_", "25", "256", "x.y", "1.2", "4111 1111 1111 1111"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in _detect_spans(text, 0.5) if span[0] in BASE_KINDS
    ] == plain_spans(text)


def detect_entities(text):
    return [(kind, text[start:end]) for kind, start, end, _ in _detect_spans(text, 0.5)]


def test_checksums_validate_regex_matches():
    assert detect_entities("pay GB82 WEST 1234 5698 7654 32 now") == [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ]
    assert detect_entities("BE68 5390 0754 7034 EUR") == [
        ("iban", "BE68 5390 0754 7034")
    ]
    assert (
        detect_entities("pay GB83 WEST 1234 5698 7654 32 or 4111 1111 1111 1112") == []
    )
    assert detect_entities("routing 123456780, routing 123456789") == [
        ("routing", "123456780")
    ]
    assert detect_entities("from 2001:db8::7 at 2024:10:11") == [
        ("ipv6", "2001:db8::7")
    ]


def test_context_words_adjust_confidence_score():
    assert (
        detect_entities("SSN: 123-45-6789") == [("ssn", "123-45-6789")]
        and detect_entities("see 123-45-6789") == []
    )
    assert (
        detect_entities("call (555) 010-0199") == [("local_phone", "(555) 010-0199")]
        and detect_entities("(555) 010-0199") == []
    )
    assert detect_entities("call +1 (555) 010-0199") == [("phone", "+1 (555) 010-0199")]
    assert [
        _detect_spans(f"{word} 10.2.3.4", 0.5)[0][3]
        for word in ("version", "at", "server")
    ] == [0.25, 0.6, 0.95]


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "0" * 9000 + ".1.1.1",
    ):
        _detect_spans(text, 0.5)
    assert time.process_time() - start_time < 10


def test_scan_handles_sliced_arrow_arrays():
    texts = [
        "中文" * 40,
        "ä 10.0.0.1 中",
        None,
        "no digits",
        "",
        "中文 a@example.org ü",
    ]
    for offset in range(len(texts)):
        actual = _scan(pa.array(texts)[offset:], 0.5).to_pylist()
        assert [
            [tuple(span.values())[:3] for span in spans] for spans in actual
        ] == list(map(plain_spans, texts[offset:]))


def test_detects_spans_in_every_slice_of_large_batch(spark):
    filler = "word " * (SLICE_BYTES // 50)
    rows = [
        (
            i,
            f"{filler[i:]} a@example.org, 10.0.0.{i}, 4111 1111 1111 1111, +1 555 010 0199",
        )
        for i in range(25)
    ]
    actual = (
        find_personal_data(documents(spark, rows).coalesce(1))
        .select("doc_id", "spans")
        .collect()
    )
    assert {doc_id: [span[:3] for span in spans] for doc_id, spans in actual} == {
        doc_id: plain_spans(text) for doc_id, text in rows
    }


def test_detection_and_redaction_handle_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"😀 {LONG_TEXT} last@example.org"),
        (2, "é a@10.0.0.1.example or +1 555 010 0199."),
    ]
    result_df = find_personal_data(documents(spark, rows))
    actual = result_df.select(
        "doc_id", "text", "spans", redact(F.col("text"), F.col("spans")).alias("safe")
    ).collect()
    assert len(actual) == len(rows) and all(
        [span[:3] for span in row.spans] == plain_spans(row.text) for row in actual
    )
    redacted = {row.doc_id: row.safe for row in actual if row.safe != row.text}
    assert redacted == {1: f"😀 {LONG_TEXT} [email]", 2: "é [email] or [phone]."}
    assert_passed_through(result_df, replaced=["spans"])
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_report_counts_and_lists_spans(spark, small_dir):
    expected = []
    for doc_id, text in pd.read_parquet(f"{small_dir}/documents.parquet")[
        ["doc_id", "text"]
    ].values:
        spans = plain_spans(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert sorted(
        collect_sorted_rows(jobs.personal_data_report(spark, small_dir))
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
