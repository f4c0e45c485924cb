"""Test line deduplication against a brute-force comparison of each line with all preceding lines."""

import random

import pytest

from gridlift.llm import lines
from gridlift.llm.lines import dedup_lines
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_passed_through,
    documents,
)
from tests.support import assert_same_rows, get_physical_plan

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "removed")


def is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    mismatch_pos = next((pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), None)
    return mismatch_pos is None or any(
        is_within_edit_distance(
            a[mismatch_pos + i :], b[mismatch_pos + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_deduplicate(rows, max_edits, min_chars):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        doc_lines, removed = text.split("\n"), []
        for line_no, line in enumerate(doc_lines):
            candidates = (
                seen_line
                for seen_line in seen
                if min(len(line), len(seen_line)) >= min_chars
            )
            if line in seen or (
                line.strip(" ")
                and any(
                    is_within_edit_distance(line, candidate, max_edits)
                    for candidate in candidates
                )
            ):
                removed.append(line_no)
            if line.strip(" "):
                seen.add(line)
        result.append(
            (
                doc_id,
                "\n".join(
                    line
                    for line_no, line in enumerate(doc_lines)
                    if line_no not in removed
                ),
                len(doc_lines),
                removed,
            )
        )
    return result


def generate_edited_lines(rng, alphabet):
    generated_lines = [
        "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(60)
    ]
    for _ in range(340):
        line = rng.choice(generated_lines)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randrange(2) :]
            )
        generated_lines.append(line)
    rng.shuffle(generated_lines)
    return generated_lines


@pytest.mark.parametrize("edits, piece_chars", [(0, 512), (1, 512), (1, 8), (2, 20)])
def test_deduplication_matches_brute_force(spark, monkeypatch, edits, piece_chars):
    monkeypatch.setattr(lines, "PIECE_CHARS", piece_chars)
    rng = random.Random(edits)
    generated_lines = generate_edited_lines(rng, "ab") + generate_edited_lines(
        rng, "abcé😀 "
    )
    rows = [(doc_id, "\n".join(generated_lines[doc_id::90])) for doc_id in range(90)]
    result_df = dedup_lines(documents(spark, rows), edits, min_chars=4).select(
        *RESULT_COLUMNS
    )
    assert_same_rows(result_df.collect(), brute_force_deduplicate(rows, edits, 4))


def test_handles_edge_case_rows(spark, capsys):
    long_line = LONG_TEXT[:6000]
    rows = [
        (1, long_line),
        (2, f"{long_line[:4321]}#{long_line[4322:]}\n\nkept"),
        (3, f"#{long_line}#"),
        (4, "again\n" * 50_000),
    ]
    result_df = dedup_lines(
        documents(
            spark,
            [*EDGE_CASE_ROWS, *rows, (None, "again\na row that is there twice ever")],
        )
    )
    expected = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, [])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected += [
        (1, long_line, 1, []),
        (2, "\nkept", 3, [0]),
        (3, f"#{long_line}#", 1, []),
        (None, "", 2, [0, 1]),
    ]
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS).collect(),
        [*expected, (4, "again\n", 50_001, list(range(1, 50_000)))],
    )
    assert_passed_through(result_df)
    assert "Python" not in get_physical_plan(result_df, capsys)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
