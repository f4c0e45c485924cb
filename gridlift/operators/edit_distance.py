"""Find all pairs of names within a small edit distance using an equi-join on signatures.

Each left name is split into ``k + 3`` segments. ``k`` edits affect at most ``k`` of them, so three appear unchanged
in the right name, shifted only by the length changes of the edited segments. Each name therefore has a fixed number
of signatures regardless of its length, and each signature covers most of the name.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlift.operators.joins import tiled_join, with_signature_counts
from gridlift.operators.sizing import spread

_INTACT_SEGMENTS = 3


def _segment_alignments(edits: int, allow_shifts: bool) -> set[tuple[int, ...]]:
    """Enumerate the alignments of three intact segments as ``(net length change, *segment indices, *shifts)``."""
    delta_range = range(-edits, edits + 1) if allow_shifts else [0]
    alignments = set()
    for edited in combinations(range(edits + _INTACT_SEGMENTS), edits):
        intact = [
            segment
            for segment in range(edits + _INTACT_SEGMENTS)
            if segment not in edited
        ]
        for length_deltas in product(delta_range, repeat=edits):
            if sum(map(abs, length_deltas)) <= edits:
                shifts = [
                    sum(delta for i, delta in zip(edited, length_deltas) if i < segment)
                    for segment in intact
                ]
                alignments.add((sum(length_deltas), *intact, *shifts))
    return alignments


def _signatures(names: DataFrame, edits: int, allow_shifts: bool) -> DataFrame:
    (column,) = names.columns
    alignments = ", ".join(
        f"struct{alignment}"
        for alignment in sorted(_segment_alignments(edits, allow_shifts))
    )
    fields = ", ".join(
        f"{field}{i}" for field in ("segment", "shift") for i in range(_INTACT_SEGMENTS)
    )

    def build_segment_sql(i: int) -> str:
        start, end = (
            f"int((segment{i} + {offset}) * size DIV {edits + _INTACT_SEGMENTS})"
            for offset in (0, 1)
        )
        return (
            f"segment{i}, substring({column}, {start} + shift{i} + 1, {end} - {start})"
        )

    return (
        spread(names.dropna(), column)
        .distinct()
        .selectExpr(column, f"inline(array({alignments})) AS (gain, {fields})")
        .selectExpr("*", f"char_length({column}) - gain AS size")
        .filter("size >= 0")
        .selectExpr(
            column,
            f"xxhash64(size, {', '.join(map(build_segment_sql, range(_INTACT_SEGMENTS)))}) AS signature",
        )
    )


def edit_distance_join(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """Pair the distinct non-null names of two single-column DataFrames that are within ``edits`` code point edits."""
    (a,), (b,) = left.columns, right.columns
    is_match = F.levenshtein(a, b, edits) >= 0
    matches = tiled_join(
        *with_signature_counts(
            _signatures(left, edits, False), _signatures(right, edits, True)
        ),
        (a, b),
        is_match,
    )
    return (
        matches.select(a, b)
        .distinct()
        .select(a, b, F.levenshtein(a, b, edits).alias("distance"))
    )
