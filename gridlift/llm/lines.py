"""Remove exact and near-duplicate lines using a deletion-neighbourhood join (Bocek et al. 2007).

Two lines are within ``k`` edits if and only if placing the same ``k`` gaps in each produces the same variant, where
a gap consumes zero or one character. All lines with the same variant hash are therefore near-duplicates, and each
only needs to be compared with the earliest, which avoids an all-pairs comparison within a group.

A line of ``n`` characters has about ``n ** k`` variants. Candidates are pruned without losing matches by the
pigeonhole principle: ``k`` gaps leave at least one of ``k + 1`` segments intact. A line that shares no such *anchor*
has no near-duplicate, and a shared anchor is hashed once and removed before variants are generated. This module uses
only the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlift.llm.tables import join_documents, row_key, unique_column_name
from gridlift.operators.joins import lookup_join
from gridlift.operators.sizing import get_shuffle_partitions
from gridlift.sources.storage import materialise

# Anchors are removed from a line until at most this many characters remain.
PIECE_CHARS = 512
# Placeholder for a removed anchor; it cannot occur within a line.
_LINE_SEPARATOR = "\n"
_LINE_POSITION = "struct(doc_id IS NULL AS nameless, doc_id, row_key, line_no)"


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id", row_key().alias("row_key"), F.split("text", "\n").alias("lines")
    )
    lines = keyed_docs.select(
        "doc_id", "row_key", F.posexplode("lines").alias("line_no", "line")
    )
    non_blank_lines = lines.filter(F.col("line").rlike(r"\S"))
    return non_blank_lines.withColumns(
        {"line_key": F.xxhash64("line"), "chars": F.length("line")}
    )


def _anchors(
    piece: Column, chars: Column, context: Column, slack: Column, edits: int
) -> list[tuple[Column, Column]]:
    """Return a pair for each possible anchor: the context hash including it, and the piece with it removed.

    ``slack`` is the number of zero-width gaps. Segment boundaries count those gaps as characters, so an anchor shifts
    left by the number of zero-width gaps before it.
    """
    padded_length, anchors = chars + slack, []
    for segment in range(edits + 1):
        low, high = (
            F.floor(padded_length.cast("long") * boundary / (edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        shifts = {0: [0], edits: [edits]}.get(segment, range(edits + 1))
        for shift in shifts:
            start = F.greatest(low - F.least(slack, F.lit(shift)), F.lit(0))
            # An interior anchor can fall on either side of a previously removed anchor.
            separators_before = (
                F.regexp_count(F.left(piece, start), F.lit(_LINE_SEPARATOR))
                if 0 < segment < edits
                else F.lit(0)
            )
            context_hash = F.xxhash64(
                context,
                padded_length,
                F.lit(segment),
                separators_before,
                piece.substr(start + 1, high - low),
            )
            anchors.append(
                (
                    context_hash,
                    F.overlay(piece, F.lit(_LINE_SEPARATOR), start + 1, high - low),
                )
            )
    return anchors


def _whole_line_anchors(edits: int) -> list[tuple[int, Column, Column]]:
    return [
        (slack, context, remainder)
        for slack in range(edits + 1)
        for context, remainder in _anchors(
            F.col("line"), F.col("chars"), F.lit(0), F.lit(slack), edits
        )
    ]


def _shared_contexts(anchors: DataFrame, line_id_col: str, edits: int) -> DataFrame:
    """Return the context hashes shared by at least two lines.

    A gap never needs to be zero-width in both lines of a match, so one of them must have ``slack <= edits / 2``.
    """
    is_shared = (F.min(line_id_col) < F.max(line_id_col)) & (
        2 * F.min("slack") <= edits
    )
    contexts = anchors.groupBy("context").agg(is_shared.alias("shared"))
    return materialise(contexts.filter("shared").drop("shared"), "anchors")


def _candidate_lines(
    docs: DataFrame, occurrences: DataFrame, contexts: DataFrame
) -> DataFrame:
    """Return the distinct lines that share an anchor, with a ``rank`` ordered by first occurrence."""
    anchors = occurrences.select(
        "line_key", F.expr(_LINE_POSITION).alias("place"), F.inline("anchors")
    )
    shared_anchors = lookup_join(
        anchors, contexts, "context", "left_semi", spread_by="place"
    )
    first_occurrences = shared_anchors.groupBy("line_key").agg(
        F.min("place").alias("place")
    )
    line_numbers = first_occurrences.groupBy("place.row_key").agg(
        F.collect_list("place.line_no").alias("wanted")
    )
    candidate_docs = join_documents(docs, row_key(), line_numbers, "inner").withColumn(
        "lines", F.split("text", "\n")
    )
    selected_lines = F.expr(
        "transform(wanted, number -> struct(number AS line_no, lines[number] AS line))"
    )
    # Referencing ``lines`` twice stops Spark from re-splitting the text for each selected line.
    lines = candidate_docs.select(
        "doc_id",
        row_key().alias("row_key"),
        F.when(F.size("lines") > 0, selected_lines).alias("picked"),
    )
    candidates = materialise(
        lines.select("doc_id", "row_key", F.inline("picked")).distinct(), "suspects"
    )
    sorted_candidates = candidates.orderBy(
        F.asc_nulls_last("doc_id"), "row_key", "line_no"
    )
    return materialise(
        sorted_candidates.select(F.monotonically_increasing_id().alias("rank"), "line"),
        "suspects",
    )


def _unanchored_segments(
    candidates: DataFrame, contexts: DataFrame, edits: int
) -> DataFrame:
    """Remove shared anchors from each line, returning ``rank``, ``slack``, ``context`` and the remaining ``piece``."""

    def explode_anchors(
        df: DataFrame, anchor_exprs: list[tuple[int | Column, Column, Column]]
    ) -> DataFrame:
        structs = [
            F.struct(
                F.lit(slack).alias("slack"),
                context.alias("context"),
                piece.alias("piece"),
            )
            for slack, context, piece in anchor_exprs
        ]
        return df.select("rank", F.inline(F.array(*structs)))

    # Pieces with the same context have the same length plus slack, so they all finish in the same iteration.
    short_pieces = None
    is_short = F.length("piece") + F.col("slack") <= max(PIECE_CHARS, 4 * (edits + 1))
    pieces = explode_anchors(
        candidates.withColumn("chars", F.length("line")), _whole_line_anchors(edits)
    )
    while True:
        matched = materialise(
            lookup_join(
                pieces, contexts, "context", "left_semi", spread_by="rank"
            ).distinct(),
            "pieces",
        )
        short_pieces = (
            matched.filter(is_short)
            if short_pieces is None
            else short_pieces.union(matched.filter(is_short))
        )
        long_pieces = matched.filter(~is_short)
        if long_pieces.isEmpty():
            return short_pieces
        anchors = _anchors(
            F.col("piece"), F.length("piece"), F.col("context"), F.col("slack"), edits
        )
        pieces = explode_anchors(
            long_pieces,
            [(F.col("slack"), context, remainder) for context, remainder in anchors],
        )
        contexts = _shared_contexts(pieces, "rank", edits)


def _gap_variants(pieces: DataFrame, edits: int) -> DataFrame:
    """Enumerate all placements of ``edits`` gaps, left to right; ``variant`` hashes their positions and the remaining text."""
    variants = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession)
    ).withColumn("gap", F.lit(1))
    for remaining in range(edits, 0, -1):
        width_expr = f"explode(sequence(if(slack > 0, 0, 1), if(slack < {remaining}, 1, 0))) AS width"
        variants = (
            variants.selectExpr("*", width_expr)
            .selectExpr(
                "* EXCEPT (gap)", "explode(sequence(gap, length(piece) + 1)) AS gap"
            )
            .filter(
                (F.col("width") == 0)
                | ~F.substr("piece", "gap", F.lit(1)).isin("", _LINE_SEPARATOR)
            )
            .selectExpr(
                "rank",
                "gap",
                "slack + width - 1 AS slack",
                "xxhash64(context, gap) AS context",
                "overlay(piece, '', gap, width) AS piece",
            )
        )
    return variants.select("rank", F.xxhash64("context", "piece").alias("variant"))


def _near_duplicate_line_keys(
    docs: DataFrame, occurrences: DataFrame, edits: int
) -> DataFrame:
    """Return the ``line_key`` of each line whose first occurrence follows a different line within ``edits`` edits."""
    contexts = _shared_contexts(
        occurrences.select("line_key", F.inline("anchors")), "line_key", edits
    )
    candidates = _candidate_lines(docs, occurrences, contexts)
    variants = _gap_variants(_unanchored_segments(candidates, contexts, edits), edits)
    variant_groups = variants.groupBy("variant").agg(
        F.min("rank").alias("earliest"), F.max("rank").alias("latest")
    )
    shared_variants = materialise(
        variant_groups.filter("earliest < latest").drop("latest"), "variants"
    )
    matches = lookup_join(
        variants, shared_variants, "variant", "inner", spread_by="rank"
    ).filter("earliest < rank")
    candidate_pairs = materialise(
        matches.select("rank", "earliest").distinct().join(candidates, "rank"),
        "line-pairs",
    )
    line_pairs = lookup_join(
        candidate_pairs,
        candidates.toDF("earliest", "earlier"),
        "earliest",
        "inner",
        spread_by="rank",
    )
    return line_pairs.filter(F.levenshtein("line", "earlier", edits) >= 0).select(
        F.xxhash64("line").alias("line_key")
    )


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 20) -> DataFrame:
    """Remove lines from each ``text`` that are exact or near-duplicates of an earlier line anywhere in the corpus.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Two lines of at least ``min_chars``
    characters are near-duplicates if their Levenshtein distance is at most ``max_edits``; shorter lines must match
    exactly. An earlier line counts even if it is itself removed. Adds ``n_lines`` and ``removed``, the zero-based
    indices of the removed lines. Exact duplicates are detected with a 64-bit hash.

    Blank lines are always kept. A null text stays null and has no lines; a text with all lines removed becomes empty.
    Lines are compared in full regardless of length. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text are treated as one document and get the same result. Other columns
    pass through unless an added column replaces them. Empty input gives empty output.
    """
    texts = docs.select("doc_id", "text")
    anchors = [
        F.struct(F.lit(slack).alias("slack"), context.alias("context"))
        for slack, context, _ in _whole_line_anchors(max_edits)
    ]
    meets_min_length = F.col("chars") >= max(min_chars, max_edits + 1)
    hashed_lines = (
        _explode_lines(texts)
        .withColumn("anchors", F.when(meets_min_length, F.array(*anchors)))
        .drop("line", "chars")
    )
    occurrences = materialise(hashed_lines, "lines")

    positions = occurrences.select("line_key", F.expr(_LINE_POSITION).alias("place"))
    line_counts = positions.groupBy("line_key").agg(
        F.min("place").alias("survivor"), F.count("*").alias("copies")
    )
    duplicate_keys = line_counts.filter("copies > 1").drop("copies")
    if max_edits:
        duplicate_keys = duplicate_keys.unionByName(
            _near_duplicate_line_keys(texts, occurrences, max_edits).distinct(),
            allowMissingColumns=True,
        )
    duplicates = lookup_join(
        positions,
        materialise(duplicate_keys, "repeats"),
        "line_key",
        "inner",
        spread_by="place",
    )
    lines_to_remove = duplicates.filter("NOT place <=> survivor")

    removed_col = unique_column_name(docs, "gone")
    lines_col = unique_column_name(docs, "lines")
    removed_by_doc = lines_to_remove.groupBy("place.row_key").agg(
        F.sort_array(F.collect_set("place.line_no")).alias(removed_col)
    )
    joined = join_documents(docs, row_key(), removed_by_doc, "left").withColumn(
        lines_col, F.split("text", "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.get(lines_col, line_no)), "\n"
    )
    output_cols = {
        "text": F.when(F.isnull(removed_col), F.col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)),
        "removed": F.coalesce(removed_col, F.array().cast("array<int>")),
    }
    return joined.withColumns(output_cols).drop(removed_col, lines_col)
