"""Store wrappers of any size as a table with one row per term, so that a task only loads one page's excerpt.

Alignment merges exactly those terms that have the same label path from the root, so a term's statistics are aggregates
over the pages containing that path. Sums across multiple terms are computed in the excerpts, where each term is
counted only by its first page to avoid double counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from hashlib import blake2b
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlift.llm.markup import read_page
from gridlift.llm.wrappers import WITNESSES, Group, Term, build_page_wrapper
from gridlift.operators.joins import lookup_join
from gridlift.sources.storage import materialise

_ROWS_PER_BATCH = 1024


class WrapperExcerpt:
    """One page's subtree of a host's ``wrapper``, with its term ``rows`` and the terms ``counted`` by this page."""

    def __init__(self, term_rows: list[dict]):
        terms, self.rows = {}, {}
        for row in sorted(term_rows, key=lambda row: row["depth"]):
            # Excerpts are never used for alignment, so term order and witness identities aren't needed.
            field_values = (
                row[name] for name in ("label", "seen", "chars", "linked", "literal")
            )
            term = terms[row["term"]] = Term(
                *field_values, list(range(row["witnesses"])), [Group({}, True, True)]
            )
            self.rows[term] = row
            if row["depth"]:
                terms[row["parent"]].groups[0].terms[term.label] = term
        self.wrapper = next(iter(self.rows))
        self.counted = {term for term, row in self.rows.items() if row["counted"]}


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each row's values and flatten the results, converting one input row to Python at a time."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for chunk in batched(
            (output_row for row in rows for output_row in func(*row)), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def page_digest() -> Column:
    """Return the SHA-256 digest that identifies a page by ``host`` and ``html``, or null if the HTML is null."""
    return F.unhex(F.sha2(F.concat("host", F.lit(" "), "html"), 256))


def _term_rows(page: bytes, host: str, html: str) -> Iterator[tuple]:
    def walk(term: Term, parent_hash: bytes, depth: int) -> Iterator[tuple]:
        path_hash = blake2b(parent_hash + term.label.encode(), digest_size=16).digest()
        yield page, path_hash, parent_hash, depth, term.label, term.seen, term.chars, term.linked, term.literal, term.witnesses
        for group in term.groups:
            for child in group.terms.values():
                yield from walk(child, path_hash, depth + 1)

    return walk(
        build_page_wrapper(read_page(html)),
        blake2b(host.encode(), digest_size=16).digest(),
        0,
    )


@dataclass(frozen=True)
class TermTable:
    """The wrapper ``terms`` of a set of hosts, with ``uses`` mapping each ``page`` to every ``term`` it contains."""

    terms: DataFrame
    uses: DataFrame

    @classmethod
    def infer(cls, pages: DataFrame) -> TermTable:
        """Infer each host's wrapper by aligning all of its pages (``host``, ``html``)."""
        schema = """page binary, term binary, parent binary, depth int, label string,
            seen bigint, chars bigint, linked bigint, literal bigint, witnesses array<bigint>"""
        html_pages = pages.where("html IS NOT NULL").select(
            page_digest().alias("page"), "host", "html"
        )
        page_terms = materialise(
            flat_map_rows(html_pages, _term_rows, schema), "page-terms"
        )
        terms = page_terms.groupBy("term", "parent", "depth", "label").agg(
            *(F.sum(name).alias(name) for name in ("seen", "chars", "linked")),
            F.expr("if(min(literal) = max(literal), min(literal), NULL) AS literal"),
            F.expr(
                f"least(count(DISTINCT get(witnesses, 0)), {WITNESSES}) AS witnesses"
            ),
            F.min("page").alias("first_page"),
        )
        return cls(
            materialise(terms, "terms"),
            materialise(page_terms.select("page", "term").distinct(), "uses"),
        )

    def excerpts(self) -> DataFrame:
        """Return one row per ``page``, with its term rows collected into ``excerpt``."""
        term_struct = F.struct(
            *self.terms.drop("first_page").columns,
            F.expr("page = first_page AS counted"),
        )
        page_terms = lookup_join(
            self.uses, self.terms, "term", "inner", spread_by="page"
        )
        return page_terms.groupBy("page").agg(
            F.collect_list(term_struct).alias("excerpt")
        )

    def with_sums(
        self,
        columns: Sequence[str],
        metrics_fn: Callable[[WrapperExcerpt], Mapping[Term, Sequence[int]]],
    ) -> TermTable:
        """Sum the per-term values of ``metrics_fn`` over all excerpts and add the totals as ``columns``."""

        def compute_partial_sums(term_rows: list[dict]) -> Iterator[tuple]:
            excerpt = WrapperExcerpt(term_rows)
            return (
                (excerpt.rows[term]["term"], *values)
                for term, values in metrics_fn(excerpt).items()
                if any(values)
            )

        schema = ", ".join(["term binary", *(f"{name} bigint" for name in columns)])
        partial_sums = flat_map_rows(
            self.excerpts().select("excerpt"), compute_partial_sums, schema
        )
        sums = partial_sums.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in columns)
        )
        return replace(
            self,
            terms=materialise(
                self.terms.join(sums, "term", "left").fillna(0, list(columns)), "terms"
            ),
        )
