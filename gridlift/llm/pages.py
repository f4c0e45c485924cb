"""Extract the main text of web pages using one wrapper per host, inferred from all of that host's pages.

Each task aligns its own pages, and the partial wrappers are merged in a two-stage aggregation, so a large host costs
one wrapper per task. The wrapper's slot statistics then determine which slots contain the article.
A wrapper that is too large for one task is stored as a table of terms instead, and produces the same output.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlift.llm.excerpts import WrapperExcerpt, TermTable, flat_map_rows, page_digest
from gridlift.llm.markup import (
    BOILERPLATE_MARKER,
    HEADING_TAGS,
    TEXT_LABEL,
    Node,
    read_page,
)
from gridlift.llm.texts import chunk_texts
from gridlift.llm.wrappers import (
    Term,
    align,
    from_json,
    match,
    to_json,
    build_page_wrapper,
)
from gridlift.operators.joins import lookup_join
from gridlift.sources.storage import materialise

# Maximum number of terms in an in-memory wrapper. This affects only the execution plan, never the extracted text.
MAX_TERMS = 20_000
# Wrappers are broadcast up to this total size in characters. Above it, they are shuffled with the pages.
BROADCAST_CHARS = 8 << 20
# Salt buckets per host in the first merge stage, and target pages per salt bucket during extraction.
SALT_BUCKETS = 32
HOST_PAGES = 5000

# Tags used for prose rather than page layout.
_PROSE_TAGS = HEADING_TAGS | set(
    "header p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_TABLE_CELL_TAGS = {"td", "th", "caption"}
# Minimum link density at which a slot outside paragraphs, headings and tables is treated as a menu.
_MENU_LINK_DENSITY = 0.9


class _TextSlot(NamedTuple):
    """A candidate slot for article text, with its ancestor path and nearest non-prose container."""

    path: tuple[Term, ...]
    container: Term
    title: bool


class _SubtreeStats(NamedTuple):
    """Totals for a term and its descendants. ``own_text`` counts characters outside links and template text."""

    terms: int = 0
    own_text: int = 0
    titles: int = 0
    paragraphs: int = 0


def _tag(term: Term) -> str:
    return term.label.partition(">")[0].partition(".")[0]


def _subtree_stats(
    wrapper: Term, included: Container[Term] | None = None
) -> dict[Term, _SubtreeStats]:
    """Compute subtree statistics for each term, counting only the ``included`` terms (all by default)."""
    stats = {}
    for term in reversed(list(wrapper.descendants())):
        term_stats, tag = _SubtreeStats(), _tag(term)
        if included is None or term in included:
            term_stats = _SubtreeStats(
                1,
                0 if term.is_template else term.chars - term.linked,
                tag == "h1",
                tag == "p",
            )
        child_stats = (
            stats[child] for group in term.groups for child in group.terms.values()
        )
        stats[term] = _SubtreeStats(*map(sum, zip(term_stats, *child_stats)))
    return stats


def _content_containers(
    wrapper: Term, stats: Mapping[Term, _SubtreeStats]
) -> set[Term]:
    """Find elements marked as boilerplate that contain a title, paragraphs and most of the page-specific text."""
    boilerplate = (term for term in stats if term.label.startswith(BOILERPLATE_MARKER))
    candidates = (
        term for term in boilerplate if stats[term].titles and stats[term].paragraphs
    )
    return {
        term
        for term in candidates
        if 2 * stats[term].own_text > stats[wrapper].own_text
    }


def _is_boilerplate(tags: list[str]) -> bool:
    """Check whether a tag path is boilerplate. Ancestors of ``main`` are ignored; nested articles are user comments."""
    inner = tags[tags.index("main") :] if "main" in tags else tags
    if (
        any(tag.startswith(BOILERPLATE_MARKER) for tag in inner)
        or inner.count("article") > 1
    ):
        return True
    if "header" not in inner:
        return False
    return HEADING_TAGS.isdisjoint(inner) or {"article", "main"}.isdisjoint(
        inner[: inner.index("header")]
    )


class ArticleExtractor:
    """Extract article text from pages that match a wrapper.

    Slots in boilerplate, menus and static site text are excluded. The article root is the page's ``article`` or
    ``main`` element, falling back to the element with the most prose on average across the host's pages.
    For an excerpt, pass the ``stats`` and ``prose_lengths`` computed for its terms over the full wrapper.
    """

    def __init__(
        self,
        wrapper: Term,
        stats: Mapping[Term, _SubtreeStats] | None = None,
        prose_lengths: Mapping[Term, int] | None = None,
    ):
        self.wrapper = wrapper
        self.extents = stats or _subtree_stats(wrapper)
        self.frames = _content_containers(wrapper, self.extents)
        self.slots: dict[Term, _TextSlot] = {}
        self.containers: dict[Term, str] = {}
        self._visit((wrapper,), wrapper)
        prose_lengths = prose_lengths or self.masses(self.slots)
        self.merits: dict[Term, tuple[bool, bool, float]] = {}
        for term in (*self.containers, *prose_lengths):
            tag = self.containers.get(term)
            self.merits[term] = (
                tag == "article",
                tag == "main",
                prose_lengths[term] / term.seen,
            )

    def _visit(self, path: tuple[Term, ...], container: Term) -> None:
        tags = [
            (
                _tag(term).removeprefix(BOILERPLATE_MARKER)
                if term in self.frames
                else _tag(term)
            )
            for term in path
        ]
        element = path[-1]
        tag = tags[-1]
        is_content = not _is_boilerplate(tags)
        if is_content and element is container:
            self.containers[element] = tag
        for group in element.groups:
            for term in group.terms.values():
                if term.label != TEXT_LABEL:
                    is_paragraph = (
                        group.repeated
                        and term.seen > element.seen
                        and self.extents[term].terms == 2
                    )
                    self._visit(
                        (*path, term),
                        (
                            container
                            if is_paragraph or _tag(term) in _PROSE_TAGS
                            else term
                        ),
                    )
                elif is_content:
                    self._weigh(term, path, container)

    def _weigh(self, slot: Term, path: tuple[Term, ...], container: Term) -> None:
        tag = _tag(path[-1])
        if (
            slot.linked >= _MENU_LINK_DENSITY * slot.chars
            and tag not in HEADING_TAGS | _TABLE_CELL_TAGS | {"p"}
        ):
            return
        if slot.is_template and path[-1].label not in _PROSE_TAGS | _TABLE_CELL_TAGS | {
            "article",
            "main",
        }:
            return
        self.slots[slot] = _TextSlot(
            path, container, tag == "h1" and not slot.is_template
        )

    def masses(self, included: Container[Term]) -> Counter[Term]:
        """Count the prose characters per element across the ``included`` slots."""
        prose_lengths = Counter()
        for term, slot in self.slots.items():
            if term in included and not term.is_template:
                for ancestor in slot.path:
                    if (
                        ancestor is slot.container
                        or self.containers.get(ancestor) == "article"
                    ):
                        prose_lengths[ancestor] += term.chars - term.linked
        return prose_lengths

    def read(self, page: Node) -> str | None:
        """Return the article's text blocks joined by spaces, or ``None`` if the wrapper doesn't match the page."""
        matched = match(self.wrapper, page)
        if matched is None:
            return None
        article = max(
            (term for term, _ in matched if term in self.merits), key=self.merits.get
        )
        blocks = [
            (term, self.slots[term], text)
            for term, text in matched
            if term in self.slots
        ]
        has_semantic_tag = any(self.merits[article][:2])
        title_containers = {
            slot.container
            for _, slot, _ in blocks
            if slot.title and not has_semantic_tag
        }
        return " ".join(
            text
            for term, slot, text in blocks
            if article in slot.path
            or (slot.container in title_containers and not term.is_template)
            if not term.is_template
            or slot.path[-1].label in _TABLE_CELL_TAGS
            or slot.container is article is not self.wrapper
        )


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without ``www.``, or an empty string if it has none."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)",
        1,
    )
    return F.coalesce(host, F.lit(""))


def _rows(batches: Iterable[pa.RecordBatch], largest_column: str) -> Iterator[tuple]:
    for batch in batches:
        for chunk in chunk_texts(batch[largest_column]):
            yield from zip(*(column[chunk].to_pylist() for column in batch.columns))


def _merge_host_wrappers(
    host: str, wrappers: Iterable[Term | None]
) -> dict[str, str | None]:
    """Merge a host's wrappers. The wrapper is null if it exceeds ``MAX_TERMS``, checked periodically and at the end."""

    def is_within_limit(wrapper: Term) -> bool:
        return sum(1 for _ in wrapper.descendants()) <= MAX_TERMS

    merged = None
    for count, wrapper in enumerate(wrappers, 1):
        if wrapper is None or (count % 16 == 0 and not is_within_limit(merged)):
            return {"host": host, "wrapper": None}
        merged = wrapper if merged is None else align(merged, wrapper)
    return {
        "host": host,
        "wrapper": to_json(merged) if is_within_limit(merged) else None,
    }


_WRAPPER_SCHEMA = pa.schema({"host": pa.string(), "wrapper": pa.string()})


def _align_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_host = groupby(_rows([batch.sort_by("host")], "html"), lambda row: row[0])
        records = [
            _merge_host_wrappers(
                host, (build_page_wrapper(read_page(html)) for _, html in rows)
            )
            for host, rows in by_host
        ]
        yield pa.RecordBatch.from_pylist(records, _WRAPPER_SCHEMA)


def _align_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for host, rows in groupby(_rows(batches, "wrapper"), lambda row: row[0]):
        record = _merge_host_wrappers(
            host, (wrapper and from_json(wrapper) for _, wrapper in rows)
        )
        yield pa.RecordBatch.from_pylist([record], _WRAPPER_SCHEMA)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` per ``host`` from ``pages`` (``url``, ``html``) and materialise the result.

    Wrappers with more than ``MAX_TERMS`` terms are null, which tells ``extract_main_text`` to infer them as a table.
    """
    schema = "host string, wrapper string"
    host_pages = pages.select(extract_host("url").alias("host"), "html").filter(
        "host != '' AND html IS NOT NULL"
    )
    wrappers = host_pages.mapInArrow(_align_pages, schema)
    for keys in (
        ["host", F.pmod(F.xxhash64("wrapper"), F.lit(SALT_BUCKETS))],
        ["host"],
    ):
        # A task's partial wrappers depend on its input rows, so materialise to give a retried task the same rows.
        partitioned = materialise(wrappers, "wrappers").repartition(*keys)
        wrappers = partitioned.sortWithinPartitions("host").mapInArrow(
            _align_wrappers, schema
        )
    return materialise(wrappers, "wrappers")


def _extract_articles(
    batches: Iterable[pa.RecordBatch], wrappers: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    """Extract articles using the ``wrappers`` lookup, or the wrapper row that precedes each host's pages."""
    current_host, extractor = None, None
    for input_batch in batches:
        batch, texts = input_batch.sort_by("host"), []
        for host, wrapper, html in _rows(
            [batch.select(["host", "wrapper", "html"])], "html"
        ):
            if host != current_host:
                wrapper_json = wrapper or wrappers.get(host)
                current_host = host
                extractor = wrapper_json and ArticleExtractor(from_json(wrapper_json))
            if wrapper is None:
                page = read_page(html or "")
                text = extractor and extractor.read(page)
                texts.append(
                    ArticleExtractor(build_page_wrapper(page)).read(page)
                    if text is None
                    else text
                )
        page_rows = batch.select(["page_id", "url"]).filter(batch["wrapper"].is_null())
        yield page_rows.append_column("text", pa.array(texts, pa.string()))


def _partition_with_wrappers(host_pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Salt each host's pages into buckets of bounded size, and sort a copy of the wrapper row first in each."""
    salt_counts = host_pages.groupBy("host").agg(
        F.ceil(F.count("*") / HOST_PAGES).alias("salts")
    )
    skewed_hosts = materialise(salt_counts.filter("salts > 1"), "hosts")
    salted_pages = lookup_join(host_pages, skewed_hosts, "host", spread_by="page_id")
    salted_pages = salted_pages.withColumn(
        "salt", F.expr("pmod(xxhash64(page_id, url), nvl(salts, 1))")
    )
    all_salts = F.expr("explode(sequence(0, nvl(salts, 1) - 1))")
    replicated_wrappers = wrappers.join(skewed_hosts, "host", "left").withColumn(
        "salt", all_salts
    )
    combined = salted_pages.unionByName(replicated_wrappers, allowMissingColumns=True)
    return combined.repartition("host", "salt").sortWithinPartitions(
        "host", F.isnull("wrapper")
    )


def _extract_with_wrappers(
    host_pages: DataFrame, wrappers: DataFrame, schema: StructType
) -> DataFrame:
    if (
        wrappers.agg(F.sum(F.length("wrapper") + F.length("host"))).first()[0] or 0
    ) <= BROADCAST_CHARS:
        rows = host_pages.withColumn("wrapper", F.lit(None).cast("string"))
        wrappers_by_host = dict(wrappers.collect())
    else:
        rows = _partition_with_wrappers(host_pages, wrappers)
        wrappers_by_host = {}
    return rows.mapInArrow(
        partial(_extract_articles, wrappers=wrappers_by_host), schema
    )


def _extract_with_excerpts(host_pages: DataFrame, schema: StructType) -> DataFrame:
    """Aggregate the full wrapper's statistics in Spark, then extract each page using its wrapper excerpt."""

    def get_stats(excerpt: WrapperExcerpt) -> dict[Term, _SubtreeStats]:
        return {
            term: _SubtreeStats(*map(row.get, _SubtreeStats._fields))
            for term, row in excerpt.rows.items()
        }

    def count_prose_chars(excerpt: WrapperExcerpt) -> dict[Term, list[int]]:
        prose_lengths = ArticleExtractor(excerpt.wrapper, get_stats(excerpt)).masses(
            excerpt.counted
        )
        return {term: [length] for term, length in prose_lengths.items()}

    def extract_page(
        page_id: object, url: str, html: str | None, term_rows: list[dict] | None
    ) -> list[tuple]:
        if html is None:
            return [(page_id, url, "")]
        excerpt = WrapperExcerpt(term_rows)
        prose_lengths = {term: row["mass"] for term, row in excerpt.rows.items()}
        return [
            (
                page_id,
                url,
                ArticleExtractor(
                    excerpt.wrapper, get_stats(excerpt), prose_lengths
                ).read(read_page(html)),
            )
        ]

    table = TermTable.infer(host_pages).with_sums(
        _SubtreeStats._fields,
        lambda excerpt: _subtree_stats(excerpt.wrapper, excerpt.counted),
    )
    excerpts = materialise(
        table.with_sums(["mass"], count_prose_chars).excerpts(), "excerpts"
    )
    rows = lookup_join(
        host_pages.withColumn("page", page_digest()),
        excerpts,
        "page",
        spread_by="page_id",
    )
    return flat_map_rows(
        rows.select("page_id", "url", "html", "excerpt"), extract_page, schema
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract articles from ``pages`` (``page_id``, ``url``, ``html``), returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space. ``wrappers`` may come
    from ``infer_wrappers`` on an earlier crawl. A page that has no host, or doesn't match its host's wrapper, falls
    back to a single-page wrapper. Null entries in ``wrappers`` are inferred from ``pages``.

    Null or empty HTML and pages without an article produce an empty string. Long pages are not truncated. Duplicate
    pages don't cause their text to be classified as template text. Ties for the article root go to the first element.
    Every input row, including duplicates, produces one row with its id and URL, even if they are null; empty input
    produces no rows. Other columns are ignored, regardless of their names.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    host_pages = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema.toNullable()
    oversized_hosts = wrappers.filter("wrapper IS NULL").select("host")
    if oversized_hosts.isEmpty():
        return _extract_with_wrappers(host_pages, wrappers, schema)
    oversized_hosts = materialise(oversized_hosts, "hosts")
    excerpt_pages, wrapper_pages = (
        lookup_join(host_pages, oversized_hosts, "host", how, spread_by="url")
        for how in ("left_semi", "left_anti")
    )
    return _extract_with_wrappers(wrapper_pages, wrappers.dropna(), schema).union(
        _extract_with_excerpts(excerpt_pages, schema)
    )
