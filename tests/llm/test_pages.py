"""Tests for wrapper inference and article extraction, using synthetic pages with known main text."""

import html
import random
import re
from functools import reduce

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlift.llm import jobs, pages
from gridlift.llm.markup import read_page
from gridlift.llm.pages import ArticleExtractor, extract_main_text, infer_wrappers
from gridlift.llm.wrappers import align, from_json, match, to_json, build_page_wrapper
from gridlift.sources.tables import create_small_df
from tests.llm.support import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"


def infer(*sources):
    return reduce(align, (build_page_wrapper(read_page(source)) for source in sources))


def extract_single_page(source):
    return ArticleExtractor(infer(source)).read(read_page(source))


def test_alignment_infers_slots_optionals_and_repetitions():
    wrapper = infer(
        "<h2>Books</h2><h3>Ann</h3><dl><dt>One</dt><dd>1</dd></dl>",
        "<h2>Books</h2><h3>Bob</h3><p>New</p><dl><dt>Two</dt><dd>2</dd><dt>Six</dt><dd>6</dd></dl>",
    )
    pairs = "((<dt>#SLOT</>)?(<dd>#SLOT</>)?)+"
    assert (
        str(wrapper)
        == f"<page><h2>#FIXED</><h3>#SLOT</>(<p>#FIXED</>)?<dl>{pairs}</></>"
    )
    assert match(wrapper, read_page("<h2>Books</h2><h3>Cy</h3><dl>" + "<dt>x<dd>y" * 5))
    assert not match(wrapper, read_page("<h3>Cy</h3><h2>Books</h2><dl><dt>x"))
    assert not match(wrapper, read_page("<h2>Books</h2><dl><dt>x"))


TAG_SOUP = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <h1> </h1> <ul> <li> </ul> <section> </section> x y".split()
    )
)


@settings(max_examples=500, deadline=None)
@given(st.lists(TAG_SOUP.map("".join), min_size=2, max_size=6), st.integers(1, 5))
def test_wrapper_matches_all_source_pages_regardless_of_merge_order(
    sources, split_index
):
    split_index = min(split_index, len(sources) - 1)
    wrapper = align(
        from_json(to_json(infer(*sources[split_index:]))), infer(*sources[:split_index])
    )
    single_pass_extractor = ArticleExtractor(infer(*sources))
    for page in map(read_page, sources):
        assert match(wrapper, page) and ArticleExtractor(wrapper).read(
            page
        ) == single_pass_extractor.read(page)


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>a<b>b</b>c<br>d</p><P CLASS=x>e &amp;lt; &#233;&nbsp;\n f",
            "abc d e &lt; é f",
        ),
        (
            "<title>t</title><script>a='</p><p>no'</script><!-- <p>no --><p title='a>b'>1 < 2</p>",
            "1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x<footer>no</footer></article>",
            "T x",
        ),
        (
            "<article><p>x</p><div class='ad-slot'>no</div><p>y</p><article>no</article><form>no</form></article>",
            "x y",
        ),
        (
            "<div id=commentList><article>no no no</article></div><article>x<aside>no</aside></article>",
            "x",
        ),
        (
            "<form><nav>no</nav><main><p>x</p><table><tr><td>1<td>2</table></main></form>",
            "x 1 2",
        ),
        (
            "<div class='page has-sidebar'><p>x <span hidden>no <span>no</span> no</span>y</p></div>",
            "x y",
        ),
        ("<nav>no</nav><div>stray</div><article></article><footer>no</footer>", ""),
        ("<div>" * 5000 + "deep<nav>no</nav>", "deep"),
        (
            "<form><div class=sidebar-wrap><h1>T</h1><p>the text<div class=sidebar>no</div></div></form>",
            "T the text",
        ),
        (
            "<article><h2 id=related-work>Related work</h2><p class=related>no</article>",
            "Related work",
        ),
        ("plain words", "plain words"),
    ],
)
def test_extracts_main_text_from_single_page(source, text):
    assert extract_single_page(source) == text


def make_unmarked_page(page_id):
    """Return the HTML and main text of a page without semantic markup, so extraction needs the site's other pages."""
    paragraphs = (
        generate_text(40 if page_id else 3, (100 + page_id) * part)
        for part in range(1, 2 + page_id % 4)
    )
    blocks = [generate_text(4, page_id), *paragraphs]
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    replies = "".join(
        f"<div class=r><b>{generate_text(1, -n)}</b><p>{generate_text(25, -n - page_id)}</div>"
        for n in range(page_id % 7)
    )
    source = f"""<div><p>{generate_text(200, "the same notice everywhere")}</p></div>
        <div><ul>{"".join(f"<li><a href=/>{generate_text(30, page_id + n / 10)}</a>" for n in range(9))}</ul></div>
        <div class=a{page_id}><h1>{blocks[0]}</h1><div class=b>{body}<div class=c>Print this</div></div></div>
        <div class=d>{replies}</div><div class=e>{generate_text(12, f"offer {page_id}")}</div>"""
    return source, " ".join(blocks)


@pytest.mark.parametrize("broadcast_chars", [pages.BROADCAST_CHARS, 0])
def test_learns_host_template_and_preserves_edge_case_rows(
    spark, monkeypatch, broadcast_chars
):
    monkeypatch.setattr(pages, "BROADCAST_CHARS", broadcast_chars)
    monkeypatch.setattr(pages, "HOST_PAGES", 5)
    cases = [
        (n, f"https://{'WWW.' * (n % 2)}site.example:80/{n}", *make_unmarked_page(n))
        for n in range(24)
    ]
    cases += [
        (
            100,
            "http://copies.example/",
            "<div class=x>the only text</div>",
            "the only text",
        )
    ] * 4
    cases += [
        (101, "http://site.example/", None, ""),
        (102, "http://site.example/", "", ""),
        (None, None, None, ""),
        (103, None, "<nav>no</nav><p>x</p>", "x"),
        (104, "not an address", f"<p>{LONG_TEXT}<p>end", f"{LONG_TEXT} end"),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, [case[:3] for case in cases], SCHEMA).repartition(4)
    )
    assert_same_rows(
        extract_main_text(pages_df).collect(), [(*case[:2], case[3]) for case in cases]
    )


def make_page_with_ids(page_id, num_paragraphs):
    """Return the HTML and main text of a page with unique paragraph IDs and boilerplate detectable only across pages."""
    digits_to_letters = str.maketrans("0123456789", "qwxzjkvbfg")
    texts = {
        f"{page_id}y{i}".translate(digits_to_letters): f"text {page_id} {i}"
        for i in range(num_paragraphs)
    }
    body = "".join(
        f"<p id={element_id}>{text}</p>" for element_id, text in texts.items()
    )
    source = f"<div class=a><p>{'the same notice ' * 200}</div><div class=b>{body}<div class=c>Print this</div></div>"
    return source, " ".join(texts.values())


def test_extracts_text_for_hosts_below_and_above_max_terms(spark):
    page_sizes_by_host = {
        "few": [100] * 5,
        "many": [100] * (pages.MAX_TERMS // 190),
        "huge": [3] * 4 + [pages.MAX_TERMS // 2],
    }
    cases = [
        (
            page_id,
            f"http://{host}.example/{page_id}",
            *make_page_with_ids(page_id, num_paragraphs),
        )
        for host, page_sizes in page_sizes_by_host.items()
        for page_id, num_paragraphs in enumerate(page_sizes)
    ]
    pages_df = create_small_df(spark, [case[:3] for case in cases], SCHEMA).repartition(
        4
    )
    wrappers_df = infer_wrappers(pages_df)
    assert_same_rows(
        extract_main_text(pages_df, wrappers_df).collect(),
        [(*case[:2], case[3]) for case in cases],
    )
    assert {row.host for row in wrappers_df.collect() if row.wrapper is None} == {
        "many.example",
        "huge.example",
    }


def test_max_terms_does_not_affect_extracted_text(spark, monkeypatch):
    # Generate random tag soup in which pages from the same host share a prefix.
    tokens = """<p>,</p>,<div>,</div>,</div>,<div id=a>,<div id=b>,<div id=sidebar>,<h1>,</h1>,<header>,</header>,<ul>,
        <li>,<td>,<article>,</article>,<main>,</main>,<a>,</a>,x,yy,zzz,some words,some more words""".split(
        ","
    )
    rng, sources = random.Random(0), [
        ("site", make_unmarked_page(page_id)[0]) for page_id in range(24)
    ]
    for host in range(200):
        prefix = "".join(rng.choices(tokens, k=12))
        host_sources = [
            prefix + "".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(8)
        ]
        sources += [
            (host, source)
            for source in rng.choices([*host_sources, "", None], k=1 + host % 12)
        ]
    rows = [
        (page_id, f"http://{host}.example/", source)
        for page_id, (host, source) in enumerate(sources)
    ]
    pages_df = with_conflicting_columns(
        create_small_df(
            spark, [*rows, *rows[:3], (None, None, "<p>x")], SCHEMA
        ).repartition(4)
    )
    expected = extract_main_text(pages_df).collect()
    monkeypatch.setattr(pages, "MAX_TERMS", 10)
    assert_same_rows(extract_main_text(pages_df).collect(), expected)


def test_stale_wrapper_falls_back_to_single_page_extraction(spark):
    stale_wrappers_df = infer_wrappers(
        create_small_df(spark, [(1, "http://a.example/", "<p>old</p>")], SCHEMA)
    )
    new_pages_df = create_small_df(
        spark, [(2, "http://a.example/", "<nav>no</nav><main>new</main>")], SCHEMA
    )
    assert extract_main_text(new_pages_df, stale_wrappers_df).first().text == "new"


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(create_small_df(spark, [], SCHEMA)).isEmpty()


def test_page_texts_job_extracts_sample_articles(spark, medium_dir):
    expected = []
    for page_id, url, source in pd.read_parquet(f"{medium_dir}/pages.parquet").values:
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, medium_dir).collect(), expected)
