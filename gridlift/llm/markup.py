"""Parse HTML into a tree of block elements and text. Inline tags, scripts, styles and comments produce no nodes."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TEXT_LABEL = "#text"
# Label prefix for elements whose markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"
# Elements nested deeper than this only act as text block separators.
MAX_DEPTH = 80

_TOKEN_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Tag categories, based on the HTML standard.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
_INLINE_TAGS = set(
    "a abbr b bdi bdo big body cite code data del dfn em font head html i img ins kbd label link mark meta nobr "
    "picture q ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = set("audio button canvas object select svg video".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _CONTROL_TAGS | set("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes with these prefixes describe an element's features or topic rather than its role.
_QUALIFIERS = {"has", "with", "no", "without", "tag", "category"}


class Node(NamedTuple):
    """An element with ``children``, or a ``text`` node with ``linked`` characters of link text."""

    label: str
    children: list[Node]
    text: str = ""
    linked: int = 0


def _element_label(tag: str, raw_attrs: str) -> str:
    """Build a label from the tag and its first class or its id. Digits are dropped because they vary between pages."""
    if not raw_attrs:
        return BOILERPLATE_MARKER + tag if tag in _BOILERPLATE_TAGS else tag
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    # Ignore heading ids: they are generated from the heading text and don't indicate a role.
    identifiers = " ".join(
        attrs.get(name, "")
        for name in ("class", "role") + ("id",) * (tag not in HEADING_TAGS)
    ).split()
    identifier_words = [
        words
        for name in identifiers
        if (words := [word.lower() for word in _WORD_PATTERN.findall(name)])
    ]
    keywords = {
        word
        for words in identifier_words
        if words[0] not in _QUALIFIERS
        for word in words
    }
    if tag in ("html", "body"):
        return tag
    if tag == "main" or attrs.get("role") == "main":
        return "main"
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    semantic_tag = "header" if tag == "div" and "header" in keywords else tag
    return (
        BOILERPLATE_MARKER * is_boilerplate
        + semantic_tag
        + ("." + "-".join(identifier_words[0])[:40] if identifier_words else "")
    )


def _finalise_node(node: Node) -> Node:
    """Append the first child's label to an anonymous ``div`` to distinguish it from its siblings."""
    if node.label == "div" and node.children:
        return node._replace(label="div>" + node.children[0].label.partition(">")[0])
    return node


def read_page(html: str) -> Node:
    """Parse a page into a node tree, inferring missing end tags, ignoring unmatched ones and dropping empty elements."""
    tag_stack, node_stack = [""], [Node("page", [])]
    text_buffer, link_chars, in_link = [], 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            node_stack[-1].children.append(
                Node(TEXT_LABEL, [], text, min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        node = node_stack.pop()
        if node.children or tag_stack[-1] in ("article", "main"):
            node_stack[-1].children.append(_finalise_node(node))
        return tag_stack.pop()

    parts = _TOKEN_PATTERN.split(html) + [None] * 4
    for text, _, closing_slash, tag_name, raw_attrs in zip(*[iter(parts)] * 5):
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1]) * in_link
        if not tag_name:
            continue
        tag = tag_name.lower()
        in_link = (
            not closing_slash
            if tag == "a"
            else in_link and (tag in _INLINE_TAGS or not closing_slash)
        )
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag in _CONTROL_TAGS):
            text_buffer.append("" if tag in _INLINE_TAGS else " ")
        elif closing_slash and tag in tag_stack:
            flush_text()
            while close_element() != tag:
                pass
        elif closing_slash:
            text_buffer.append("" if tag in _INLINE_TAGS else " ")
        elif (
            (label := _element_label(tag, raw_attrs)).startswith(BOILERPLATE_MARKER)
            or tag not in _INLINE_TAGS
            or tag in tag_stack
        ):
            flush_text()
            while (
                tag not in _INLINE_TAGS
                and tag not in _CONTROL_TAGS
                and (
                    tag_stack[-1] == "p"
                    or tag_stack[-1] in _IMPLIED_END_TAGS.get(tag, ())
                )
            ):
                close_element()
            if len(tag_stack) < MAX_DEPTH + label.startswith(BOILERPLATE_MARKER):
                tag_stack.append(tag)
                node_stack.append(Node(label, []))
    flush_text()
    while len(tag_stack) > 1:
        close_element()
    return node_stack[0]
