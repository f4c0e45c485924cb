"""Infer wrappers (union-free regular expressions over tags) by aligning pages (Crescenzi, Mecca and Merialdo 2001).

Each page provides an initial wrapper. Aligning two wrappers resolves each mismatch: differing texts become a slot, a
recurring tag closes a repeated group, and any other tag missing from one side becomes optional. The result matches
the pages of both inputs, so wrappers can be merged in any grouping.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

from gridlift.llm.markup import BOILERPLATE_MARKER, TEXT_LABEL, Node

# Minimum number of distinct pages that must share a text for it to count as part of the template.
WITNESSES = 3


@dataclass(eq=False)
class Term:
    """A wrapper node: either an element with its child groups or a text placeholder.

    ``seen`` counts occurrences; ``chars`` and ``linked`` total their characters and link characters. ``literal`` is
    the checksum of the text all pages share here, or ``None`` for a slot; ``witnesses`` are checksums of those pages.
    """

    label: str
    seen: int = 1
    chars: int = 0
    linked: int = 0
    literal: int | None = 0
    witnesses: list[int] = field(default_factory=list)
    groups: list[Group] = field(default_factory=list)

    def descendants(self) -> Iterator[Term]:
        """Yield this term and all its descendants in pre-order."""
        yield self
        for group in self.groups:
            for term in group.terms.values():
                yield from term.descendants()

    @property
    def is_template(self) -> bool:
        """Whether this text is part of the site template rather than page-specific content."""
        return self.literal is not None and len(self.witnesses) >= WITNESSES

    def __str__(self) -> str:
        if self.label == TEXT_LABEL:
            return "#SLOT" if self.literal is None else "#FIXED"
        return f"<{self.label}>{''.join(map(str, self.groups))}</>"


@dataclass(eq=False)
class Group:
    """A single term, or the body of a repetition with several terms, each of them optional."""

    terms: dict[str, Term]
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        body = "".join(
            f"({term})?" if len(self.terms) > 1 else str(term)
            for term in self.terms.values()
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def _merge_groups(group: Group, other: Group) -> Group:
    for label, term in other.terms.items():
        group.terms[label] = (
            align(group.terms[label], term) if label in group.terms else term
        )
    group.repeated |= other.repeated
    return group


def _append_group(groups: list[Group], seen_labels: set[str], group: Group) -> None:
    """Append a group. If one of its tags occurred earlier, merge all groups from that point into one repeated group."""
    while not seen_labels.isdisjoint(group.terms):
        previous = groups.pop()
        seen_labels.difference_update(previous.terms)
        previous.optional, previous.repeated = (
            previous.optional and group.optional,
            True,
        )
        group = _merge_groups(previous, group)
    groups.append(group)
    seen_labels.update(group.terms)


def align(wrapper: Term, sample: Term) -> Term:
    """Generalize ``wrapper`` in place to match everything ``sample`` does. ``sample`` is consumed; do not reuse it."""
    wrapper.seen += sample.seen
    if wrapper.label == TEXT_LABEL:
        wrapper.chars += sample.chars
        wrapper.linked += sample.linked
        if not wrapper.witnesses:
            # Both texts come from the same page, so treat them as a single text when comparing pages.
            wrapper.literal += sample.literal
        elif wrapper.literal != sample.literal:
            wrapper.literal = None
        wrapper.witnesses = sorted({*wrapper.witnesses, *sample.witnesses})[:WITNESSES]
        return wrapper

    left = wrapper.groups[::-1]
    right = sample.groups[::-1]
    groups = []
    seen_labels = set()
    remaining_labels = {label for group in left for label in group.terms}
    while left or right:
        if right and remaining_labels.isdisjoint(right[-1].terms):
            group = right.pop()
            group.optional = True
        else:
            group = left.pop()
            remaining_labels.difference_update(group.terms)
            other = (
                right.pop()
                if right and not group.terms.keys().isdisjoint(right[-1].terms)
                else Group({}, True)
            )
            _merge_groups(group, other).optional |= other.optional
        _append_group(groups, seen_labels, group)
    wrapper.groups = groups
    return wrapper


def build_page_wrapper(page: Node) -> Term:
    """Build the most specific wrapper that matches a single page."""
    checksum = 0

    def build_term(node: Node, is_boilerplate: bool) -> Term:
        nonlocal checksum
        if node.label == TEXT_LABEL:
            text_checksum = zlib.crc32(node.text.encode())
            checksum += 0 if is_boilerplate else text_checksum
            return Term(TEXT_LABEL, 1, len(node.text), node.linked, text_checksum)
        term, seen_labels = Term(node.label), set()
        for child in node.children:
            _append_group(
                term.groups,
                seen_labels,
                Group(
                    {
                        child.label: build_term(
                            child,
                            is_boilerplate or child.label[0] == BOILERPLATE_MARKER,
                        )
                    }
                ),
            )
        return term

    wrapper = build_term(page, False)
    for term in wrapper.descendants():
        term.witnesses = [checksum] if term.label == TEXT_LABEL else []
    return wrapper


def match(wrapper: Term, page: Node) -> list[tuple[Term, str]] | None:
    """Return each node's term and text in document order, or ``None`` if the wrapper doesn't match the page."""
    matches = []

    def match_node(term: Term, node: Node) -> bool:
        matches.append((term, node.text))
        children = node.children[::-1]
        for group in term.groups:
            n_matched = 0
            while (
                children
                and children[-1].label in group.terms
                and (group.repeated or not n_matched)
            ):
                if not match_node(group.terms[children[-1].label], children.pop()):
                    return False
                n_matched += 1
            if not n_matched and not group.optional:
                return False
        return not children

    return matches if match_node(wrapper, page) else None


def to_json(wrapper: Term) -> str:
    """Serialize a wrapper as nested JSON arrays."""

    def serialize(term: Term) -> list:
        groups = [
            [group.optional, group.repeated, *map(serialize, group.terms.values())]
            for group in term.groups
        ]
        return [
            term.label,
            term.seen,
            term.chars,
            term.linked,
            term.literal,
            term.witnesses,
            groups,
        ]

    return json.dumps(serialize(wrapper), separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper from the output of ``to_json``."""

    def deserialize(fields: list) -> Term:
        groups = [
            Group({term[0]: deserialize(term) for term in group[2:]}, *group[:2])
            for group in fields[-1]
        ]
        return Term(*fields[:-1], groups)

    return deserialize(json.loads(text))
