"""Detect personal data (PII): match patterns, validate with checksums and range rules, and score by context words.

Each text is scanned once within its partition, without a shuffle. All patterns run in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlift.llm.texts import map_texts

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)
# Context window before and after a span, in characters, and the score adjustment for a context word match.
CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20
CONTEXT_WEIGHT = 0.35

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN_PATTERN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


class Recogniser(NamedTuple):
    """Detection rules for one kind of personal data: candidate finder, validator, base score and context words."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    supporting: str
    contrary: str


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def passes_luhn(value: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    digits = _digits(value)
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    """Validate the length and check digits of an IBAN (ISO 13616)."""
    iban = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _is_card(value: str) -> bool:
    return 12 <= len(_digits(value)) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(value: str) -> bool:
    return (
        sum(weight * digit for weight, digit in zip((3, 7, 1) * 3, _digits(value))) % 10
        == 0
    )


def _regex_finder(pattern: str) -> CandidateFinder:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backwards for the local part; a forward search is quadratic on long words."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Find IBAN candidates. If validation fails, drop the last group, which may be an unrelated uppercase word."""
    for match in _IBAN_PATTERN.finditer(text):
        value = match[0] if passes_mod_97(match[0]) else match[0].rsplit(" ", 1)[0]
        yield match.start(), match.start() + len(value)


_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax telefon téléphone teléfono"
)
_NETWORK_CONTEXT_WORDS = "ip ipv address host server client login"
_ITEM_CONTEXT_WORDS = "order invoice isbn sku serial tracking part"

# Validated spans of the base kinds are always reported; other kinds must meet the score threshold.
BASE_KINDS = ("email", "ip", "card", "phone")
RECOGNISERS = (
    Recogniser(
        "email",
        _find_emails,
        bool,
        0.9,
        "email mail contact write courriel correo",
        "noreply git",
    ),
    Recogniser(
        "ip",
        _regex_finder(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _NETWORK_CONTEXT_WORDS,
        "version release build section",
    ),
    Recogniser(
        "card",
        _regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.7,
        "card credit debit visa mastercard amex karte carte tarjeta",
        _ITEM_CONTEXT_WORDS,
    ),
    Recogniser(
        "phone",
        _regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
        _ITEM_CONTEXT_WORDS,
    ),
    Recogniser(
        "iban",
        _find_ibans,
        passes_mod_97,
        0.9,
        "iban account bank konto compte cuenta",
        _ITEM_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        _regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.4,
        "ssn social security taxpayer",
        _ITEM_CONTEXT_WORDS,
    ),
    Recogniser(
        "routing",
        _regex_finder(r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])"),
        _is_routing_number,
        0.2,
        "routing aba bank wire",
        _ITEM_CONTEXT_WORDS,
    ),
    Recogniser(
        "local_phone",
        _regex_finder(
            r"[(0-9](?<![\w+.-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])"
        ),
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
        _ITEM_CONTEXT_WORDS,
    ),
    Recogniser(
        "ipv6",
        _regex_finder(
            r"[23fF](?<![\w:].)[0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        _NETWORK_CONTEXT_WORDS,
        "",
    ),
)


def _score_span(recogniser: Recogniser, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
    words = set(_WORD_PATTERN.findall(context.lower()))
    context_sign = words.isdisjoint(recogniser.contrary.split()) - words.isdisjoint(
        recogniser.supporting.split()
    )
    return round(
        min(1.0, max(0.0, recogniser.score + CONTEXT_WEIGHT * context_sign)), 2
    )


def _detect_spans(text: str, min_score: float) -> list[tuple[str, int, int, float]]:
    spans, covered = [], bytearray(len(text))
    for recogniser in RECOGNISERS:
        for start, end in recogniser.propose(text):
            if not recogniser.confirm(text[start:end]):
                continue
            score = _score_span(recogniser, text, start, end)
            if recogniser.kind in BASE_KINDS or (
                score >= min_score and not all(covered[start:end])
            ):
                spans.append((recogniser.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span[1])


def _scan(texts: pa.Array, min_score: float) -> pa.Array:
    # Arrow's ``if_else`` corrupts sliced string arrays, so it can't be used to blank texts that fail the prefilter.
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    spans = [
        _detect_spans(text.as_py(), min_score) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]
    return pa.array(spans, SPANS_TYPE)


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``spans`` column listing the personal data in ``text`` as (``kind``, ``start``, ``end``, ``score``).

    Offsets are zero-based code points, with exclusive ends. Spans are sorted by start, then in ``RECOGNISERS`` order.
    Each kind uses its leftmost non-overlapping matches; a match that fails validation is dropped without a retry.
    Spans of kinds outside ``BASE_KINDS`` must reach ``min_score`` and must not be fully covered by other spans.

    Null or empty text has no spans, and long text is not truncated. Every input row, including duplicates, produces
    one row, so empty input stays empty. Other columns pass through unchanged; an existing ``spans`` is replaced.
    """
    return docs.withColumn(
        "spans",
        map_texts("text", SPANS_TYPE, lambda: partial(_scan, min_score=min_score)),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Overlapping spans are merged and use the first span's kind."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = span["start"] - acc["end"]
        segment = F.concat(
            text.substr(acc["end"] + 1, gap), F.lit("["), span["kind"], F.lit("]")
        )
        redacted = F.concat(acc["text"], F.when(gap >= 0, segment).otherwise(""))
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )
