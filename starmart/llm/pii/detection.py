"""Detects PII in text: personal names, addresses and identifying numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.pii.names import (
    GIVEN_NAMES,
    PARTICLES,
    STREET_ENDINGS,
    STREET_SUFFIX_WORDS,
    STREET_PREFIX_WORDS,
    TITLES,
    stem_length,
)


class Mention(NamedTuple):
    """The span of an entity's identifying characters, e.g. a phone number without its country code."""

    start: int
    end: int
    kind: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9a-fA-F]{1,4}"
_CAPITAL = "[A-ZÀ-ÖØ-ÞČŁŚŠŻŽА-ЯЁΆ-Ϋ]"
_SMALL = "[a-zß-öø-žа-яёά-ώ]"
_NAME = f"(?:O'|Ma?c)?{_CAPITAL}{_SMALL}+(?:-{_CAPITAL}{_SMALL}+)?"
_PARTICLES = f"(?:(?:{'|'.join(PARTICLES)}) )?"

# A street name only counts as an address if it has a house number.
_HOUSE = "[1-9][0-9]{0,3}[A-Za-z]?"
_STREET_WITH_SUFFIX = f"(?:{_NAME} ){{1,3}}(?:{'|'.join(STREET_SUFFIX_WORDS)})"
_COMPOUND_STREET = f"{_CAPITAL}{_SMALL}{{2,30}}(?:{'|'.join(STREET_ENDINGS)})"
_STREET_WITH_PREFIX = (
    f"(?i:{'|'.join(STREET_PREFIX_WORDS)})(?: {_PARTICLES}{_NAME}){{1,3}}"
)
_ADDRESS = f"{_HOUSE},? (?:{_STREET_WITH_SUFFIX}|{_STREET_WITH_PREFIX})|(?:{_COMPOUND_STREET}|{_STREET_WITH_PREFIX},?) {_HOUSE}"

# (kind, cheap prefilter, full pattern) in order of precedence. The pattern's last group captures the mention.
_PATTERNS = [
    ("email", "@", r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})"),
    (
        "iban",
        r"[A-Z]{2}\d\d",
        r"(?a)\b([A-Z]{2}\d\d ?[A-Z\d]{4} ?\d{4}(?: ?[A-Z\d]{4}){1,5}(?: ?\d{1,3})?)\b",
    ),
    (
        "card",
        r"\d{4}[ -]?\d{4}",
        r"(?a)(?<![\w+-])(\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5}))(?!-?\w)",
    ),
    ("ssn", r"\d-\d\d-\d", r"(?a)(?<![\w-])(\d{3}-\d\d-\d{4})(?!-?\w)"),
    (
        "ipv4",
        r"\d\.\d+\.\d",
        rf"(?a)(?<!\w)(?<!\d\.)((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)",
    ),
    (
        "ipv6",
        rf":{_HEX}:",
        rf"(?<![\w:])((?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}})(?![\w:])",
    ),
    (
        "phone",
        r"\d{3}[ .-]\d{4}",
        r"(?a)(?<!\w)((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!-?\d)",
    ),
    (
        "phone",
        r"\+\d",
        r"(?a)(?<![\w+])\+(?:\d{1,3}[ .-]|[17]|\d\d)(\(?\d(?:\)?[ .-]?\d){6,11})(?!\d)",
    ),
    ("address", _ADDRESS, rf"\b({_ADDRESS})\b"),
]
_DETECTORS = [
    (kind, prefilter, re.compile(pattern)) for kind, prefilter, pattern in _PATTERNS
]

_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_PERSON_PREFILTER = f"{_GIVEN_NAME}|{_TITLE}"
# Up to three more names may follow, each optionally preceded by initials and particles, e.g. "J. R. van der Berg".
_ADDITIONAL_NAME = (
    rf"(?:{_CAPITAL}\. ?){{0,3}}{_PARTICLES}(?!(?:{_GIVEN_NAME})\b|{_TITLE}){_NAME}\b"
)
_PERSON = re.compile(
    rf"\b(?:({_GIVEN_NAME})\b ?|{_TITLE})({_ADDITIONAL_NAME}(?: {_ADDITIONAL_NAME}){{0,2}})?"
)
_CAPITALISED = re.compile(rf"\b{_NAME}\b")


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield ``(row index, text, mentions)`` for each text containing PII. Mentions are sorted and non-overlapping."""
    prefilters = [prefilter for _, prefilter, _ in _DETECTORS] + [_PERSON_PREFILTER]
    prefilter_hits = np.column_stack(
        [
            pc.match_substring_regex(texts, prefilter).to_numpy(zero_copy_only=False)
            for prefilter in prefilters
        ]
    )
    for row_idx in np.flatnonzero(prefilter_hits.any(axis=1)).tolist():
        text = texts[row_idx].as_py()
        mentions = [
            Mention(*match.span(1), kind)
            for (kind, _, pattern), is_candidate in zip(
                _DETECTORS, prefilter_hits[row_idx]
            )
            if is_candidate
            for match in pattern.finditer(text)
        ]
        if prefilter_hits[row_idx, -1]:
            mentions += _find_name_mentions(text)
        if mentions:
            yield row_idx, text, _remove_overlaps(mentions, len(text))


def _find_name_mentions(text: str) -> list[Mention]:
    """Find known given names and all occurrences of any surname that follows a given name or title in the text."""
    mentions, surname_stems = [], set()
    for person in _PERSON.finditer(text):
        if person[1]:
            mentions.append(Mention(*person.span(1), "given_name"))
        surname_stems.update(
            name[: stem_length(name)] for name in _CAPITALISED.findall(person[2] or "")
        )
    for word in _CAPITALISED.finditer(text) if surname_stems else ():
        if (stem := word[0][: stem_length(word[0])]) in surname_stems:
            mentions.append(Mention(word.start(), word.start() + len(stem), "surname"))
    return mentions


def _remove_overlaps(
    mentions_by_precedence: list[Mention], text_length: int
) -> list[Mention]:
    is_covered = np.zeros(text_length, bool)
    non_overlapping = []
    for mention in mentions_by_precedence:
        if not is_covered[mention.start : mention.end].any():
            is_covered[mention.start : mention.end] = True
            non_overlapping.append(mention)
    return sorted(non_overlapping)
