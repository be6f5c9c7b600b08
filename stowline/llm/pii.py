"""Detect and redact personally identifiable information (PII) in text using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes, and keywords such as "SSN" or "Street".
A small parser for each kind of PII then expands its anchors into spans and validates them. A parser never looks
back past the end of its previous candidate, so scanning is linear in the text length for any input.

| Kind | Matches |
| --- | --- |
| email | An email address whose domain has two or more labels |
| ip | An IPv4 address: four dot-separated numbers of at most 255 |
| card | A maximal run of 16 to 19 digits, optionally separated by single spaces or hyphens, passing the Luhn check |
| phone | A plus sign followed by 8 to 15 digits |
| embedded_card | A card number without separators that `card` misses: 15 digits long, or adjacent to other numbers |
| local_phone, ssn, account | A number of that kind preceded by a context keyword |
| iban | An international bank account number with valid check digits |
| login | The username and password in a URL |
| street | A house number and a street name |
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.llm.batches import null_to_empty, chunk_texts

# Kinds detected by format alone. Spans of the same kind never overlap, but spans of different kinds may.
CORE_KINDS = ("email", "ip", "card", "phone")

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")

# Patterns for the text following an anchor. These are matched at a fixed position rather than searched for.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9]++")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_BODY = re.compile(r"[ ().0-9-]*+")
_CUE_SEPARATOR = re.compile(r"(?i: ?(?:number|no|nr)\b)?[ .:#=]{0,4}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_USER_AND_PASSWORD = re.compile(r"[^\s/?#@]++(?=@)")
_STREET_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]{1,20}){1,3}\Z")
_MAX_STREET_PREFIX_LENGTH = 72


class Span(NamedTuple):
    """A PII match of one kind, with zero-based code point offsets and an exclusive `end`."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A span parsed from an anchor. Even if it is invalid, the next candidate of its kind starts at `end` or later."""

    start: int
    end: int
    is_valid: bool


# Takes the text, the anchor's start and end, and the first position not consumed by an earlier candidate.
Parser = Callable[[str, int, int, int], Candidate | None]


def spans(text: Column | str) -> Column:
    """Return an array of the PII `Span`s in `text`, ordered by kind (as in the table above), then by start.

    Within a kind, matching is leftmost-longest, and a candidate that fails validation is not retried as a shorter
    match. Null or empty text has no spans, and long text is never truncated. The result depends only on the text,
    so duplicate rows get the same spans regardless of other columns. Empty input produces empty output.
    """
    result_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find_pii_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner()
        for texts in batches:
            yield pa.array([scanner.find(text.as_py()) for text in texts], result_type)

    return find_pii_spans(null_to_empty(text))


def redact_text(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as `<EMAIL>`. Nulls and text without PII are unchanged."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner()
        for texts in batches:
            for chunk in chunk_texts(texts.fill_null("")):
                yield pa.array(
                    [
                        text and scanner.redact(text)
                        for text in texts[chunk].to_pylist()
                    ],
                    pa.string(),
                )

    return redact(text)


class Scanner:
    """PII scanner backed by an Aho-Corasick automaton that maps each anchor to its possible kinds."""

    def __init__(self):
        kinds_by_anchor = defaultdict(list)
        for kind, (anchors, _) in _KINDS.items():
            for anchor in anchors:
                kinds_by_anchor[anchor].append(kind)
        self._automaton = ahocorasick.Automaton()
        for anchor, kinds in kinds_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), kinds))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[Span]:
        """Return the PII spans in `text`."""
        free_from = defaultdict(int)
        spans_by_kind = defaultdict(list)
        for last_index, (length, kinds) in self._automaton.iter(text):
            start = last_index + 1 - length
            for kind in kinds:
                if start >= free_from[kind] and (
                    candidate := _KINDS[kind][1](
                        text, start, last_index + 1, free_from[kind]
                    )
                ):
                    free_from[kind] = candidate.end
                    if candidate.is_valid:
                        spans_by_kind[kind].append(
                            Span(kind, candidate.start, candidate.end)
                        )
        card_offsets = {span[1:] for span in spans_by_kind["card"]}
        spans_by_kind["embedded_card"] = [
            span
            for span in spans_by_kind["embedded_card"]
            if span[1:] not in card_offsets
        ]
        return [span for kind in _KINDS for span in spans_by_kind.get(kind, ())]

    def redact(self, text: str) -> str:
        """Redact `text`, rescanning until no PII is found because redacting a number can expose an adjacent one."""
        while matches := self.find(text):
            parts, cursor = [], 0
            for span in sorted(matches, key=lambda span: (span.start, -span.end)):
                if span.start >= cursor:
                    parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
                cursor = max(cursor, span.end)
            text = "".join([*parts, text[cursor:]])
        return text


def _extend_left(
    text: str, start: int, free_from: int, allowed_chars: frozenset[str]
) -> int:
    while start > free_from and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _starts_word(text: str, start: int) -> bool:
    return start == 0 or not text[start - 1].isalnum()


def _ends_word(text: str, end: int) -> bool:
    return not text[end : end + 1].isalnum()


def _parse_email(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    local_start = _extend_left(text, start, free_from, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        Candidate(local_start, domain.end(), True)
        if domain and local_start < start
        else None
    )


def _parse_ip(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    if not (
        match := _DOTTED_QUAD.match(text, _extend_left(text, start, free_from, _DIGITS))
    ):
        return None
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return Candidate(
        *match.span(), all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def _parse_card(text: str, start: int, end: int, free_from: int) -> Candidate:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return Candidate(*match.span(), 16 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, start: int, end: int, free_from: int) -> Candidate:
    body = _PHONE_BODY.match(text, end)[0].rstrip(" ().-")
    return Candidate(start, end + len(body), 8 <= 1 + len(_extract_digits(body)) <= 15)


def _parse_embedded_card(text: str, start: int, end: int, free_from: int) -> Candidate:
    match = _DIGIT_RUN.match(text, start)
    # Prefixes used by the major card issuers, keyed by card number length.
    issuer_prefixes = {15: ("34", "37"), 16: ("2", "4", "5", "6")}.get(
        len(match[0]), ()
    )
    is_standalone = (
        _starts_word(text, start)
        and _ends_word(text, match.end())
        and text[start - 1 : start] != "."
    )
    return Candidate(
        *match.span(),
        match[0].startswith(issuer_prefixes)
        and is_standalone
        and _passes_luhn(_extract_digits(match[0])),
    )


def _make_cued_number_parser(pattern: str, digit_counts: range) -> Parser:
    number_regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, free_from: int) -> Candidate | None:
        match = _starts_word(text, start) and number_regex.match(
            text, _CUE_SEPARATOR.match(text, end).end()
        )
        if not match:
            return None
        return Candidate(
            *match.span(),
            len(_extract_digits(match[0])) in digit_counts
            and _ends_word(text, match.end()),
        )

    return parse


def _parse_iban(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    country_start = start - 2
    if country_start < free_from or not (
        match := _starts_word(text, country_start) and _IBAN.match(text, country_start)
    ):
        return None
    iban = match[0].replace(" ", "")
    numeric_iban = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return Candidate(*match.span(), len(iban) >= 15 and int(numeric_iban) % 97 == 1)


def _parse_login(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    match = _USER_AND_PASSWORD.match(text, end)
    return Candidate(*match.span(), ":" in match[0]) if match else None


def _parse_street(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    match = _STREET_PREFIX.search(
        text, max(free_from, start - _MAX_STREET_PREFIX_LENGTH), start
    )
    return (
        Candidate(match.start(), end, True) if match and _ends_word(text, end) else None
    )


def _case_variants(*keywords: str) -> set[str]:
    return {
        variant
        for keyword in keywords
        for variant in (keyword, keyword.upper(), keyword.title(), keyword.capitalize())
    }


_KINDS: dict[str, tuple[Iterable[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": ([f".{digit}" for digit in string.digits], _parse_ip),
    "card": (string.digits, _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_phone),
    "embedded_card": (string.digits, _parse_embedded_card),
    "local_phone": (
        _case_variants("tel", "telephone", "phone", "mobile", "fax"),
        _make_cued_number_parser(r"\(?[0-9][ ().0-9-]{5,22}[0-9]", range(7, 16)),
    ),
    "ssn": (
        _case_variants("ssn", "social security"),
        _make_cued_number_parser(_GROUPED_DIGITS.pattern, range(9, 10)),
    ),
    "account": (
        _case_variants("account", "acct", "routing"),
        _make_cued_number_parser(_GROUPED_DIGITS.pattern, range(6, 21)),
    ),
    "iban": (string.digits, _parse_iban),
    "login": (["://"], _parse_login),
    "street": (
        [
            f" {suffix}"
            for suffix in "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd".split()
        ],
        _parse_street,
    ),
}
