"""PII detection tests using hand-written cases and a full-text regex reference. All personal data is synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_table_rows,
    to_sorted_tuples,
)

SCANNER = pii.Scanner()


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    return (
        sum(
            d if i % 2 == 0 else (2 * d) % 10 + (d > 4)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@@..++-- ()a0019é🙂\n\0٣",
    "255",
    "256",
    "a.b",
    "1.2.3",
    "4111111111111111",
    "555 0100",
    "tel",
    "://",
]


@settings(max_examples=3000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_anchor_expansion_matches_full_text_search(text):
    assert [
        span for span in SCANNER.find(text) if span.kind in pii.CORE_KINDS
    ] == find_reference_matches(text)
    assert find_reference_matches(SCANNER.redact(text)) == []


@pytest.mark.parametrize(
    "text, expected",
    [
        ("🙂 write to jo.doe+x@mail.example.org.", "🙂 write to <EMAIL>."),
        ("a@b.c@d.e and a@b", "<EMAIL>@d.e and a@b"),
        (
            "192.0.2.1 but not 192.0.2.256 or 999.192.0.2.1",
            "<IP> but not 192.0.2.256 or 999.192.0.2.1",
        ),
        ("4111 1111-1111 1111, not 4111111111111112", "<CARD>, not 4111111111111112"),
        ("+1 (202) 555-0100 4111111111111111", "<PHONE> <EMBEDDED_CARD>"),
        ("378282246310005", "<EMBEDDED_CARD>"),
        ("Tel.: (030) 555-0100, hotel 20240101", "Tel.: <LOCAL_PHONE>, hotel 20240101"),
        ("SSN 000-12-3456; account no. 12345678", "SSN <SSN>; account no. <ACCOUNT>"),
        (
            "to GB82 WEST 1234 5698 7654 32, not GB83WEST12345698765432",
            "to <IBAN>, not GB83WEST12345698765432",
        ),
        ("ftp://jo:secret@host/file", "ftp://<LOGIN>@host/file"),
        ("at 12 Old Mill Road, on the High Street", "at <STREET>, on the High Street"),
        (
            "Version 2.0 of 2024-01-31 takes into account 3 cases, see https://example.org/@x",
            None,
        ),
    ],
)
def test_redacts_each_pii_kind_without_false_positives(text, expected):
    assert SCANNER.redact(text) == (expected or text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1", "+1 (", "tel ", "://", " St", "AB12 "]
)
def test_scan_time_is_linear_on_adversarial_input(unit):
    start_time = time.process_time()
    SCANNER.find(unit * 50_000 + "@")
    assert time.process_time() - start_time < 5


def test_redaction_and_spans_handle_edge_case_documents(spark):
    long_text = EDGE_CASE_DOCUMENTS[-1][1]
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (20, long_text + " a@b.example")], clashing=True
    )
    rows = docs_df.select(
        "doc_id", pii.redact_text("text"), pii.spans("text")
    ).collect()
    redacted_row = (
        20,
        long_text + " <EMAIL>",
        [("email", len(long_text) + 1, len(long_text) + 12)],
    )
    expected = [redacted_row, *[(*row, []) for row in EDGE_CASE_DOCUMENTS]]
    assert to_sorted_tuples(
        (i, text, list(map(tuple, spans))) for i, text, spans in rows
    ) == to_sorted_tuples(expected)


def test_query_matches_reference_on_sample_corpus(spark, data_dirs):
    actual = sorted(queries.personal_data(spark, data_dirs["medium"]).collect())
    texts = sorted(read_table_rows(data_dirs["medium"], "documents", "doc_id", "text"))
    for row, (i, text) in zip(actual, texts, strict=True):
        spans = find_reference_matches(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[:-1] == (
            i,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized_spans) and (
            not row.spans or re.search("[0-9]{3}|@", text) or spans
        )
