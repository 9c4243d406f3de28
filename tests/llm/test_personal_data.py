"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.personal_data import personal_data_spans, redact_documents, scan_texts
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, to_records


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in re.findall("[0-9]", value)]


def passes_luhn_check(digits: list[int]) -> bool:
    return (
        sum(
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[d] if i % 2 else d
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


TEXT_FRAGMENTS = [
    *"@..+- (0a😀٣:",
    "1.2",
    "255",
    "256",
    "0000",
    "4111 1111",
    "b.c",
    "+12345",
    "x@y",
]
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def compute_expected_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(database=None, deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_anchor_based_scan_matches_full_regex_search(fragments):
    text = "".join(fragments)
    assert [
        span for span in scan_texts([text])[0] if span[0] in PII_PATTERNS
    ] == compute_expected_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 a@b.example@c.example", [("email", "a@b.example")]),
        ("1.2.3.4.5.6.7.8 and 300.1.1.1.1", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        ("4111-1111-1111-1111, 4111111111111112", [("card", "4111-1111-1111-1111")]),
        ("call +1 (202) 555-0100.", [("phone", "+1 (202) 555-0100")]),
        (
            "at [2001:db8::8a2e:7334], 12:30:45 or std::vector",
            [("ipv6", "2001:db8::8a2e:7334")],
        ),
        (
            "ftp://sam:opensesame@host/ and http://host:80/a",
            [("login", "sam:opensesame")],
        ),
        (
            "GB82 WEST 1234 5698 7654 32 NOW, GB83WEST12345698765432",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("SSN: 219-09-9999, ssn 000-12-3456", [("ssn", "219-09-9999")]),
        (
            "Account no. 12-345678; accounts 12345678; account 2024",
            [("account", "12-345678")],
        ),
        ("tel:555-0100 in a hotel 555-0101", [("local_phone", "555-0100")]),
        (
            'api_token = "0a1b2c3d4e5f", token gesture1, secret: ingredients.',
            [("secret", "0a1b2c3d4e5f")],
        ),
        (
            "at 12B Old Example Road, on the Road, 3 Long Streets",
            [("address", "12B Old Example Road")],
        ),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (pii_type, text[start:end]) for pii_type, start, end in scan_texts([text])[0]
    ] == expected


@pytest.mark.parametrize(
    "unit",
    [
        "7",
        "7.",
        "7 ",
        "+1",
        "@",
        "a@",
        ":",
        "a:",
        "://a:",
        "token=",
        "token=a",
        "AB12 ",
    ],
)
def test_scan_runs_in_linear_time_on_repeated_anchors(unit):
    start_time = time.process_time()
    scan_texts([unit * 100_000])
    assert time.process_time() - start_time < 5


def test_redaction_preserves_edge_case_rows_and_merges_overlapping_spans(
    spark, odd_rows
):
    pii_text = f"{'é ' * 100_000}1.2.3.4@mail.example.org or +1 202 555 0100"
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*odd_rows, (50, pii_text)])
    )
    redacted_text = f"{'é ' * 100_000}[EMAIL] or [PHONE]"
    updates = {"text": redacted_text, "n_chars": len(redacted_text)}
    expected = [
        row | updates if row["doc_id"] == 50 else row for row in to_records(docs_df)
    ]
    assert_same_rows(redact_documents(docs_df), expected)
    assert Counter(
        len(spans) for (spans,) in docs_df.select(personal_data_spans("text")).collect()
    ) == {0: 15, 3: 1}
    assert redact_documents(make_documents_df(spark, [])).collect() == []


def test_sample_pii_report_matches_regex_search(spark, data_dir, sample_documents):
    expected = []
    for doc in sample_documents:
        spans = compute_expected_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{pii_type}": sum(span[0] == pii_type for span in spans)
            for pii_type in PII_PATTERNS
        }
        expected.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
            }
        )
    assert all(
        any(row[f"n_{pii_type}"] for row in expected) for pii_type in PII_PATTERNS
    )
    assert_same_rows(
        queries.personal_data_report(spark, data_dir).drop("spans"), expected
    )
