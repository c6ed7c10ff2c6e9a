"""Test PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm import jobs, pii
from tests.llm.corpus import collect_sorted_by_id, create_documents_df


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    luhn_sum = sum(
        sum(extract_digits(str(d * (1 + i % 2))))
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_spans_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(text):
    return pii.scan(pa.array([text]))[0][1]


FRAGMENTS = [*"@@...++-- ()aZ_é\n019"]
FRAGMENTS += ["a@b.c", "1.2.3", "255", "256", "0000", "4242 4242", "+1 234"]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=6, max_size=30).map("".join))
def test_anchor_expansion_matches_reference_regexes(text):
    assert [
        span for span in scan_spans(text) if span.kind in PII_PATTERNS
    ] == find_spans_by_regex(text)


@pytest.mark.parametrize(
    ("before", "kind", "value", "after"),
    [
        ("Tel: ", "local_phone", "(020) 555-0100", ". Call"),
        ("at [", "ipv6", "2001:db8::8a2e:7334", "]"),
        ("ftp://", "login", "ann:letmein", "@localhost/x"),
        ("lives at ", "street", "221 Old Sample Street", ", upstairs"),
        ("IBAN: ", "iban", "GB82 WEST 1234 5698 7654 32", " OK"),
        ("Account No. ", "account", "12-345678", " is shut"),
        ("SSN ", "ssn", "123-45-6789", ""),
        ('db_password = "', "secret", "not.real123", '"'),
        ("key ", "access_key", "AKIA" + "EXAMPLE0" * 2, " here"),
    ],
)
def test_detects_additional_pii_types_from_context(before, kind, value, after):
    assert scan_spans(before + value + after) == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "std::vec::new at 12:30:45, see https://example.com:8080/a@b",
        "the password is required; token: expired; secret=unknown_value",
        "IBAN GB83 WEST 1234 5698 7654 32, SSN 000-12-3456, hotel: 12345678",
        "2 miles down the road in ASIA, version 1.2.3, 5 Main Streets",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert scan_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["@", "a@", "1", "1.", "+1", ":", "://", "iban ", "token="]
)
def test_scans_entire_text_with_many_repeated_anchors(unit):
    text = unit * 50_000 + " x@y.z"
    assert scan_spans(text)[-1] == ("email", len(text) - 5, len(text))


def test_job_output_matches_reference_regexes(spark, mixed_dir, mixed_texts):
    for row, text in zip(
        collect_sorted_by_id(jobs.personal_data(spark, mixed_dir)),
        mixed_texts,
        strict=True,
    ):
        spans = find_spans_by_regex(text or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in PII_PATTERNS
        ] == serialized_spans
        for kind in PII_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [None, "", "plain 😀", "😀 me@10.0.0.1, +1 202 555 0100!"]
    redacted_rows = collect_sorted_by_id(
        pii.redact_pii(create_documents_df(spark, texts))
    )
    assert [row["text"] for row in redacted_rows] == [
        *texts[:3],
        "😀 [EMAIL], [PHONE]!",
    ]
    assert {row["pii"] for row in redacted_rows} == {"own"}
