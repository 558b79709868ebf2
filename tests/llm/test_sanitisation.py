"""Tests for redacting identifiers and the terms that reveal them. All personal data is synthetic."""

import re
from collections import Counter
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from tillsight.llm import jobs
from tillsight.llm.identifiers import find_identifiers
from tillsight.llm.sanitisation import DisclosureConfig, find_revealing_terms, sanitise

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"a@.-+ (1é",
    "a.b",
    "@x.y",
    "255",
    "256",
    "007",
    "1.2.3",
    "+1 555 ",
    "0100",
    CARD_NUMBER,
]
FILLER_DOCS = [
    (100 + n, "write to the zebra at home or call the ward") for n in range(60)
]


def is_card_number(digits: list[int]) -> bool:
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def find_identifiers_reference(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character in "0123456789"]

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_card_number(extract_digits(m))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, max_examples=2000)
def test_find_identifiers_matches_regex_reference(text):
    assert find_identifiers(text) == find_identifiers_reference(text)


def test_scans_long_words_and_numbers_in_linear_time():
    assert find_identifiers("a" * 10**6 + "@ " + "1" * 10**6 + ".2.3.4") == []


def test_revealing_terms_are_generalised_or_redacted_in_all_documents(big_spark):
    rows = [
        (1, "😀 write to Zebulon Quirk at zq@mail.example"),
        (2, "ZQ@mail.example: Quirk, Zebulon"),
        (3, "call Quirk or Zebulon at zq@mail.example"),
        (4, "the zebra at home"),
        (5, "call Quirk"),
        (None, f"call +1 {CARD_NUMBER[:9]}, 10.0.0.1, {CARD_NUMBER}"),
    ]
    actual = sanitise(
        documents(big_spark, rows + FILLER_DOCS + make_edge_case_rows())
    ).collect()
    expected = [
        (1, "😀 write to zeb* [REDACTED] at [EMAIL]"),
        (2, "[EMAIL]: [REDACTED], zeb*"),
        (3, "call [REDACTED] or zeb* at [EMAIL]"),
        rows[3],
        (5, "call [REDACTED]"),
        (None, "call [PHONE], [IP], [CARD]"),
    ]
    assert Counter((r.doc_id, r.text) for r in actual) == Counter(
        expected + FILLER_DOCS + make_edge_case_rows()
    )
    (spans,) = (list(map(tuple, row.spans)) for row in actual if row.doc_id == 1)
    assert spans == [("email", 28, 43), ("term", 11, 18), ("term", 19, 24)]
    assert_conflicting_columns_unchanged(actual)


def test_disclosure_score_is_mutual_information_with_protected_term(spark):
    rows = [(doc_id, "the Gout ward: colchicine") for doc_id in range(4)]
    terms_df = find_revealing_terms(
        documents(spark, rows + FILLER_DOCS),
        DisclosureConfig(protected=frozenset(["gout"])),
    )
    assert list(map(tuple, terms_df.collect())) == [("colchicine", 4.0, "[REDACTED]")]


def test_redacts_unique_name_near_single_occurrence_email(spark):
    # The name and email address are synthetic.
    rows = [(1, "write to Quirk at zq@mail.example")]
    actual = {
        row.doc_id: row.text
        for row in sanitise(documents(spark, rows + FILLER_DOCS)).collect()
    }
    assert actual == dict(FILLER_DOCS) | {1: "write to [REDACTED] at [EMAIL]"}


def test_cooccurrence_counts_distant_names_and_ignores_duplicate_documents(spark):
    # The messages, names and email addresses are synthetic.
    body = "write to the ward " * 10
    distinct_texts = [
        f"Quirk {body}{suffix} zq@mail.example" for suffix in ("at", "or")
    ]
    duplicate_texts = [f"Yonder {body}at y@mail.example"] * 2
    rows = list(enumerate([*distinct_texts, *duplicate_texts, "call Quirk or Yonder"]))
    actual = find_revealing_terms(documents(spark, rows + FILLER_DOCS)).collect()
    assert [row.term for row in actual] == ["quirk"]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_job_reports_all_regex_matches_and_flags_no_other_documents(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(medium_dir, "documents")
    }
    rows = jobs.personal_data(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any("term:" in row.spans for row in rows)
    for row in rows:
        spans = find_identifiers_reference(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(
            serialized_spans
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
