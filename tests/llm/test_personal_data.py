"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re
import time

import pytest

from annals.llm.personal_data import (
    BASE_KINDS,
    find_spans,
    personal_data_scan,
    redact,
    redact_personal_data,
    scan_personal_data,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import corpus, make_edge_case_rows, read_sample_rows


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate, digits: 8 <= len(digits) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def find_pii_matches(text: str, **kwargs) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end]) for kind, start, end, _ in find_spans(text, **kwargs)
    ]


def test_base_kinds_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"a_@@..--  ++()😀٣\n",
        *"b.c 0 1 12 255 256 1.2 0007 4111 1111 4111111111111111".split(),
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        spans = [
            span[:3]
            for span in find_spans(text, always=BASE_KINDS)
            if span[0] in BASE_KINDS
        ]
        assert spans == find_reference_spans(text), text
        seen_kinds.update(kind for kind, *_ in spans)
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    "kind, sentence, valid, invalid",
    [
        ("card", "Pay with {} today.", "4111 1111 1111 1111", "4111 1111 1111 1112"),
        ("issued_card", "Pay with {} today.", "3782 822463 10005", "3782 822463 10006"),
        (
            "issued_card",
            "Pay with {} 12 2031 today.",
            "5555-5555-5555-4444",
            "5555-5555-5555-4445",
        ),
        (
            "iban",
            "Send it to {} AT ONCE.",
            "GB82 WEST 1234 5698 7654 32",
            "GB83 WEST 1234 5698 7654 32",
        ),
        ("iban", "({})", "NO9386011117947", "NO93860111179470"),
        ("ipv6", "Seen from {}.", "2001:db8::8a2e:370:7334", "12:30:45"),
        ("local_phone", "Please call {}.", "(415) 555-0132", "(415) 555"),
        ("local_phone", "Téléphone : {}", "01 99 00 12 34", "00 00 00 00 00"),
        ("ssn", "Her SSN is {}.", "078-05-1120", "666-05-1120"),
        ("npi", "The provider {} signed.", "1234567893", "1234567890"),
        ("routing", "Routing number {}", "123456780", "123456789"),
        (
            "nir",
            "Sécurité sociale : {}",
            "2 55 08 14 168 025 38",
            "2 55 08 14 168 025 39",
        ),
        ("dni", "Firmado por {}.", "12345678Z", "12345678A"),
        ("birth_date", "Geboren am {} in der Stadt.", "29.02.1980", "29.02.1981"),
    ],
)
def test_validators_accept_only_valid_pattern_matches(kind, sentence, valid, invalid):
    assert find_pii_matches(sentence.format(valid)) == [(kind, valid)]
    assert find_pii_matches(sentence.format(invalid)) == []


def test_context_words_adjust_score():
    def get_score(text: str) -> float:
        return find_spans(text, least_score=0)[0][3]

    assert (
        get_score("client 10.2.3.4")
        > get_score("see 10.2.3.4")
        > 0.5
        > get_score("version 10.2.3.4")
    )
    assert get_score("10.2.3.4 is the host") == get_score("client 10.2.3.4")
    assert (
        get_score("client" + " " * 60 + "10.2.3.4")
        == get_score("ghost" + " " * 45 + "10.2.3.4")
        == get_score("see 10.2.3.4")
    )
    assert find_pii_matches("version 10.2.3.4") == [] and find_pii_matches(
        "version 10.2.3.4", always=BASE_KINDS
    )
    assert (
        find_pii_matches("Lot 078-05-1120 of 29.02.1980, item 1234567893, 415-555-0132")
        == []
    )


def test_adversarial_inputs_take_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1 ",
        "1.",
        "a@",
        "a.",
        "+1",
        "+1 ",
        "1:",
        "AT11",
        "@a.",
        "0",
        "(",
    ):
        find_spans(f"x@ +1{fragment * 100_000}.1.1.1 :1: GB00", always=BASE_KINDS)
    assert time.process_time() - start_time < 20


def test_overlapping_spans_are_redacted_with_one_placeholder():
    text = "😀 Write to 10.0.0.1@mail.example.org or +44 20 7946 0018."
    assert redact(text, find_spans(text)) == "😀 Write to [EMAIL] or [PHONE]."


def test_edge_case_rows_are_fully_scanned_and_redacted_in_place(spark):
    long_text = "word " * 200_000 + "ann@example.org"
    rows = [
        *make_edge_case_rows(),
        (50, long_text),
        (50, long_text),
        (51, "no data, just 12 words"),
    ]
    docs_df = corpus(spark, rows)
    scanned_df = scan_personal_data(docs_df)
    expected_starts = [
        (doc_id, [len(long_text) - 15] * (text == long_text)) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(scanned_df, "doc_id", "spans.start"), expected_starts
    )

    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected_redacted = [
        (doc_id, text and text.replace("ann@example.org", "[EMAIL]"))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars"),
        [(*row, len(row[1] or "")) for row in expected_redacted],
    )
    assert (
        scan_personal_data(corpus(spark, [])).collect()
        == redact_personal_data(corpus(spark, [])).collect()
        == []
    )


def test_all_scan_columns_match_reference_on_sample_data(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in personal_data_scan(spark, sample_dir).collect()
    }
    rows = read_sample_rows(spark, sample_dir)
    assert len(results_by_id) == len(rows)
    for doc_id, text in rows:
        spans, row = find_reference_spans(text), results_by_id[doc_id]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and (row.score > 0) == bool(
            row.spans
        )


def test_scan_has_no_shuffle_and_evaluates_udf_once(spark, sample_dir, capsys):
    personal_data_scan(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
