"""Tests for secret scanning and redaction. All credentials are fake."""

import base64
import hashlib
import math
import random
import re
import string
import time
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from annals.llm.secrets import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    WINDOW_CHARS,
    peak_entropy,
    redact_secrets,
    scan_secrets,
    secret_scan,
)
from annals.runtime import local_frame
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    read_sample_rows,
)

PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
RANDOM_KEY = "q7Zp2LwX9vKd4RtB8nYc3HsF6jMg1UaE"


def find_reference_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(1), rank, kind, match.end(1))
        for rank, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_reference(spark):
    fragments = [
        "TOKEN",
        "api_key",
        "passwd",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "😀",
        "abcde",
        "f",
        "0f3a" * 6,
        "AKIA",
        "Q7" * 8,
        "\n",
        "ſecret=",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([6, 30, 4000]))) for _ in range(60)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(["token=token: abcdefg", "é token = 'abcdef' " * 700, *texts], 100),
    ]
    actual = [
        (doc_id, str([(s.kind, s.start, s.end) for s in spans if s.kind != "entropy"]))
        for doc_id, spans in scan_secrets(corpus(spark, rows)).collect()
    ]
    assert_same_rows(
        actual,
        [(doc_id, str(find_reference_pattern_spans(text))) for doc_id, text in rows],
    )


def test_peak_entropy_is_maximum_over_sliding_windows(spark):
    rng = random.Random(1)
    strings = [
        "".join(
            rng.choices(string.ascii_letters[:size], k=rng.randint(WINDOW_CHARS, 90))
        )
        for size in range(1, 52)
    ]

    def compute_entropy(window: str) -> float:
        return -sum(
            n / WINDOW_CHARS * math.log2(n / WINDOW_CHARS)
            for n in Counter(window).values()
        )

    entropy_df = local_frame(spark, zip(strings), "text string").select(
        "text", peak_entropy(F.col("text"))
    )
    for text, peak in entropy_df.collect():
        assert peak == pytest.approx(
            max(
                compute_entropy(text[i : i + WINDOW_CHARS])
                for i in range(len(text) - WINDOW_CHARS + 1)
            ),
            abs=1e-9,
        )


def test_flags_high_entropy_strings_and_ignores_benign_ones(spark):
    secrets = [
        RANDOM_KEY,
        "a" * 40 + RANDOM_KEY,
        "9233A8ECF7C5B09FE5949719B6B82BC4",
        "ghp_x8Kq2mVz7LpR4wYt9NcB3dFh6JsA1eGu5",
    ]
    benign = [
        "3f2b8c1e-9d47-4a60-b5e3-7c81d0f2a946",
        f"sha256-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
        "src/main/java/org/QuickBrownFoxJumps/v2/Widget",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626",
    ]
    docs_df = corpus(
        spark, list(enumerate(f"see {text} here" for text in secrets + benign))
    )
    flagged_df = scan_secrets(docs_df).filter(
        "exists(spans, span -> span.kind = 'entropy')"
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (index,) for index in range(len(secrets))
    ]
    assert (
        scan_secrets(docs_df.filter("doc_id = 0"), allow_list=["^q7Z"]).first().spans
        == []
    )


def test_detects_keys_after_prefixes_and_in_paths(spark):
    # These keys are fake.
    lower_key = "x7k2m9q4w1z8r5t3y6u0p2n4b7v9c1j5"
    upper_hex = "DC6486C479E84C94EFCE4BEA7169EF7D"
    cases = {
        f"key-{lower_key}": "key-[SECRET]",
        f"key_{upper_hex}": "key_[SECRET]",
        f"KEY+{lower_key.upper()}": "KEY+[SECRET]",
        f"0x{upper_hex}": "[SECRET]",
        f"é https://host.test/v1/{lower_key}/hooks/{lower_key[::-1]}?a": "é https://host.test/v1/[SECRET]/hooks/[SECRET]?a",
    }
    benign = [
        f"sha256-{lower_key}",
        f"dummy-{lower_key}",
        "users/3f2b8c1e-9d47-4a60-b5e3-7c81d0f2a946/posts",
        "x86/thequickbrownfoxjumps2024/index",
        "pi-31415926535897932384626",
    ]
    cases |= {text: text for text in benign}
    docs_df = corpus(spark, list(enumerate(cases)))
    assert [
        row.text for row in redact_secrets(docs_df).orderBy("doc_id").collect()
    ] == list(cases.values())
    assert [
        len(row.spans) for row in scan_secrets(docs_df).orderBy("doc_id").collect()
    ] == [text.count("[SECRET]") for text in cases.values()]


def test_allowlisted_word_exempts_only_its_own_path_segment(spark):
    texts = [
        f"https://host.test/{segment}/{RANDOM_KEY}?a"
        for segment in ("examples", "101234567")
    ]
    benign = [
        f"https://host.test/keys/{RANDOM_KEY}EXAMPLE",
        f"sha384-{RANDOM_KEY}/{RANDOM_KEY}",
    ]
    redacted = (
        redact_secrets(corpus(spark, list(enumerate(texts + benign))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [
        text.replace(f"/{RANDOM_KEY}", "[SECRET]") for text in texts
    ] + benign


def find_reference_entropy_spans(text: str) -> list[tuple[int, int]]:
    """Return the spans detected by entropy rather than by pattern, recomputing each window from scratch."""

    def is_allowed(token: str, anchored: bool) -> bool:
        patterns = (
            pattern for pattern in ALLOW_LIST if pattern.startswith("^") == anchored
        )
        return any(regex.search(pattern, token, regex.ASCII) for pattern in patterns)

    def is_likely_secret(token: str) -> bool:
        threshold = next(
            (
                bits
                for pattern, bits in CHARACTER_CLASSES.items()
                if re.search(pattern, token)
            ),
            math.inf,
        )
        window_counts = (
            Counter(token[i : i + WINDOW_CHARS]).values()
            for i in range(len(token) - WINDOW_CHARS + 1)
        )
        peak = max(
            -sum(n / WINDOW_CHARS * math.log2(n / WINDOW_CHARS) for n in counts)
            for counts in window_counts
        )
        return peak >= threshold and not is_allowed(token, anchored=True)

    def mask_allowed(path: re.Match) -> str:
        segments = (
            " " * len(segment) if is_allowed(segment, anchored=False) else segment
            for segment in path[0].split("/")
        )
        return (
            " " * len(path[0])
            if is_allowed(path[0], anchored=True)
            else "/".join(segments)
        )

    candidate_pattern = "[A-Za-z0-9+/_-]{20,}={0,2}"
    spans = []
    for match in re.finditer(
        candidate_pattern, re.sub(candidate_pattern, mask_allowed, text)
    ):
        if is_likely_secret(match[0]):
            spans.append(match.span())
        elif not is_allowed(match[0], anchored=True):
            for submatch in re.compile("[A-Za-z0-9]{20,}").finditer(
                text, *match.span()
            ):
                tokens = (
                    token
                    for letters in ("A-Fa-f", "A-Z", "a-z")
                    for token in re.findall(f"[0-9{letters}]{{20,}}", submatch[0])
                )
                spans += [submatch.span()] * any(map(is_likely_secret, tokens))
    return spans


def test_entropy_spans_match_reference(spark):
    rng = random.Random(2)
    alphabets = [
        string.hexdigits,
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "ab1",
    ]

    def make_fragment() -> str:
        key = "".join(rng.choices(rng.choice(alphabets), k=rng.choice([8, 19, 20, 32])))
        return rng.choice(
            [key, key, key, "example", "docs", "sha256-", "😀"]
        ) + rng.choice([*"//-_+= ", "  ", ""])

    rows = [(n, "".join(make_fragment() for _ in range(12))) for n in range(150)]
    spans_df = (
        scan_secrets(corpus(spark, rows))
        .selectExpr("doc_id", "inline(spans)")
        .filter("kind = 'entropy'")
    )
    expected = [
        (n, *span) for n, text in rows for span in find_reference_entropy_spans(text)
    ]
    assert len(expected) > 200
    assert_same_rows(collect_sorted_rows(spans_df, "doc_id", "start", "end"), expected)


def test_long_base64_string_is_redacted_about_as_fast_as_prose(spark):
    def time_redaction(text: str) -> tuple[float, str]:
        start_time = time.perf_counter()
        [row] = redact_secrets(corpus(spark, [(1, text)])).collect()
        return time.perf_counter() - start_time, row.text

    encoded = base64.b64encode(random.Random(0).randbytes(375_000)).decode()
    (prose_seconds, _), (encoded_seconds, redacted) = time_redaction(
        generate_text(0, 60_000)
    ), time_redaction(f"data: {encoded} end")
    assert redacted == "data: [SECRET] end" and encoded_seconds < 3 * prose_seconds + 2


def test_redaction_changes_only_the_secrets(spark):
    cases = {
        100: (
            f"﻿😀 token = '{'0f3a9c' * 6}', {RANDOM_KEY}﻿",
            "﻿😀 token = '[SECRET]', [SECRET]﻿",
        ),
        101: (RANDOM_KEY, "[SECRET]"),
        102: ("é passwd:hunter22 " * 400, "é passwd:[SECRET] " * 400),
    }
    docs_df = corpus(
        spark,
        [
            *make_edge_case_rows()[:7],
            *((doc_id, text) for doc_id, (text, _) in cases.items()),
        ],
    )
    expected_df = corpus(
        spark,
        [
            *make_edge_case_rows()[:7],
            *((doc_id, text) for doc_id, (_, text) in cases.items()),
        ],
    )
    assert redact_secrets(docs_df).columns == docs_df.columns
    assert collect_sorted_rows(redact_secrets(docs_df)) == collect_sorted_rows(
        expected_df
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    report_df = secret_scan(spark, sample_dir)
    expected = []
    for doc_id, text in read_sample_rows(spark, sample_dir):
        spans = find_reference_pattern_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS),
                digest,
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            report_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        ),
        expected,
    )
    assert not uses_python_udf(report_df)


def test_empty_corpus_returns_no_rows(spark):
    assert scan_secrets(corpus(spark, [])).collect() == []
