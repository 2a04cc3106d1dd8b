"""Tests for license scanning, checked against a brute-force comparison of every block with every template."""

import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from annals.llm.licenses import (
    PHRASES,
    TEMPLATES,
    LicenseTemplate,
    license_scan,
    find_matching_blocks,
    scan_licenses,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    read_sample_rows,
)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def places(text: str | None) -> list[int]:
    tokens = words(text)
    return [
        i
        for i in range(len(tokens))
        for phrase in PHRASES
        if tokens[i : i + len(phrase.split())] == phrase.split()
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_filters_keep_all_matching_blocks(spark, no_broadcast, threshold):
    rng = random.Random(0)
    notices = [
        apply_random_edits(t.text, seed, rng.randint(0, 2))
        for seed, t in enumerate(TEMPLATES * 3)
    ]
    rows = [
        (i, f"{generate_text(i, rng.randrange(80))} {notice} {rng.choice(notices)}")
        for i, notice in enumerate(notices)
    ]
    stride = math.ceil(1.25 * max(len(words(t.text)) for t in TEMPLATES))
    expected = []
    for (doc_id, text), template in itertools.product(rows, TEMPLATES):
        doc_bigrams = list(itertools.pairwise(words(text)))
        template_bigrams = set(itertools.pairwise(words(template.text)))
        for block in range(len(doc_bigrams) // stride + 1):
            containment = len(
                template_bigrams
                & set(doc_bigrams[block * stride : (block + 2) * stride])
            ) / len(template_bigrams)
            expected += [(doc_id, block, template.label, containment)] * (
                containment >= threshold
            )
    matches_df = find_matching_blocks(
        corpus(spark, rows), threshold=threshold
    ).withColumn("doc_id", F.expr("bigint(split(key, ':')[0])"))
    assert len(expected) > 100
    assert_same_rows(
        collect_sorted_rows(matches_df, "doc_id", "block", "label", "containment"),
        expected,
    )


def test_assigns_labels_of_best_matching_templates(spark):
    lgpl_notice = next(t.text for t in TEMPLATES if t.label == "lgpl").replace(
        " ", "\n * "
    )
    cases = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "LICENSED UNDER CC BY 4.0. All rights reserved": [
            "all-rights-reserved",
            "cc-by",
        ],
        f"{generate_text(0, 29)} {lgpl_notice}": ["gpl", "lgpl"],
        "Released under the new license; submit license fees": [],
    }
    results = (
        scan_licenses(corpus(spark, list(enumerate(cases)))).orderBy("doc_id").collect()
    )
    assert [row.labels for row in results] == list(cases.values())
    assert [row.score for row in results] == [1, 1, 1, 0]


def test_adjacent_notices_and_tied_templates_keep_all_labels(spark):
    long_form = "The text is licensed under a Creative Commons {} License."
    cases = {
        f"Images licensed under CC BY-NC 4.0. {long_form.format('Attribution 4.0 International')}": "cc-by,cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0. Licensed under CC BY 4.0.": "cc-by,cc-by-nc-sa",
        long_form.format("Attribution-NoDerivatives 4.0 International"): "cc-by-nd",
        long_form.format(
            "Attribution-NonCommercial-NoDerivs 3.0 Unported"
        ): "cc-by-nc-nd",
        "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
    }
    results = (
        scan_licenses(corpus(spark, list(enumerate(cases)))).orderBy("doc_id").collect()
    )
    assert [",".join(row.labels) for row in results] == list(cases.values())
    tied_templates = [
        LicenseTemplate(label, "family", f"one two three four five {label}")
        for label in ("left", "right")
    ]
    assert scan_licenses(
        corpus(spark, [(1, "one two three four five")]), tied_templates
    ).first().labels == ["left", "right"]


def test_phrase_positions_and_word_counts_on_edge_case_rows(spark):
    texts = [
        "MIT-License,mit\nLICENSE",
        "émit license MİT license",
        "the General_Public license",
        "apache licenses mit",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    result_df = scan_licenses(corpus(spark, rows)).selectExpr(
        "doc_id", "n_words", "string(places)"
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(doc_id, len(words(text)), str(places(text))) for doc_id, text in rows],
    )
    assert scan_licenses(corpus(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    report_df = license_scan(spark, sample_dir)
    reference_rows = [
        (doc_id, len(words(text)), places(text))
        for doc_id, text in read_sample_rows(spark, sample_dir)
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
        )
        for doc_id, n_words, positions in reference_rows
    ]
    assert_same_rows(
        collect_sorted_rows(
            report_df, "doc_id", "n_words", "n_base", "first_word", "last_word"
        ),
        expected,
    )
    text_by_id = dict(read_sample_rows(spark, sample_dir))
    for row in report_df.collect():
        normalised_text = f" {' '.join(words(text_by_id[row.doc_id]))} "
        expected_labels = sorted(
            label
            for phrase, label in PHRASES.items()
            if f" {phrase} " in normalised_text
        )
        assert row.base_labels == ",".join(expected_labels) and set(
            expected_labels
        ) <= set(row.labels.split(","))
        assert (row.score >= 0.8) == bool(row.labels)
    assert not uses_python_udf(report_df)
