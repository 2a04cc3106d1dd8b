"""Tests for language identification, including accuracy on held-out documents."""

import itertools
import zlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from annals.llm.corpus import read_table
from annals.llm.language import (
    document_languages,
    drop_rejected,
    fit_language_model,
    identify_languages,
    select_training_rows,
)
from annals.runtime import local_frame
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(
        select_training_rows(read_table(spark, sample_dir, "documents"))
    )


def test_held_out_accuracy(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in rows) <= 0.005 * len(rows)


def test_short_text_scores_are_calibrated(spark, sample_dir, model):
    docs_df = read_table(spark, sample_dir, "documents").withColumn(
        "text", F.substring("text", 40, 6)
    )
    predictions_df = (
        identify_languages(docs_df, model)
        .join(docs_df, "doc_id")
        .filter("lang_pred != 'und'")
    )
    mean_score, accuracy = predictions_df.selectExpr(
        "avg(score)", "avg(int(lang = lang_pred))"
    ).first()
    assert mean_score == pytest.approx(accuracy, abs=0.08)


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    texts = [
        None,
        "",
        "12 + 34 !",
        "Съешь же ещё этих мягких французских булок",
        "これは日本語の文章です",
    ]
    predictions = (
        identify_languages(corpus(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.rejected for row in predictions)
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0)] * 3
    assert {row.lang_pred for row in predictions[3:]} <= set(model.languages)


def test_every_edge_case_row_gets_a_prediction(spark, model):
    predictions = identify_languages(
        corpus(spark, make_edge_case_rows()), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert identify_languages(corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("lang, expected", [(None, "und"), ("xx", "xx")])
def test_training_with_zero_or_one_label(spark, lang, expected):
    docs_df = corpus(spark, [(1, "some words"), (2, None)], lang)
    small_model = fit_language_model(docs_df)
    assert (
        identify_languages(docs_df.filter("doc_id = 1"), small_model).first().lang_pred
        == expected
    )
    assert [row.doc_id for row in drop_rejected(docs_df, small_model).collect()] == [1]


def copies(spark, count: int, text: str, lang: str):
    return spark.range(count).select(
        F.col("id").alias("doc_id"),
        F.lit(text).alias("text"),
        F.lit(lang).alias("lang"),
    )


@pytest.mark.parametrize("distinct", [1, 100])
def test_learns_every_language_despite_heavy_duplication(spark, distinct):
    # The texts are synthetic.
    error_page = "The page that you asked for could not be found on this server."
    minority_df = corpus(
        spark,
        [
            (n, generate_text(n, 30, "ка то ми рен сул о ан бер ли дор"))
            for n in range(distinct)
        ],
        "ru",
    )
    duplicates_df = copies(spark, 300_000, error_page, "en").union(
        copies(spark, 30_000, minority_df.first().text, "ru")
    )
    model = fit_language_model(
        duplicates_df.union(minority_df.select(*duplicates_df.columns))
    )
    assert {row[1::2] for row in identify_languages(minority_df, model).collect()} == {
        ("ru", False)
    }
    assert identify_languages(copies(spark, 1, error_page, "en"), model).first()[
        1::2
    ] == ("en", False)


def test_training_with_high_cardinality_labels(spark):
    docs_df = local_frame(
        spark,
        [(n, generate_text(n, 5), f"l{n}") for n in range(1001)],
        "doc_id long, text string, lang string",
    )
    large_model = fit_language_model(docs_df)
    assert (
        len(large_model.languages)
        == identify_languages(docs_df, large_model).filter("lang_pred != 'und'").count()
        == 1001
    )


def test_logits_match_mean_embedding_reference(model):
    def hash_to_bucket(ngram: str) -> int:
        hash_value = ord(ngram[0]) + 1
        for character in ngram[1:]:
            hash_value = (hash_value * 0x01000193 ^ ord(character)) * 0x9E3779B1 % 2**32
        return hash_value * len(model.table) >> 32

    texts = [
        text for _, text in make_edge_case_rows() if any(map(str.isalpha, text or ""))
    ]
    for text, logits in zip(texts, model.evidence(texts)[0], strict=True):
        words = [
            "\0" + "".join(chars) + "\0"
            for is_alpha, chars in itertools.groupby(text.lower(), str.isalpha)
            if is_alpha
        ]
        ngrams = [
            word[i : i + size]
            for word in words
            for size in (2, 3, 4)
            for i in range(len(word) - size + 1)
        ]
        mean_embedding = model.table[list(map(hash_to_bucket, ngrams)), :-1].mean(
            axis=0, dtype=float
        )
        assert logits == pytest.approx(
            mean_embedding @ model.output, rel=1e-3, abs=1e-3
        )


def test_ties_resolve_to_first_language(model):
    [(language, score, _)] = replace(model, output=0 * model.output).predict(
        ["some words"]
    )
    assert (language, score) == (
        min(model.languages),
        pytest.approx(1 / len(model.languages)),
    )
