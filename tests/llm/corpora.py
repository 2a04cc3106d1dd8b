"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.runtime import local_frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key id row words spans block copies length offset class_id keep found clean rank _salt _key a.b".split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ka to mi ren sul o an ber li que dor é ün",
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, duplicate rows, and null and duplicate ids."""
    texts = [
        None,
        "",
        " ",
        "\n\n",
        "?!",
        "x",
        "😀 \0 İ ß ǅ",
        "a" * 5000,
        "ab " * 900,
        generate_text(1, 30_000),
        generate_text(2, 90),
    ]
    return [
        *enumerate(texts),
        (10, generate_text(2, 90)),
        (10, generate_text(3, 90)),
        (None, generate_text(4, 90)),
        (None, None),
        (-(2**62), "b"),
    ]


def corpus(
    spark: SparkSession,
    rows: list[tuple[int | None, str | None]],
    lang: str | None = None,
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns that collide with internal names."""
    document_rows = [
        (doc_id, text, lang, None, text and len(text) or 0) for doc_id, text in rows
    ]
    return (
        local_frame(spark, document_rows, DOCUMENT_SCHEMA)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def read_sample_rows(spark: SparkSession, data_dir: str) -> list[tuple[int, str]]:
    return [
        tuple(row)
        for row in spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
