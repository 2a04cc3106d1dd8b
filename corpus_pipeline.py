"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results
are materialized as Parquet, so losing an executor recomputes at most part of the current stage.

All stages but the last return rows of ``docs`` with every column preserved, regardless of its name. Texts
of any length are evaluated without truncation, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from annals.llm import decontamination, language, near_duplicates, packing, secrets
from annals.llm.corpus import read_table
from annals.llm.tokenizer import tokenizer_path
from annals.runtime import ScratchSpace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the labelled texts.

    Duplicate texts count once in training and are kept or dropped together. Ties between languages score low.
    """
    return language.drop_rejected(
        docs, language.fit_language_model(language.select_training_rows(docs))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the lowest ``doc_id`` per group.

    Null and empty texts form one group, null ids sort last, and id ties are broken by the text digest.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain a ``benchmark`` item or a variant of one.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No rows are dropped.

    Null texts stay null, duplicate rows are redacted identically, and overlapping secrets share one placeholder.
    """
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of every text chunk in 2048-token sequences; an empty text takes one token.

    Null texts are treated as empty, very long texts span several sequences, and every duplicate row is packed.
    """
    return packing.build_packing_index(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Only the final stage's table is retained in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for name, stage in filters:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        # The packing stage writes its own result as a Parquet table.
        return last_stage(spark, docs, sf_dir)
