"""Language identification with a bag of subwords (Joulin et al., 2016).

Each text is represented by the mean embedding of its hashed character n-grams and classified by a linear
softmax layer. The model is trained with stochastic gradient descent on a bounded sample of labelled
passages. Held-out passages are then used to calibrate its scores and rejection thresholds.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.corpus import read_table, text_or_empty
from annals.llm.vectors import to_letter_code_points, pieces
from annals.operators.skew import Lookup

UNDETERMINED = "und"
NUM_FOLDS = 5

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
_EPOCHS = 3
_LEARNING_RATE = 1.0
# Passages cycle through these lengths so that training and calibration also cover short texts.
_PASSAGE_LENGTHS = (12, 24, 48, 96, 192, 384)
_MIN_STEPS = 4000
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier whose size depends only on the number of hash buckets and languages.

    Row ``b`` of ``table`` is the embedding of bucket ``b``, followed by 1 if the bucket was seen in training.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    least_score: float = 0.0
    least_familiar: float = 0.0

    def evidence(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, n-gram coverage (the fraction seen in training) and n-gram count."""
        bags = hash_char_ngrams(texts)
        sums = np.zeros((len(bags), _EMBEDDING_DIM + 1), np.float32)
        ones = np.ones(1 << 14, np.float32)
        for total, bag in zip(sums, bags, strict=True):
            for start in range(0, len(bag), len(ones)):
                chunk = bag[start : start + len(ones)]
                total += ones[: len(chunk)] @ self.table.take(chunk, axis=0)
        ngram_counts = np.array([len(bag) for bag in bags])
        means = sums / np.maximum(ngram_counts, 1)[:, None]
        return means[:, :-1] @ self.output, means[:, -1], ngram_counts

    def probabilities(self, logits: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities. The temperature falls with text length, up to the maximum passage length."""
        relative_lengths = np.minimum(
            ngram_counts / (len(_NGRAM_ORDERS) * max(_PASSAGE_LENGTHS)), 1.0
        )
        return _softmax(
            logits * self.sharpness * relative_lengths[:, None] ** self.growth
        )

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        logits, coverage, ngram_counts = self.evidence(texts)
        if not self.languages:
            return [(UNDETERMINED, 0.0, not count) for count in ngram_counts]
        probs = self.probabilities(logits, ngram_counts)
        best_indices = probs.argmax(axis=1)
        scores = probs.max(axis=1)
        rejected_mask = (scores < self.least_score) | (coverage < self.least_familiar)
        return [
            (
                (self.languages[index], float(score), bool(is_rejected))
                if count
                else (UNDETERMINED, 0.0, True)
            )
            for index, score, is_rejected, count in zip(
                best_indices, scores, rejected_mask, ngram_counts, strict=True
            )
        ]


def hash_char_ngrams(texts: list[str]) -> list[np.ndarray]:
    """Hash each text's character n-grams into buckets. N-grams include word boundaries but never span two words."""
    codes, offsets = to_letter_code_points(texts, with_digits=False)
    size = len(codes)
    codes = np.concatenate([codes, np.zeros(max(_NGRAM_ORDERS), np.uint32)])
    is_letter = codes > 0
    buckets = np.empty((size, len(_NGRAM_ORDERS)), np.int32)
    valid = np.empty((size, len(_NGRAM_ORDERS)), bool)
    hashed = codes[:size] + np.uint32(1)
    within_word = np.ones(size, bool)
    for column, order in enumerate(_NGRAM_ORDERS):
        hashed = (
            hashed * np.uint32(0x01000193) ^ codes[order - 1 :][:size]
        ) * np.uint32(0x9E3779B1)
        buckets[:, column] = hashed >> (32 - _BUCKET_BITS)
        valid[:, column] = (
            within_word if column else is_letter[:size] | is_letter[1:][:size]
        )
        within_word &= is_letter[order - 1 :][:size]
    return [
        buckets[start:end][valid[start:end]]
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 4_000,
    max_passages: int = 16_000,
    precision: float = 0.98,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    The sample is bounded: about ``max_documents`` distinct texts are split into passages of at most 384
    characters, and up to ``max_passages`` are collected to the driver. Both samples are selected by text
    hash and stratified evenly by language, and there may be as many languages as passages. The model is
    therefore independent of row order and duplicate texts.

    A text is rejected if its score is below the lowest threshold that achieves ``precision`` on the
    calibration set, or if its share of unseen n-grams is far higher than in that set.
    """
    passages = _sample_passages(labelled_docs, max_documents, max_passages)
    languages = tuple(sorted({row.lang for row in passages}))
    labels = np.array([languages.index(row.lang) for row in passages], int)
    # Always keep the first passage of each language in the training set.
    held_out = np.arange(len(passages)) % 8 == 7
    held_out[np.unique(labels, return_index=True)[1]] = False
    texts = np.array([row.passage for row in passages], object)
    model = _train_sgd(
        languages, hash_char_ngrams(list(texts[~held_out])), labels[~held_out]
    )
    return (
        _calibrate(model, list(texts[held_out]), labels[held_out], precision)
        if held_out.any()
        else model
    )


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``rejected`` for the full text, which must not be null."""
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_params.value)
        return pa.array(
            [
                row
                for _, batch in pieces(texts)
                for row in local_model.predict(batch.to_pylist())
            ],
            _PREDICTION_TYPE,
        )

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely ``lang_pred``, its ``score`` and ``rejected`` for each input row.

    Null texts and texts without letters are labelled ``und`` with score 0 and rejected. A model fitted
    on no data predicts ``und`` for every text and rejects only those cases. Ties are broken
    alphabetically by language. Long texts are not truncated, duplicate rows are preserved, extra
    columns are ignored, and empty input produces empty output.
    """
    prediction = predict_language(docs.sparkSession, model, text_or_empty())
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, preserving all columns."""
    return docs.filter(
        ~predict_language(docs.sparkSession, model, text_or_empty())["rejected"]
    )


def is_held_out() -> Column:
    """Return a predicate for the held-out fold, assigned by ``doc_id`` hash. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0,
        F.lit(False),
    )


def select_training_rows(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull() & ~is_held_out())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the ``held_out`` fold."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(select_training_rows(docs))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def _sample_passages(
    labelled_docs: DataFrame, max_documents: int, max_passages: int
) -> list:
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = Lookup(
        valid_docs.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")),
        ["lang"],
    )
    if lang_counts.is_empty:
        return []
    docs_per_lang = -(-max_documents // lang_counts.frame.count())
    # Shuffle only texts likely to have a language's lowest hashes. The margin covers sampling and count estimate error.
    hashed_docs = lang_counts.join(valid_docs).withColumn(
        "lot", F.pmod(F.xxhash64("text"), F.lit(1 << 50)) / (1 << 50)
    )
    candidates = hashed_docs.filter(
        F.col("lot") * F.col("texts") < 1.3 * docs_per_lang + 30
    ).distinct()
    ranked_docs = candidates.selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY lot, text) AS place"
    )
    # Each regex match yields one passage of each length, in separate capture groups.
    pattern = "(?s)(?=.)" + "".join(f"(.{{0,{length}}})" for length in _PASSAGE_LENGTHS)
    groups = [
        F.regexp_extract_all("text", F.lit(pattern), n + 1)
        for n in range(len(_PASSAGE_LENGTHS))
    ]
    passages = ranked_docs.filter(F.col("place") <= docs_per_lang).select(
        "lang", F.explode(F.concat(*groups)).alias("passage")
    )
    valid_passages = passages.filter(F.col("passage").rlike(r"\p{L}")).withColumn(
        "lot", F.xxhash64("passage", "lang")
    )
    # Sample round-robin so that each language contributes an equal share, or all its passages if it has fewer.
    ranked_passages = valid_passages.selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY lot) AS place"
    )
    return (
        ranked_passages.orderBy("place", "lot")
        .limit(max_passages)
        .select("lang", "passage")
        .collect()
    )


def _train_sgd(
    languages: tuple[str, ...], bags: list[np.ndarray], labels: np.ndarray
) -> LanguageModel:
    """Minimize cross-entropy with SGD, using one passage per step and linear learning rate decay."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(0, 1, (_EMBEDDING_DIM, len(languages))).astype(
        np.float32
    )
    seen_mask = np.zeros((len(embeddings), 1), np.float32)
    examples = []
    for bag, label in zip(bags, labels, strict=False):
        buckets, counts = np.unique(bag, return_counts=True)
        examples.append(
            (buckets, (counts / max(len(bag), 1)).astype(np.float32), label)
        )
        seen_mask[buckets] = 1
    # Oversample languages with few passages so that each gets roughly the same number of steps.
    steps_per_lang = max(len(examples), _MIN_STEPS) // max(len(languages), 1)
    epoch_indices = np.repeat(
        np.arange(len(examples)),
        np.maximum(steps_per_lang // np.bincount(labels)[labels], 1),
    )
    order = np.concatenate([rng.permutation(epoch_indices) for _ in range(_EPOCHS)])
    for step, index in enumerate(order):
        buckets, frequencies, label = examples[index]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ bucket_embeddings
        gradient = _softmax(hidden @ output_weights)
        gradient[label] -= 1
        gradient *= _LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, output_weights @ gradient
        )
        output_weights -= np.outer(hidden, gradient)
    return LanguageModel(languages, np.hstack([embeddings, seen_mask]), output_weights)


def _calibrate(
    model: LanguageModel, passages: list[str], labels: np.ndarray, precision: float
) -> LanguageModel:
    logits, coverage, ngram_counts = model.evidence(passages)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, ngram_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-9
        ).sum()

    grid = [
        replace(model, sharpness=2 ** (s / 2), growth=g / 4)
        for s in range(-4, 11)
        for g in range(5)
    ]
    model = min(grid, key=log_loss)
    probs = model.probabilities(logits, ngram_counts)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    precision_at_k = np.cumsum(
        probs.argmax(axis=1)[order] == labels[order]
    ) / np.arange(1, len(order) + 1)
    valid_cutoffs = np.flatnonzero(precision_at_k >= precision)
    # Fall back to a threshold of 0.5 if the labels are too noisy to reach the target precision.
    min_score = (
        min(probs.max(axis=1)[order][valid_cutoffs[-1]], 0.9)
        if len(valid_cutoffs)
        else 0.5
    )
    return replace(
        model,
        least_score=float(min_score),
        least_familiar=float(np.quantile(coverage, 0.02)) / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
