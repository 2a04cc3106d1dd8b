"""Near-duplicate detection with weighted MinHash: improved consistent weighted sampling (Ioffe, 2010).

Each text is represented as a TF-IDF vector over its five-word shingles, with document frequencies computed
across all distinct texts. The probability that two texts' samples collide equals their weighted Jaccard
similarity, so LSH banding generates candidate pairs, which are then verified against the vectors.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from annals.llm import linking
from annals.llm.blocks import Blocks, KeyCounts
from annals.llm.corpus import read_table, texts
from annals.llm.linking import (
    NUM_SAMPLES,
    SIMILARITY_THRESHOLD,
    VECTOR_TYPE,
    VECTOR_DDL,
    build_vector,
)
from annals.llm.shingles import hash_shingles
from annals.llm.vectors import HASH_MULTIPLIER, mix64, pieces
from annals.runtime import ScratchSpace, materialize

IDF_FLOOR = 0.5

# Multipliers that derive five uniform random values per sample from a shingle's hash.
_LOW, _HIGH = (
    mix64(np.arange(1, 10 * NUM_SAMPLES + 1, dtype=np.uint64) * HASH_MULTIPLIER).astype(
        np.uint32
    )
    | 1
).reshape(2, 5, 1, -1)
_SHINGLE_BATCH_SIZE = 128
_VECTOR_SCHEMA = pa.schema([("id", pa.binary()), ("order", pa.float64()), *VECTOR_TYPE])


def tf_idf(
    counts: np.ndarray,
    doc_freqs: np.ndarray,
    num_docs: int,
    idf_floor: float = IDF_FLOOR,
) -> np.ndarray:
    """Weight each shingle's count by its smoothed inverse document frequency across ``num_docs`` texts.

    IDF is clamped to at least ``idf_floor`` times the maximum IDF. Otherwise, shingles shared by a large
    group of duplicates would carry so little weight that its members would no longer be similar.

    Any edit creates shingles unique to that text, however common the words are. These get the mean IDF of
    the text's shared shingles, so the penalty for an edit does not grow with the number of copies.
    """
    max_idf = math.log((1 + num_docs) / 2) + 1
    is_shared = doc_freqs > 1
    idf = np.maximum(np.log((1 + num_docs) / (1 + doc_freqs)) + 1, idf_floor * max_idf)
    if is_shared.any():
        idf[~is_shared] = np.average(idf[is_shared], weights=counts[is_shared])
    return (counts * idf).astype(np.float32)


def compute_weighted_minhash(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a vector's signature: a 16-bit hash of each consistent weighted sample ``(key, step)``."""
    sample_indices = np.arange(NUM_SAMPLES)
    min_values = np.full(NUM_SAMPLES, np.inf, np.float32)
    best_samples = np.zeros(NUM_SAMPLES, np.uint64)
    for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        bits = (
            keys[batch, None].astype(np.uint32) * _LOW
            + (keys[batch, None] >> 32).astype(np.uint32) * _HIGH
        )
        bits ^= bits >> 16
        bits *= np.uint32(0x85EBCA6B)
        uniform = (bits >> 8 | 1).view(np.int32).astype(np.float32) * np.float32(2**-24)
        rate = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        shift = uniform[4]
        steps = np.floor(np.log(weights[batch, None]) / rate + shift)
        values = np.log(scale) - rate * (steps - shift + 1)
        min_rows = values.argmin(axis=0)
        samples = (
            keys[batch][min_rows]
            + steps[min_rows, sample_indices].astype(np.int64).view(np.uint64)
            * HASH_MULTIPLIER
        )
        best_samples = np.where(
            values[min_rows, sample_indices] < min_values, samples, best_samples
        )
        min_values = np.minimum(min_values, values[min_rows, sample_indices])
    return mix64(best_samples).astype(np.uint16)


def weighted_classes(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    idf_floor: float = IDF_FLOOR,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, key, class_id, class_size, keep`` for each input row.

    A cluster is a connected component of texts linked by weighted Jaccard similarity of at least ``threshold``.
    ``class_id`` is its minimum ``doc_id``, and ``keep`` is true for exactly one of its rows, which has that id.
    Null and empty texts form one cluster, null ids sort last, and other columns are ignored.
    """
    with ScratchSpace(docs.sparkSession, "weighted-minhash") as scratch:
        return materialize(
            _cluster_documents(docs, threshold, idf_floor, scratch), "classes"
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per ``weighted_classes`` cluster, preserving all columns."""
    with ScratchSpace(docs.sparkSession, "weighted-minhash") as scratch:
        return linking.deduplicate_by_cluster(
            docs,
            scratch.store(
                _cluster_documents(docs, threshold, IDF_FLOOR, scratch), "classes"
            ),
        )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, the cluster size and a ``keep`` flag."""
    return weighted_classes(read_table(spark, data_dir, "documents")).drop("key")


def _cluster_documents(
    docs: DataFrame, threshold: float, idf_floor: float, scratch: ScratchSpace
) -> DataFrame:
    rows_df = scratch.store(linking.prepare_document_rows(docs), "rows")
    num_docs = rows_df.select("id").distinct().count()
    vectors_df = Blocks(texts(docs).select("text")).with_counts(
        _distinct_shingles,
        lambda block, doc_freq_lookup: _vectorize_block(
            block, doc_freq_lookup, num_docs, threshold, idf_floor
        ),
        f"id binary, order double, {VECTOR_DDL}",
    )
    vectors_df = scratch.store(vectors_df, "vectors")
    sketches_df = vectors_df.selectExpr(
        "id", "signature", "2 * length(keys) AS size", "order"
    )
    bucket_members = linking.find_shared_buckets(sketches_df, scratch)
    return linking.build_cluster_table(
        rows_df,
        linking.build_verified_clusters(
            bucket_members, vectors_df.drop("order"), threshold, scratch
        ),
    )


def _distinct_shingles(block: pa.RecordBatch) -> np.ndarray:
    sorted_hashes = (
        np.sort(hashes)
        for _, chunk in pieces(block["text"])
        for hashes in hash_shingles(chunk.to_pylist())
    )
    return np.concatenate(
        [hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in sorted_hashes]
    )


def _vectorize_block(
    block: pa.RecordBatch,
    doc_freq_lookup: KeyCounts,
    num_docs: int,
    threshold: float,
    idf_floor: float,
) -> pa.Table:
    """Vectorize texts that could have a near duplicate; ``order`` ranks the highest shared fraction first."""
    rows = []
    for _, chunk in pieces(block["text"]):
        chunk_texts = chunk.to_pylist()
        for text, hashes in zip(chunk_texts, hash_shingles(chunk_texts), strict=True):
            keys, counts = np.unique(hashes, return_counts=True)
            doc_freqs = doc_freq_lookup.of(keys)
            is_shared = doc_freqs > 1
            # The fraction of weight in shared shingles is an upper bound on similarity to any other text.
            shared_fraction = counts[is_shared].sum() / len(hashes)
            if shared_fraction >= threshold - 1e-9:
                weights = tf_idf(counts, doc_freqs, num_docs, idf_floor)
                total_weight = weights.sum(dtype=float)
                vector = build_vector(
                    compute_weighted_minhash(keys, weights),
                    total_weight,
                    keys[is_shared],
                    weights[is_shared],
                )
                rows.append(
                    {
                        "id": hashlib.md5(
                            text.encode(), usedforsecurity=False
                        ).digest(),
                        "order": -shared_fraction,
                        **vector,
                    }
                )
    return pa.Table.from_pylist(rows, _VECTOR_SCHEMA)
