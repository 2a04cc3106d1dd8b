"""MinHash document fingerprints (Broder, 1997) and near-duplicate clustering."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.llm import linking
from annals.llm.corpus import text_digest, text_or_empty
from annals.llm.linking import (
    NUM_SAMPLES,
    SIMILARITY_THRESHOLD,
    VECTOR_TYPE,
    VECTOR_DDL,
    build_vector,
)
from annals.llm.shingles import hash_shingles
from annals.llm.vectors import HASH_MULTIPLIER, mix64, lengths_to_offsets, pieces
from annals.operators.skew import Lookup
from annals.runtime import ScratchSpace, materialize

# Each permutation is a multiply-add-shift hash of 32-bit keys, which is strongly universal.
_MULTIPLIERS, _ADDENDS = mix64(
    np.arange(1, 2 * NUM_SAMPLES + 1, dtype=np.uint64) * HASH_MULTIPLIER
).reshape(2, NUM_SAMPLES)


def compute_minhash_signatures(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Compute a signature for each non-empty hash set, keeping 16 bits of the minimum under each permutation."""
    keys = np.concatenate(hash_sets) & np.uint64(0xFFFFFFFF)
    start_offsets = lengths_to_offsets([len(s) for s in hash_sets])[:-1]
    min_hashes = np.empty((NUM_SAMPLES, len(hash_sets)), np.uint64)
    permuted = np.empty_like(keys)
    for row, multiplier, addend in zip(min_hashes, _MULTIPLIERS, _ADDENDS, strict=True):
        np.add(np.multiply(keys, multiplier, out=permuted), addend, out=permuted)
        np.minimum.reduceat(permuted, start_offsets, out=row)
    return (min_hashes.T >> 32).astype("<u2")


def fingerprint(text: Column) -> Column:
    """Compute a 252-byte MinHash signature over the full text's five-word shingles. Null text is treated as empty."""

    @F.arrow_udf("binary")
    def minhash(texts: pa.Array) -> pa.Array:
        signature_batches = (
            compute_minhash_signatures(hash_shingles(batch.to_pylist()))
            for _, batch in pieces(texts)
        )
        return pa.array(
            [
                signature.tobytes()
                for signatures in signature_batches
                for signature in signatures
            ],
            pa.binary(),
        )

    return minhash(F.coalesce(text, F.lit("")))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching samples in two fingerprints."""
    positions = F.sequence(F.lit(1), F.lit(2 * NUM_SAMPLES), F.lit(2))
    return (
        F.size(
            F.filter(
                positions,
                lambda pos: F.substring(left, pos, 2) == F.substring(right, pos, 2),
            )
        )
        / NUM_SAMPLES
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each input row. Identical texts have identical fingerprints.

    Null text is treated as empty. Duplicate rows are preserved, and other columns are ignored.
    """
    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def jaccard_classes(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, key, class_id, class_size, keep`` for each input row.

    A cluster is a connected component of texts linked by a shingle Jaccard similarity of at least
    ``threshold``. LSH banding generates candidate pairs, which are verified against the full shingle sets.
    ``class_id`` is the cluster's minimum ``doc_id``, and exactly one of its rows, with that ID, is marked ``keep``.
    Null and empty texts form one cluster, null IDs sort last, and other columns are ignored.
    """

    @F.arrow_udf(VECTOR_DDL)
    def build_shingle_vectors(texts: pa.Array) -> pa.Array:
        rows = []
        for _, batch in pieces(texts):
            shingle_sets = [
                np.unique(hashes.astype(np.uint32))
                for hashes in hash_shingles(batch.to_pylist())
            ]
            signatures_and_sets = zip(
                compute_minhash_signatures(shingle_sets), shingle_sets, strict=True
            )
            rows += [
                build_vector(signature, float(len(keys)), keys, np.ones(len(keys)))
                for signature, keys in signatures_and_sets
            ]
        return pa.array(rows, VECTOR_TYPE)

    with ScratchSpace(docs.sparkSession, "minhash") as scratch:
        sketch_cols = fingerprint(F.col("text")).alias("signature"), F.octet_length(
            text_or_empty()
        ).alias("size")
        rows = scratch.store(linking.prepare_document_rows(docs, *sketch_cols), "rows")
        bucket_members = linking.find_shared_buckets(
            rows.selectExpr("id", "signature", "size", "0 AS order").distinct(), scratch
        )
        keyed_texts = docs.select(
            text_digest().alias("id"), text_or_empty().alias("text")
        )
        candidates = (
            Lookup(bucket_members.select("id").distinct(), ["id"])
            .join(keyed_texts, "semi")
            .distinct()
        )
        vectors = scratch.store(
            candidates.select("id", build_shingle_vectors("text").alias("v")).select(
                "id", "v.*"
            ),
            "vectors",
        )
        clusters = linking.build_verified_clusters(
            bucket_members, vectors, threshold, scratch
        )
        return materialize(linking.build_cluster_table(rows, clusters), "classes")
