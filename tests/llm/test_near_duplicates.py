"""Tests for weighted and unweighted MinHash clustering, checked against an all-pairs comparison."""

import itertools
import math
import re
import statistics
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from annals.llm import linking
from annals.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    jaccard_classes,
    estimate_jaccard,
)
from annals.llm.near_duplicates import (
    IDF_FLOOR,
    drop_near_duplicates,
    near_duplicate_classes,
    weighted_classes,
    compute_weighted_minhash,
)
from annals.llm.vectors import mix64
from annals.runtime import local_frame
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def count_shingles(text: str) -> Counter:
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        or [tuple(words) or text]
    )


def find_reference_clusters(rows: list, weighted: bool) -> list[tuple]:
    vectors = {text or "": count_shingles(text or "") for _, text in rows}
    doc_freqs = Counter(shingle for vector in vectors.values() for shingle in vector)

    def idf(doc_freq: int) -> float:
        return math.log((1 + len(vectors)) / (1 + doc_freq)) + 1

    def compute_weights(counts: Counter) -> dict:
        shared_idfs = {
            s: max(idf(doc_freqs[s]), IDF_FLOOR * idf(1))
            for s in counts
            if doc_freqs[s] > 1
        }
        default_idf = (
            statistics.fmean(shared_idfs.values(), [counts[s] for s in shared_idfs])
            if shared_idfs
            else idf(1)
        )
        return {
            s: count * shared_idfs.get(s, default_idf) if weighted else 1
            for s, count in counts.items()
        }

    vectors = {text: compute_weights(vector) for text, vector in vectors.items()}
    totals = {text: sum(vector.values()) for text, vector in vectors.items()}
    clusters = {text: {text} for text in vectors}
    for a, b in itertools.combinations(vectors, 2):
        intersection = sum(
            min(vectors[a][s], vectors[b][s])
            for s in vectors[a].keys() & vectors[b].keys()
        )
        if intersection / (totals[a] + totals[b] - intersection) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    member_ids = [
        [doc_id for doc_id, other in rows if (other or "") in clusters[text or ""]]
        for _, text in rows
    ]
    return [
        (doc_id, min(set(ids) - {None}, default=None), len(ids))
        for (doc_id, _), ids in zip(rows, member_ids)
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build groups of texts above and below the similarity threshold, plus a chain of small edits."""
    texts = [
        apply_random_edits(generate_text(group, 200), 100 * group + i, i % 8)
        for group in (20, 21)
        for i in range(30)
    ]
    distant_variants = [
        apply_random_edits(generate_text(20, 200), seed, 7) for seed in (1, 2, 3)
    ]
    edit_chain = itertools.accumulate(
        range(12),
        lambda text, seed: apply_random_edits(text, seed, 2),
        initial=generate_text(22, 200),
    )
    return list(
        enumerate(
            [
                *texts,
                *distant_variants,
                *(apply_random_edits(text, 9, 1) for text in distant_variants),
                *edit_chain,
                texts[0].upper(),
            ],
            100,
        )
    )


@pytest.mark.parametrize(
    "classes_of, weighted", [(jaccard_classes, False), (weighted_classes, True)]
)
def test_tiled_clustering_matches_all_pairs_reference(
    spark, no_broadcast, monkeypatch, classes_of, weighted
):
    monkeypatch.setattr(linking, "TILE_BYTES", 20_000)
    monkeypatch.setattr(linking, "_UNFILTERED_ROWS", 1)
    monkeypatch.setattr(
        linking, "split_into_circles", Mock(wraps=linking.split_into_circles)
    )
    rows = [*make_edge_case_rows(), *make_near_duplicate_rows()]
    clusters_df = classes_of(corpus(spark, rows))
    assert linking.split_into_circles.called
    assert_same_rows(
        collect_sorted_rows(clusters_df, "doc_id", "class_id", "class_size"),
        find_reference_clusters(rows, weighted),
    )
    representatives = clusters_df.filter("keep").collect()
    assert sum(row.class_size for row in representatives) == len(rows) and all(
        row.doc_id == row.class_id for row in representatives
    )


@pytest.mark.parametrize("classes_of", [jaccard_classes, weighted_classes])
def test_empty_corpus(spark, classes_of):
    assert classes_of(corpus(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(30, 300)
    other_text = generate_text(31, 300)
    unique_rows = [
        (1, text),
        (2, other_text),
        (2, generate_text(32, 50)),
        (3, None),
        (None, generate_text(33, 50)),
    ]
    duplicate_rows = [
        (2, other_text),
        (4, ""),
        (None, text),
        (None, generate_text(33, 50)),
        *((i, apply_random_edits(text, i, 1)) for i in range(5, 60)),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(corpus(spark, duplicate_rows + unique_rows))
    ) == collect_sorted_rows(corpus(spark, unique_rows))


def test_weighting_clusters_heavily_copied_text_and_discounts_boilerplate(spark):
    original = generate_text(40, 300)
    boilerplate = generate_text(41, 60)
    article = generate_text(42, 200)
    copies = [apply_random_edits(original, seed, 1 + seed % 9) for seed in range(900)]
    texts_with_boilerplate = [
        f"{generate_text(seed, 60)} {boilerplate}" for seed in range(1000, 1300)
    ]
    texts = [
        original,
        *copies,
        *texts_with_boilerplate,
        article,
        f"{article} {boilerplate}",
    ]
    assignments = collect_sorted_rows(
        weighted_classes(corpus(spark, list(enumerate(texts)))), "doc_id", "class_id"
    )
    cluster_by_text = {texts[doc_id]: class_id for doc_id, class_id in assignments}

    def jaccard(a: str, b: str) -> float:
        shingles_a = set(count_shingles(a))
        shingles_b = set(count_shingles(b))
        return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)

    near_duplicates = {copy for copy in copies if jaccard(original, copy) >= 0.8}
    assert (
        600 < len(near_duplicates) < 800
        and {copy for copy in copies if cluster_by_text[copy] == 0} == near_duplicates
    )
    assert len({cluster_by_text[text] for text in texts_with_boilerplate}) == len(
        texts_with_boilerplate
    )
    assert (
        jaccard(*texts[-2:]) < 0.8
        and cluster_by_text[texts[-1]] == cluster_by_text[article]
    )


def test_report_matches_reference_on_smallest_sample(spark, data_root):
    report_df = near_duplicate_classes(spark, str(data_root / "sf0.001"))
    expected = find_reference_clusters(
        read_sample_rows(spark, str(data_root / "sf0.001")), weighted=True
    )
    assert_same_rows(
        collect_sorted_rows(report_df), [(*row, row[0] == row[1]) for row in expected]
    )


def test_weighted_minhash_collision_rate_approximates_weighted_jaccard():
    rng, errors = np.random.default_rng(0), []
    for trial in range(60):
        keys = mix64(np.arange(300, dtype=np.uint64) + np.uint64(1000 * trial + 1))
        weights_a = rng.uniform(0.2, 9, 300).astype(np.float32)
        weights_b = (
            weights_a * rng.uniform(1 - trial / 70, 1 + trial / 30, 300)
        ).astype(np.float32)
        collision_rate = np.mean(
            compute_weighted_minhash(keys, weights_a)
            == compute_weighted_minhash(keys[::-1], weights_b[::-1])
        )
        errors.append(
            collision_rate
            - np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.055


def test_estimate_jaccard_approximates_exact_similarity(spark):
    pairs = [
        (
            generate_text(seed, 300),
            apply_random_edits(generate_text(seed, 300), seed, seed),
        )
        for seed in range(60)
    ]
    pairs_df = local_frame(spark, pairs, "a string, b string")
    errors = []
    fingerprints_df = pairs_df.select(
        "a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y")
    )
    for a, b, estimate in fingerprints_df.select(
        "a", "b", estimate_jaccard(F.col("x"), F.col("y"))
    ).collect():
        shingles_a = set(count_shingles(a))
        shingles_b = set(count_shingles(b))
        errors.append(
            estimate - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.055


def test_only_identical_edge_case_texts_share_a_fingerprint(spark):
    results = fingerprint_documents(corpus(spark, make_edge_case_rows())).collect()
    assert len(results) == len(make_edge_case_rows())
    assert len({bytes(row.fingerprint) for row in results}) == len(
        {text or "" for _, text in make_edge_case_rows()}
    )
