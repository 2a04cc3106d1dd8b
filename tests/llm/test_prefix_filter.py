"""Tests that the prefix filter groups all similar pairs and prunes most others, using synthetic vectors."""

import itertools
import random

import numpy as np

from annals.llm.linking import NUM_SAMPLES, VECTOR_DDL, build_vector
from annals.llm.prefix_filter import split_into_circles
from annals.runtime import ScratchSpace, local_frame
from tests.compare import collect_sorted_rows


def assign_candidate_groups(
    spark, docs: list[dict[int, float]], lots: int
) -> dict[int, bytes]:
    def make_row(doc_id: int, doc: dict[int, float]) -> tuple:
        keys = np.array(list(doc))
        weights = np.array(list(doc.values()))
        return (
            doc_id.to_bytes(4),
            *build_vector(
                np.zeros(NUM_SAMPLES), float(weights.sum()), keys, weights
            ).values(),
        )

    vectors_df = local_frame(
        spark, itertools.starmap(make_row, enumerate(docs)), f"id binary, {VECTOR_DDL}"
    )
    with ScratchSpace(spark, "circles") as scratch:
        groups_df = split_into_circles(
            vectors_df.selectExpr("X'00' AS home", "id", f"{lots}L AS lots"),
            vectors_df,
            0.8,
            scratch,
        )
        return {
            int.from_bytes(id_bytes): group_id
            for id_bytes, group_id in collect_sorted_rows(groups_df, "id", "home")
        }


def test_only_near_duplicates_remain_candidates_among_templated_pages(spark):
    # Any two pages share 85 of 115 shingles; a page and its near-duplicate share 99 of 101.
    pages = [
        dict.fromkeys([*range(85), *range(100 + 20 * n, 115 + 20 * n)], 1)
        for n in range(3000)
    ]
    near_duplicates = [
        dict.fromkeys([*range(85), *range(101 + 20 * n, 116 + 20 * n)], 1)
        for n in range(5)
    ]
    groups = assign_candidate_groups(spark, [*pages, *near_duplicates], lots=6)
    assert len(groups) == 10 and len(set(groups.values())) == 5
    assert all(groups[n] == groups[3000 + n] for n in range(5))


def test_similar_pairs_share_a_group_even_with_empty_buckets(spark, no_broadcast):
    rng = random.Random(0)
    originals = [
        {rng.getrandbits(32): rng.randint(1, 9) for _ in range(rng.randint(1, 30))}
        for _ in range(40)
    ]
    docs = [
        {
            key: weight + (rng.random() < 0.2)
            for key, weight in original.items()
            if rng.random() < 0.9
        }
        or original
        for original in originals * 4
    ]
    docs += [dict.fromkeys(range(5), 1), dict.fromkeys(range(1, 5), 1)]

    def is_similar(left: dict, right: dict) -> bool:
        intersection = sum(
            min(weight, right.get(key, 0)) for key, weight in left.items()
        )
        return 5 * intersection >= 4 * (
            sum(left.values()) + sum(right.values()) - intersection
        )

    pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(docs)), 2)
        if is_similar(docs[a], docs[b])
    ]
    groups = assign_candidate_groups(spark, docs, lots=100)
    assert len(pairs) > 50 and (160, 161) in pairs
    assert all(groups[a] == groups[b] for a, b in pairs)
