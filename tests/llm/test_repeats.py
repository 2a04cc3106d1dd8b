"""Tests for repeated passage removal, checked against a brute-force sliding window count."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from annals.llm import blocks, repeats
from annals.llm.repeats import remove_repeats, repeated_passages
from annals.llm.string_merge import front_code, merge_front_coded
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def find_reference_repeats(rows: list, length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + length]
        for _, data in encoded
        for i in range(len(data) - length + 1)
    )
    result = []
    for doc_id, data in encoded:
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        result.append(
            (
                doc_id,
                len(data),
                boundaries,
                np.frombuffer(data, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return result


def found(df) -> list[tuple]:
    return [
        (
            r.doc_id,
            r.n_bytes,
            [boundary for span in r.spans for boundary in span],
            bytes(r.kept),
        )
        for r in df.collect()
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes), max_size=8
        ),
        max_size=7,
    )
)
def test_loser_tree_merges_in_order_with_common_prefix_lengths(runs):
    merged = list(
        merge_front_coded([zip(*front_code(sorted(run)), strict=True) for run in runs])
    )
    strings = [string for *_, string in merged]
    assert strings == sorted(string for run in runs for string in run)
    assert [prefix_len for _, prefix_len, _ in merged] == [
        len(os.path.commonprefix(p)) for p in zip([b"", *strings], strings)
    ]
    assert all(
        [s for source, _, s in merged if source == index] == sorted(run)
        for index, run in enumerate(runs)
    )


@pytest.mark.parametrize(
    "length, hot_core", [(200, 100_000), (200, 3), (24, 100_000), (50, 1)]
)
def test_repeats_near_length_threshold_match_reference(
    spark, no_broadcast, length, hot_core
):
    rng = random.Random(length + hot_core)
    source = generate_text(9, 300) + "".join(rng.choices("a\0", k=300))

    def make_passage() -> str:
        start = rng.randrange(len(source))
        return source[
            start : start + rng.randint(length // 2, 3 * length // 2)
        ] + generate_text(rng.random(), rng.randrange(4))

    rows = [
        *make_edge_case_rows(),
        *(
            (i, "".join(make_passage() for _ in range(rng.randint(1, 3))))
            for i in range(100, 140)
        ),
    ]
    rows += [
        (200, "z" * (length + 1)),
        (201, "y" * length),
        (202, "w" * (length - 1)),
        (203, "w" * (length - 1)),
    ]
    assert_same_rows(
        found(remove_repeats(corpus(spark, rows), length, hot_core)),
        find_reference_repeats(rows, length),
    )


def test_multilevel_sort_matches_reference_and_bounds_messages_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(repeats, "RUN_FAN_OUT", 4)
    original_relayed = blocks.Route.relayed
    relay_stats = []

    def relay_and_count(route, messages, pass_on):
        received_df = original_relayed(route, messages, pass_on).cache()
        relay_stats.append((route.hops, received_df.count()))
        return received_df

    monkeypatch.setattr(blocks.Route, "relayed", relay_and_count)
    rng = random.Random(1)
    source = generate_text(9, 12_000)
    starts = (rng.randrange(len(source) - 600) for _ in range(150))
    rows = [(i, source[start : start + 600]) for i, start in enumerate(starts)] + [
        (None, None),
        (7, "z" * 300),
    ]
    assert_same_rows(
        found(remove_repeats(corpus(spark, rows), 50, 4)),
        find_reference_repeats(rows, 50),
    )
    # Each of the 64 partitions receives at most four runs, plus one row of spans resolved locally in its block.
    assert [(hops, count <= 64 * (4 + 1)) for hops, count in relay_stats] == [
        (3, True),
        (3, True),
    ]


def test_handles_empty_corpus_and_null_text(spark):
    assert remove_repeats(corpus(spark, [])).collect() == []
    assert found(remove_repeats(corpus(spark, [(1, None)]))) == [(1, 0, [], b"")]


def test_report_matches_reference_on_sample_data(spark, data_root):
    sample_path = str(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(boundaries) // 2,
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, boundaries, deduplicated in find_reference_repeats(
            read_sample_rows(spark, sample_path), 200
        )
    ]
    assert_same_rows(
        collect_sorted_rows(repeated_passages(spark, sample_path)), expected
    )
