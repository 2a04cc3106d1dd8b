"""Tests for partitioning texts into blocks and counting their keys. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from annals.llm import blocks
from annals.llm.blocks import Blocks, Route
from annals.llm.vectors import mix64
from annals.runtime import local_frame
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("fan_out, hops", [(64, 1), (4, 3)])
def test_counts_are_exact_over_any_number_of_hops(spark, monkeypatch, fan_out, hops):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    rng = random.Random(0)
    texts = [
        " ".join(map(str, [0, *rng.choices(range(3000), k=10)])) for _ in range(400)
    ]

    def extract_keys(batch: pa.RecordBatch) -> np.ndarray:
        return mix64(np.array(" ".join(batch["text"].to_pylist()).split(), np.uint64))

    def attach_counts(batch: pa.RecordBatch, counts) -> pa.Table:
        return pa.table(
            {
                "word": " ".join(batch["text"].to_pylist()).split(),
                "total": counts.of(extract_keys(batch)),
            }
        )

    text_blocks = Blocks(local_frame(spark, zip(texts), "text string"))
    word_counts = Counter(" ".join(texts).split())
    assert Route(text_blocks.count).hops == hops
    actual_df = text_blocks.with_counts(
        extract_keys, attach_counts, "word string, total long"
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [(word, word_counts[word]) for word in word_counts.elements()],
    )


def test_messages_per_block_are_bounded_regardless_of_corpus_size():
    keys = np.sort(mix64(np.arange(1_000_000, dtype=np.uint64)))
    for num_blocks in (100, 20_000, 20_000_000, 80_000_000):
        route = Route(num_blocks)
        assert (
            len(route.send(num_blocks - 1, 0, keys, np.ones(len(keys))))
            <= blocks.FAN_OUT
            and route.hops <= 3
        )


def test_deduplicates_text_repeated_across_batches(spark):
    texts_df = spark.range(60_000, numPartitions=30).selectExpr(
        "IF(id % 3 = 0, repeat('same ', 50), string(id)) AS text"
    )
    blocks_df = Blocks(texts_df).rows
    assert (
        collect_sorted_rows(blocks_df.filter("text LIKE 'same%'"), "copies")
        == [(20_000,)]
        and blocks_df.count() == 40_001
    )
