"""Tests for the conversation prefix trie. All turns are synthetic."""

import pytest
from pyspark.sql import functions as F

from annals.llm.prefix_trie import build_prefix_trie
from annals.runtime import local_frame
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.dialogues import (
    frame,
    group_turns_by_conversation,
    make_edge_case_turns,
    build_reference_trie,
    make_random_turns,
    sha256,
)

NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def assert_trie_matches_reference(spark, rows, empty_conv_ids=(), **trie_options):
    trie = build_prefix_trie(
        frame(spark, rows),
        local_frame(spark, zip(empty_conv_ids), "conv_id long"),
        **trie_options,
    )
    paths = dict.fromkeys(empty_conv_ids, []) | {
        conv_id: [t[1:] for t in turns]
        for conv_id, turns in group_turns_by_conversation(rows).items()
    }
    assert_same_rows(
        collect_sorted_rows(trie.with_end_digests(), *NODE_COLUMNS),
        build_reference_trie(paths),
    )
    return trie


def test_small_trie_matches_hand_computed_nodes(spark):
    system_prompt = ("system", "Be very brief.")
    hello = ("user", "Hello\tthere")
    bye = ("user", "Bye")
    paths = {
        10: [system_prompt, hello],
        9: [system_prompt, hello],
        2: [system_prompt, bye],
        30: [system_prompt],
        4: [bye],
    }
    trie = build_prefix_trie(
        frame(
            spark,
            [(c, n, *turn) for c, path in paths.items() for n, turn in enumerate(path)],
        )
    )
    assert collect_sorted_rows(trie.with_end_digests(), *NODE_COLUMNS) == [
        (2, 0, None, 5, 2, 3, 11, sha256("")),
        (2, 1, 2, 4, 2, 2, 11, sha256("30")),
        (2, 2, 2, 1, 0, 1, 0, sha256("2")),
        (4, 1, 2, 1, 0, 1, 0, sha256("4")),
        (9, 2, 2, 2, 0, 1, 2, sha256("9,10")),
    ]
    assert collect_sorted_rows(
        trie.ends.select("conv_id", "depth", F.explode("members"))
    ) == [(2, 1, 30), (2, 2, 2), (4, 1, 4), (9, 2, 9), (9, 2, 10)]


@pytest.mark.parametrize("shard_paths", [100_000, 20])
def test_trie_matches_reference_for_any_shard_size(spark, shard_paths):
    rows = [
        *make_edge_case_turns(),
        *make_random_turns(1, [1 + n % 7 for n in range(500)], texts=2),
    ]
    assert_trie_matches_reference(spark, rows, [0, 77, 3, 77], shard_paths=shard_paths)


def test_long_conversations_span_multiple_depth_bands(spark, no_broadcast):
    base_turns = [row[1:] for row in make_random_turns(2, [40])]
    branches = [
        (depth, *row)
        for depth in (6, 7, 9, 12, 30, 39, 40)
        for row in [*base_turns[:depth], (99, "user", "Own end.")]
    ]
    prefixes = [
        (50 + depth + copy_index, *row)
        for depth in (3, 6, 9, 40)
        for copy_index in (0, 1)
        for row in base_turns[:depth]
    ]
    null_id_rows = [(None, *row) for row in base_turns[2:20]]
    rows = [
        *make_edge_case_turns(),
        *branches,
        *prefixes,
        *null_id_rows,
        *make_random_turns(3, [1 + n % 11 for n in range(120)], texts=1),
    ]
    assert_trie_matches_reference(
        spark, rows, band_turns=3, shard_paths=30, stretch_turns=10
    )


def test_duplicate_conversations_are_distributed_across_shards(spark):
    duplicates = [
        (conv_id, turn, "user", "The same words.")
        for conv_id in range(1000, 1600)
        for turn in range(2)
    ]
    trie = assert_trie_matches_reference(
        spark, [*duplicates, *make_random_turns(4, [3] * 200)], shard_paths=50
    )
    assert trie.ends.agg(F.max(F.size("members"))).first()[0] < 100


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_root(spark):
    assert build_prefix_trie(frame(spark, [])).with_end_digests().collect() == []
    trie = assert_trie_matches_reference(spark, [], [5, None, 3])
    assert collect_sorted_rows(
        trie.nodes, "conv_id", "n_convs", "n_leaves", "n_ends"
    ) == [(3, 3, 1, 3)]
