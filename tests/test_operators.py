"""Tests for the distributed operators against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from annals.operators import components
from annals.operators.components import connected_components
from annals.operators.near_text import find_similar_text_pairs
from annals.operators.overlap import find_overlapping_sets
from annals.operators.running import with_running_sums
from annals.operators.skew import Lookup, find_hot_keys, salted_join
from annals.runtime import local_frame
from tests.brute_force import find_connected_components, edit_distance
from tests.compare import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("no_broadcast")

NAMES = [(0, "a"), (0, "b"), (4, "c"), (None, "d")]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame split evenly between key 0, null keys and unique keys."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    names_df = local_frame(spark, NAMES, "key bigint, name string")
    assert collect_sorted_rows(
        salted_join(skewed, names_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(names_df, "key", how))


@pytest.mark.parametrize(
    "limit, strategy", [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch, capsys, skewed, limit, strategy
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr("annals.operators.skew.MAX_BROADCAST_BYTES", limit)
    names_df = local_frame(spark, NAMES, "key bigint, name string")
    joined_df = Lookup(names_df, ["key"], nulls_match=True).join(skewed, "left")
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    expected_df = skewed.join(names_df, skewed.key.eqNullSafe(names_df.key), "left")
    assert collect_sorted_rows(joined_df, "id", "name") == collect_sorted_rows(
        expected_df, "id", "name"
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    joined_df = salted_join(skewed, spark.range(5).toDF("key"), ["key"], "left")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 3000 / 4


def test_running_sums_match_window_functions(skewed):
    df = skewed.selectExpr("*", "IF(id % 5 = 0, NULL, id % 7 - 3) AS v")
    actual_df = with_running_sums(df, ["key"], "id", "id DIV 100", ["v"])
    expected_df = df.selectExpr(
        "id",
        "sum(v) OVER (PARTITION BY key ORDER BY id)",
        "sum(v) OVER (PARTITION BY key)",
    )
    assert collect_sorted_rows(
        actual_df, "id", "running_v", "whole_v"
    ) == collect_sorted_rows(expected_df)


def test_connected_components_handles_long_chains_cycles_and_stars(
    spark, no_broadcast, monkeypatch
):
    executed_steps = []
    for name in ("_large_star", "_small_star"):
        monkeypatch.setattr(
            components,
            name,
            lambda edges, step=getattr(components, name): executed_steps.append(step)
            or step(edges),
        )
    rng = random.Random(1)
    node_ids = [
        f"{rng.choice('aZé😀')}{number}" for number in rng.sample(range(10_000), 900)
    ]
    chain = node_ids[:500]
    cycle = node_ids[500:600]
    star = node_ids[600:]
    edge_list = [*itertools.pairwise(chain), *itertools.pairwise([*cycle, cycle[0]])]
    edge_list += [(star[0], leaf) for leaf in star] + edge_list[:20]
    actual_df = connected_components(
        local_frame(spark, edge_list, "a string, b string")
    )
    expected = [
        (node, root)
        for node, root in find_connected_components(edge_list).items()
        if node != root
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)
    assert len(set(executed_steps)) == 2


@pytest.mark.parametrize("at_least", [2, 5])
def test_set_overlaps_are_exact_with_high_frequency_items(spark, at_least):
    rng = random.Random(at_least)
    item_sets = defaultdict(set)
    for set_id in (f"h{number}" for number in range(300)):
        item_sets[set_id] = {
            "everyone",
            *(f"i{int(rng.paretovariate(0.5))}" for _ in range(9)),
        }
    item_sets["all"] = set().union(*item_sets.values())
    rows = [(set_id, item) for set_id, items in item_sets.items() for item in items] * 2
    actual_df = find_overlapping_sets(
        local_frame(spark, rows, "holder string, item string"), at_least
    )
    expected = [
        (a, b, len(item_sets[a] & item_sets[b]), len(item_sets[a]), len(item_sets[b]))
        for a, b in itertools.combinations(sorted(item_sets), 2)
        if len(item_sets[a] & item_sets[b]) >= at_least
    ]
    assert_same_rows(
        collect_sorted_rows(
            actual_df, "holder_a", "holder_b", "shared", "size_a", "size_b"
        ),
        expected,
    )


def test_similar_text_pairs_match_brute_force(spark):
    rng = random.Random(1)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices("abcé ", k=length))
        for length in (0, 1, 3, 12, 31, 33, 34, 60)
    ]
    texts = {
        (rng.choice("xxy"), add_typos(text)) for text in originals for _ in range(25)
    }
    for block, lengths in (("small", range(6)), ("large", range(7))):
        texts |= {
            (block, "".join(text))
            for n in lengths
            for text in itertools.product("ab", repeat=n)
        }
    expected = [
        (block, a, b, edit_distance(a, b))
        for (block, a), (other_block, b) in itertools.combinations(sorted(texts), 2)
        if block == other_block
        and abs(len(a) - len(b)) <= 2
        and edit_distance(a, b) <= 2
    ]
    actual_df = find_similar_text_pairs(
        local_frame(spark, texts, "block string, text string")
    )
    assert_same_rows(collect_sorted_rows(actual_df), expected)
