"""Tests for conversation repair. All turns are synthetic."""

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from annals.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
    compute_transcript_digests,
)
from annals.llm.conversations import null_safe_join
from annals.llm.edit_search import END, ENDED, STATES, Costs, build_turn_graph
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.dialogues import (
    find_min_cost_repair,
    frame,
    group_turns_by_conversation,
    make_edge_case_turns,
    build_reference_report,
    make_random_turns,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "-": "user"}
COSTS = [
    Costs(),
    Costs(rerole=1, delete=7, insert=1, truncated=2),
    Costs(rerole=5, delete=2, insert=3, truncated=4),
]


def make_turns(pattern: str) -> list[tuple]:
    return [
        (
            turn,
            ROLES[symbol.lower()],
            "" if symbol == "-" else f"text {turn}" + "." * symbol.islower(),
        )
        for turn, symbol in enumerate(pattern)
    ]


def assert_repairs_match_reference(spark, rows, costs=Costs(), **repair_kwargs):
    repairs_df = repair_conversations(frame(spark, rows), costs, **repair_kwargs)
    conversations = group_turns_by_conversation(rows)
    report_df = null_safe_join(
        build_repair_report(repairs_df),
        compute_transcript_digests(repairs_df),
        ["conv_id"],
    )
    assert_same_rows(
        collect_sorted_rows(report_df),
        [
            (conv_id, *build_reference_report(turns, costs))
            for conv_id, turns in conversations.items()
        ],
    )
    assert_same_rows(
        collect_sorted_rows(
            explode_repaired_turns(repairs_df), "conv_id", "turn", "role", "text"
        ),
        [
            (conv_id, turn, *message)
            for conv_id, turns in conversations.items()
            for turn, message in enumerate(find_min_cost_repair(turns, costs)[2])
        ],
    )
    return repairs_df


@pytest.mark.parametrize("costs", COSTS)
def test_edit_search_matches_brute_force(costs):
    rng = random.Random(0)
    short_patterns = (
        "".join(symbols)
        for size in range(5)
        for symbols in itertools.product("suaoU-", repeat=size)
    )
    long_patterns = (
        "".join(rng.choices("suuaaoSUAO-", k=rng.randrange(5, 16))) for _ in range(400)
    )
    for pattern in itertools.chain(short_patterns, long_patterns):
        best = build_turn_graph(pattern + END, costs).cheapest()
        assert (best.cost, best.edits) == find_min_cost_repair(
            make_turns(pattern), costs
        )[:2], pattern


@pytest.mark.parametrize("costs", COSTS)
def test_suffix_bounds_never_exceed_true_cost(costs):
    for symbols in itertools.product("suaoSUA-", repeat=3):
        graph = build_turn_graph("".join(symbols) + END, costs)
        unbounded_graph = graph._replace(bounds=[[0] * len(STATES)] * len(graph.bounds))
        assert all(
            graph.bounds[0][state] <= unbounded_graph.cheapest(state).cost
            for state in STATES[:ENDED]
        ), symbols


def test_edit_search_is_fast_on_segments_full_of_role_conflicts():
    start_time = time.process_time()
    for pattern in (
        "u" * 1024,
        "o" * 1024,
        "sU" * 512,
        "".join(random.Random(0).choices("suaoSUAO-", k=1024)),
    ):
        assert build_turn_graph(pattern + END, Costs()).cheapest()
    assert time.process_time() - start_time < 10


def test_applies_each_edit_type(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("user", "Hello?"),
        ("user", "Hello to you."),
        ("user", "How far is it?"),
        ("assistant", " "),
        ("assistant", "About ten"),
        ("user", "Thanks!"),
    ]
    repairs_df = repair_conversations(
        frame(spark, [(7, 2 * turn, *message) for turn, message in enumerate(messages)])
    )
    assert collect_sorted_rows(build_repair_report(repairs_df)) == [
        (7, 7, 1, 1, 1, 4, 11, "KKDRKDKKI")
    ]
    assert collect_sorted_rows(
        explode_repaired_turns(repairs_df),
        "turn",
        "role",
        "text",
        "edit",
        "source_turn",
    ) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hello?", "K", 2),
        (2, "assistant", "Hello to you.", "R", 6),
        (3, "user", "How far is it?", "K", 8),
        (4, "assistant", "About ten", "K", 12),
        (5, "user", "Thanks!", "K", 14),
        (6, "assistant", "", "I", None),
    ]


def test_random_and_edge_case_conversations_match_reference(spark):
    rows = [
        *make_edge_case_turns(),
        *make_random_turns(1, [1 + n % 12 for n in range(300)], texts=20),
    ]
    assert assert_repairs_match_reference(spark, rows).filter("NOT is_whole").isEmpty()


def test_segmenting_long_conversations_does_not_change_result(spark, no_broadcast):
    leading_blank_rows = [(8, turn, "user", " ") for turn in range(20)] + [
        (8, 20, "system", "Late."),
        (8, 21, "user", "Hi"),
    ]
    duplicate_rows = [(9, 0, "user", "Echo.")] * 40 + [
        (10, turn, "user", "") for turn in range(15)
    ]
    null_id_rows = [(None, *row[1:]) for row in make_random_turns(3, [25])]
    rows = [
        *make_edge_case_turns(),
        *leading_blank_rows,
        *duplicate_rows,
        *null_id_rows,
        *make_random_turns(2, [150, 37, 7, 6], texts=200),
    ]
    repairs_df = assert_repairs_match_reference(spark, rows, stretch_turns=6)
    assert repairs_df.agg(F.max(F.size("found")), F.max("stretch")).first() == (6, 24)


def test_edit_costs_are_configurable_and_validated(spark):
    assert_repairs_match_reference(spark, make_random_turns(4, [9] * 40), COSTS[1])
    with pytest.raises(ValueError, match="must cost"):
        repair_conversations(frame(spark, []), Costs(insert=0))


def test_empty_input_returns_no_rows(spark):
    assert assert_repairs_match_reference(spark, []).collect() == []
