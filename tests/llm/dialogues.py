"""Test conversations and reference implementations of the conversation operators. All turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.edit_search import Costs
from annals.runtime import local_frame

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "weight position total serial stretch path band words digest found shape _key _salt a.b".split()

_WHITESPACE = " \t\n\v\f\r"


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of turns, with extra columns that collide with internal names."""
    return (
        local_frame(spark, rows, TURN_SCHEMA)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def make_random_turns(
    seed: int, lengths: list[int], texts: int = 6, first_id: int = 100
) -> list[tuple]:
    """Generate conversations with mostly alternating roles and few distinct texts, so turns and prefixes repeat."""
    rng, rows = random.Random(seed), []
    for conv_id, length in enumerate(lengths, first_id):
        for turn in range(length):
            role = rng.choices(
                [("user", "assistant")[turn % 2], "user", "system", "tool"],
                [12, 1, 1, 0.3],
            )[0]
            text = (
                "word " * rng.randrange(texts)
                + rng.choices(["end.", "end", ""], [12, 1, 1])[0]
            )
            rows.append((conv_id, turn + rng.choices([0, 1], [12, 1])[0], role, text))
    return rows


def make_edge_case_turns() -> list[tuple]:
    """Return turns with nulls in every column, empty and very long texts, ties, duplicate rows and extreme ids."""
    return [
        (1, None, None, None),
        (2, None, "user", "No number?"),
        (2, 5, "assistant", "long " * 30_000 + "!\n\v"),
        (2, 5, "assistant", "A tie."),
        (2, 5, "agent", "Tied too. "),
        *[(3, 0, "user", "Again.")] * 3,
        (3, 1, "", "😀 \0 ß."),
        (3, 2, "assistant", ""),
        (3, 9, "Assistant", " \t "),
        (4, 0, "system", "Alone."),
        (5, 0, "use", "rAgain."),
        (None, 0, "user", "Whose?"),
        (None, 1, "assistant", "Nobody's"),
        (-(2**63), -3, "user", "Again."),
        (2**63 - 1, 0, "user", "Again."),
    ]


def group_turns_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Return the sorted ``(turn, role, text)`` tuples for each conversation."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        for key, turns in grouped.items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(_WHITESPACE)
        fault = (
            "duplicate"
            if (role, text) in seen
            else None if stripped.endswith((".", "!", "?")) else "truncated"
        )
        faults.append(fault if stripped else "blank")
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: list[tuple], costs: Costs = Costs()
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns, using uniform-cost search over all possible edits."""
    faults = find_turn_faults(turns)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            _, original_role, text = turns[position]
            penalty = costs.truncated * (faults[position] == "truncated")
            edits.append((costs.delete, "D", 1, []))
            if faults[position] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [
                    (costs.rerole + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, step, output_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + step,
                    (*repaired, *output_turns),
                ),
            )


def build_reference_report(turns: list[tuple], costs: Costs = Costs()) -> tuple:
    """Return ``gaps, blank, duplicate, truncated, illegal, cost, audit`` and the digest of the repaired turns."""
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    faults = find_turn_faults(turns)
    cost, audit, repaired = find_min_cost_repair(turns, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(turns)
        ),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )


def build_reference_trie(paths: dict[int | None, list[tuple[str, str]]]) -> list[tuple]:
    """Return ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256`` per node."""
    conv_ids_by_node = defaultdict(list)
    for conv_id in sorted(paths, key=lambda conv_id: (conv_id is None, conv_id)):
        for depth in range(len(paths[conv_id]) + 1):
            conv_ids_by_node[tuple(paths[conv_id][:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        leaf_counts[node] += not child_counts[node]
        if node:
            saved_tokens[node] += (len(conv_ids_by_node[node]) - 1) * len(
                re.findall(f"[^{_WHITESPACE}]+", node[-1][1])
            )
            child_counts[node[:-1]] += 1
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_tokens[node[:-1]] += saved_tokens[node]
    return [
        (
            ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
            leaf_counts[node],
            saved_tokens[node],
            sha256(
                ",".join(
                    str(i) for i in ids if i is not None and len(paths[i]) == len(node)
                )
            ),
        )
        for node, ids in conv_ids_by_node.items()
    ]
