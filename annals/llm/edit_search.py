"""Depth-first branch-and-bound search for the minimum-cost edits that make conversation roles alternate.

A turn sequence is modeled as a list of *steps*, each with a set of transitions per dialogue state. A search
node is a (step, state) pair. A step is either a single turn or a segment with precomputed optimal transitions.
"""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

# Dialogue states: no turns yet, system turn only, after a user turn, after an assistant turn, conversation ended.
STATES = START, BRIEFED, ASKED, ANSWERED, ENDED = range(5)

# A *shape* encodes each turn as one symbol: s (system), u (user), a (assistant) or o (other), in uppercase
# if its text is truncated. These two symbols mark a turn that must be deleted and the end of the conversation.
DOOMED, END = "-", "$"

# Lower bounds loosen as a sequence grows, which weakens pruning. Longer sequences are searched in segments.
_MAX_RUN_LENGTH = 32


class Costs(NamedTuple):
    """The cost of each edit, and the penalty for a truncated turn that is not deleted. Keeping a turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Transition(NamedTuple):
    """A state transition across one step. The ``edits`` of transitions from the same state are prefix-free."""

    entry: int
    exit: int
    cost: int
    edits: str


class SearchGraph(NamedTuple):
    """Transitions indexed by step and state, with a lower bound on the remaining cost at each node."""

    steps: list[list[list[Transition]]]
    bounds: list[Sequence[int]]

    def cheapest(
        self, entry_state: int = START, exit_state: int = ENDED
    ) -> Transition | None:
        """Find the minimum-cost path between two states, breaking ties by the ASCII order of the edits."""
        incumbent = (math.inf, "")
        best_by_node: dict[tuple[int, int], tuple[int, str]] = {}
        stack = [(self.bounds[0][entry_state], "", 0, 0, entry_state)]
        while stack:
            lower_bound, edits, cost, step_index, state = stack.pop()
            # Edits are append-only, so a path that already sorts after the incumbent cannot win a tie.
            if (lower_bound, edits) >= incumbent or (cost, edits) >= best_by_node.get(
                (step_index, state), (math.inf, "")
            ):
                continue
            best_by_node[step_index, state] = cost, edits
            if step_index == len(self.steps):
                incumbent = (cost, edits) if state == exit_state else incumbent
                continue
            next_bounds = self.bounds[step_index + 1]
            branches = (
                (
                    cost + transition.cost + next_bounds[transition.exit],
                    edits + transition.edits,
                    cost + transition.cost,
                    step_index + 1,
                    transition.exit,
                )
                for transition in self.steps[step_index][state]
                # A dialogue never returns to START or BRIEFED after leaving them.
                if transition.exit <= exit_state or exit_state >= ASKED
            )
            stack += sorted(branches, reverse=True)
        return (
            Transition(entry_state, exit_state, *incumbent)
            if incumbent[0] < math.inf
            else None
        )

    def ways(self) -> list[Transition]:
        """Collapse the sequence into one step: the minimum-cost path for each pair of states, sorted by edits."""
        paths = itertools.starmap(
            self.cheapest, itertools.product(STATES[:ENDED], STATES)
        )
        return sorted(filter(None, paths), key=lambda path: path.edits)


def build_turn_graph(symbols: Sequence[str], costs: Costs) -> SearchGraph:
    if len(symbols) > _MAX_RUN_LENGTH:
        return build_segment_graph(
            [
                build_turn_graph(segment, costs).ways()
                for segment in itertools.batched(symbols, _MAX_RUN_LENGTH)
            ]
        )
    steps = {
        symbol: [_list_transitions(symbol, state, costs) for state in STATES]
        for symbol in set(symbols)
    }
    return SearchGraph(
        [steps[symbol] for symbol in symbols], _compute_suffix_bounds(symbols, costs)
    )


def build_segment_graph(segments: Sequence[Sequence[Transition]]) -> SearchGraph:
    """Build a graph whose lower bounds sum each remaining segment's minimum cost, ignoring state compatibility."""
    if len(segments) > _MAX_RUN_LENGTH:
        return build_segment_graph(
            [
                build_segment_graph(batch).ways()
                for batch in itertools.batched(segments, _MAX_RUN_LENGTH)
            ]
        )
    min_costs = [
        min(transition.cost for transition in transitions)
        for transitions in reversed(segments)
    ]
    bounds = [
        [suffix_cost] * len(STATES)
        for suffix_cost in itertools.accumulate(min_costs, initial=0)
    ]
    steps = [
        [
            [transition for transition in transitions if transition.entry == state]
            for state in STATES
        ]
        for transitions in segments
    ]
    return SearchGraph(steps, bounds[::-1])


def state_after_turn(state: int) -> int:
    """Return the state after a turn from the expected role."""
    return ANSWERED if state == ASKED else ASKED


def _list_transitions(symbol: str, state: int, costs: Costs) -> list[Transition]:
    """List the transitions for ``symbol`` from ``state``.

    Redundant edits are omitted: two insertions before a turn cancel out, and an insertion before a
    deletion is equivalent to one after it, which sorts earlier.
    """
    if state == ENDED:
        return []
    if symbol == END:
        missing_turns = {BRIEFED: 2, ASKED: 1}.get(state, 0)
        return [
            Transition(state, ENDED, missing_turns * costs.insert, "I" * missing_turns)
        ]
    transitions = [Transition(state, state, costs.delete, "D")]
    if symbol == DOOMED:
        return transitions
    penalty = costs.truncated if symbol.isupper() else 0
    if state == START and symbol in "sS":
        transitions.append(Transition(state, BRIEFED, penalty, "K"))
    for insertion, exit_state in (
        ("", state_after_turn(state)),
        ("I", state_after_turn(state_after_turn(state))),
    ):
        edit, cost = (
            ("K", 0)
            if symbol in ("uU" if exit_state == ASKED else "aA")
            else ("R", costs.rerole)
        )
        transitions.append(
            Transition(
                state,
                exit_state,
                len(insertion) * costs.insert + cost + penalty,
                insertion + edit,
            )
        )
    return transitions


def _compute_suffix_bounds(symbols: Sequence[str], costs: Costs) -> list[Sequence[int]]:
    """Compute a lower bound on the cost of each suffix, per state.

    The bound is the unavoidable cost of invalid or truncated turns, plus the minimum edit cost for each
    non-overlapping conflict. A conflict is a repeated role, an unsupported role, or an unanswered final user turn.
    """
    penalty = min(costs.truncated, costs.delete)
    min_edit_cost = min(costs.rerole, costs.insert, costs.delete - penalty)
    fixed_cost = after_user = after_assistant = after_any_role = 0
    bounds = [[0] * len(STATES)]
    for symbol in reversed(symbols):
        fixed_cost += costs.delete if symbol == DOOMED else penalty * symbol.isupper()
        if symbol == END:
            after_user = 1
        elif symbol in "uU":
            after_user, after_assistant, after_any_role = (
                after_any_role + 1,
                after_user,
                after_user,
            )
        elif symbol in "aA":
            after_user, after_assistant, after_any_role = (
                after_assistant,
                after_any_role + 1,
                after_assistant,
            )
        elif symbol != DOOMED:
            after_user = after_assistant = after_any_role = after_any_role + 1
        # In the START state, one system turn can still be kept.
        conflict_counts = (
            max(after_any_role - 1, 0),
            after_assistant,
            after_user,
            after_assistant,
            0,
        )
        bounds.append([fixed_cost + min_edit_cost * count for count in conflict_counts])
    return bounds[::-1]
