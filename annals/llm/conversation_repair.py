"""Repair conversations so that user and assistant turns alternate after at most one system turn.

Each turn is kept (K), reassigned to the expected role (R) or deleted (D), and empty turns can be inserted (I).
A conversation's *audit* is its minimum-cost edit sequence, which ``edit_search`` computes from a single
symbol per turn. Texts are shuffled once and never leave the JVM.

Long conversations are split into segments (the ``stretch`` column). Each segment is searched for every pair of
entry and exit states, the same search over those results selects the boundary states, and each segment is then
repaired independently. The result does not depend on the segment boundaries.
"""

import functools
import itertools
from collections.abc import Iterator
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from annals.llm.conversations import (
    SEGMENT_TURNS,
    TURN_ORDER,
    null_safe_join,
    assign_positions_by_range,
    normalize_turns,
    split_by_conversation_size,
)
from annals.llm.digests import concat_sha256_by_key
from annals.llm.edit_search import (
    ASKED,
    BRIEFED,
    DOOMED,
    END,
    ENDED,
    START,
    Costs,
    Transition,
    SearchGraph,
    state_after_turn,
    build_segment_graph,
    build_turn_graph,
)
from annals.operators.frames import with_columns_evaluated_once
from annals.runtime import ScratchSpace, materialize

FAULTS = ("blank", "duplicate", "truncated")

# Bytes of text per extra unit of turn weight, which also bounds a segment's size in bytes.
_TURN_BYTES = 16 << 10

_BLANK_PATTERN = r"r'^[ \t-\r]*+\z'"
_SENTENCE_END_PATTERN = r"r'[.!?][ \t-\r]*+\z'"

_TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "exit": pa.int32(),
            "cost": pa.int64(),
            "edits": pa.string(),
        }
    )
)
_STEP_TYPE = pa.struct({"edit": pa.string(), "source": pa.int32(), "role": pa.string()})
_PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)


def repair_conversations(
    turns: DataFrame, costs: Costs = Costs(), stretch_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return repairs with one row per ``conv_id`` and ``stretch``. ``is_whole`` marks short, unsplit conversations.

    ``repaired`` holds the output turns, each with its ``role``, ``text``, ``edit`` and original ``turn``.
    ``found`` holds the ``turn``, role ``initial`` and ``fault`` of each input turn. ``audit`` and ``cost``
    cover the segment's own edits. Ties on cost are broken by taking the audit that sorts first in
    ASCII order. All turns of a conversation may be deleted.

    A turn's fault is the first that applies: ``blank`` (null, empty or whitespace-only text),
    ``duplicate`` (same role and text as an earlier turn, including duplicate rows) or ``truncated`` (does
    not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. Roles are identified by their
    first letter, and turns with a null or unknown role are reassigned or deleted. Text is never shortened.
    See ``conversations`` for ordering, ties, null IDs and extra columns. Empty input returns no rows.
    """
    if (
        min(costs.rerole, costs.delete, costs.insert) < 1
        or costs.truncated < 0
        or stretch_turns < 2
    ):
        raise ValueError(
            "Edits must cost something, and a stretch must hold at least two turns."
        )
    weighted_turns = normalize_turns(turns).withColumn(
        "weight", F.expr(f"1 + octet_length(text) DIV {_TURN_BYTES}")
    )
    short_df, long_df = split_by_conversation_size(weighted_turns, stretch_turns)
    with ScratchSpace(turns.sparkSession, "repair") as scratch:
        segments = _prepare_short_conversations(short_df)
        if long_df is not None:
            segments = segments.unionByName(
                _prepare_long_conversations(long_df, costs, stretch_turns, scratch)
            )
        return materialize(_apply_edits(segments, costs), "repaired")


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per repaired turn: ``conv_id``, a new zero-based ``turn``, and ``role, text, edit, source_turn``."""
    offset_sql = "sum(size(repaired)) OVER (PARTITION BY conv_id ORDER BY stretch) - size(repaired) AS before"
    split_df = repairs.where("NOT is_whole")
    offset_df = null_safe_join(
        split_df,
        split_df.selectExpr("conv_id", "stretch", offset_sql),
        ["conv_id", "stretch"],
    )
    segments = (
        repairs.where("is_whole").withColumn("before", F.lit(0)).unionByName(offset_df)
    )
    return segments.selectExpr(
        "conv_id", "before", "posexplode(repaired) AS (place, said)"
    ).selectExpr(
        "conv_id",
        "before + place AS turn",
        "said.role",
        "said.text",
        "said.edit",
        "said.turn AS source_turn",
    )


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Return the issue counts and the repair ``cost`` and ``audit`` for each ``conv_id``.

    ``gaps`` counts missing turn numbers between the first and last turn. ``illegal`` counts adjacent pairs
    other than system-user, user-assistant and assistant-user. Each fault also has a count column.
    An audit has one letter per turn, so the aggregation collects a few bytes per turn and no text.
    """

    def count_adjacent_pairs_sql(array: str, condition: str) -> str:
        return f"size(filter({array}, (this, i) -> i > 0 AND {condition.replace('previous', f'{array}[i - 1]')}))"

    def is_illegal_pair_sql(first: str, second: str) -> str:
        return f"concat({first}.initial, {second}.initial) NOT IN ('su', 'ua', 'au')"

    segment_stats = repairs.selectExpr(
        "conv_id",
        "cost",
        "array_compact(array_distinct(found.turn)) AS numbers",
        *(
            f"size(filter(found, said -> said.fault = '{fault}')) AS {fault}"
            for fault in FAULTS
        ),
        f"{count_adjacent_pairs_sql('found', is_illegal_pair_sql('previous', 'this'))} AS illegal",
        "struct(stretch, audit, found[0] AS head, element_at(found, -1) AS tail) AS part",
    )
    conversation_stats = segment_stats.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")),
        F.expr(
            "max(bigint(array_max(numbers))) - min(array_min(numbers)) + 1 - sum(size(numbers)) AS gaps"
        ),
        F.expr("sort_array(collect_list(part)) AS parts"),
    )
    return conversation_stats.selectExpr(
        "conv_id",
        f"coalesce(gaps + {count_adjacent_pairs_sql('parts', 'previous.tail.turn = this.head.turn')}, 0) AS gaps",
        *FAULTS,
        f"illegal + {count_adjacent_pairs_sql('parts', is_illegal_pair_sql('previous.tail', 'this.head'))} AS illegal",
        "cost",
        "array_join(parts.audit, '') AS audit",
    )


def compute_transcript_digests(repairs: DataFrame) -> DataFrame:
    """Compute the ``sha256`` per ``conv_id`` of its repaired turns, formatted as ``role:text`` and joined by newlines."""
    transcript_sql = "array_join(transform(repaired, said -> concat(said.role, ':', said.text)), char(10)) AS text"
    transcripts = repairs.where("size(repaired) > 0").selectExpr(
        "conv_id", "stretch AS part", "is_whole", transcript_sql
    )
    digests = concat_sha256_by_key(transcripts, ["conv_id"], "\n")
    conversations = repairs.where("stretch = 0").select("conv_id")
    return null_safe_join(conversations, digests, ["conv_id"], "left").selectExpr(
        "conv_id", "coalesce(sha256, sha2('', 256)) AS sha256"
    )


def _prepare_short_conversations(turns: DataFrame) -> DataFrame:
    grouped = turns.repartition("conv_id").groupBy("conv_id")
    conversations = grouped.agg(
        F.expr("sort_array(collect_list(struct(turn, role, text))) AS turns")
    )
    keyed_df = with_columns_evaluated_once(
        conversations, spoken="transform(turns, said -> struct(said.role, said.text))"
    )
    is_first_sql = "transform(spoken, (said, i) -> array_position(spoken, said) = i + 1) AS is_first"
    flagged_df = keyed_df.selectExpr(
        "conv_id", "0L AS stretch", "turns", is_first_sql, "true AS is_last"
    )
    return _diagnose_segments(flagged_df).selectExpr(
        "*", "true AS is_whole", f"{START} AS entry", f"{ENDED} AS exit"
    )


def _prepare_long_conversations(
    turns: DataFrame, costs: Costs, segment_size: int, scratch: ScratchSpace
) -> DataFrame:
    keys = ["conv_id", "stretch"]
    positioned_turns = assign_positions_by_range(turns, TURN_ORDER, scratch).withColumn(
        "stretch", F.expr(f"position DIV {segment_size}")
    )
    first_occurrences = positioned_turns.groupBy(
        "conv_id", "role", F.unhex(F.sha2("text", 256))
    ).agg(F.min("position").alias("position"), F.min("stretch").alias("stretch"))
    turns_by_segment = positioned_turns.groupBy(*keys).agg(
        F.expr(
            "sort_array(collect_list(struct(position, struct(turn, role, text) AS said))) AS placed"
        ),
        F.expr("bool_or(position + weight = total) AS is_last"),
    )
    first_positions = first_occurrences.groupBy(*keys).agg(
        F.collect_list("position").alias("firsts")
    )
    flagged_df = null_safe_join(
        turns_by_segment, first_positions, keys, "left"
    ).selectExpr(
        *keys,
        "placed.said AS turns",
        "transform(placed.position, position -> array_contains(firsts, position) IS TRUE) AS is_first",
        "is_last",
    )
    segments = scratch.store(_diagnose_segments(flagged_df), "stretches")

    @F.arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compute_transitions(shapes: pa.Array) -> pa.Array:
        return pa.array(
            [
                _rank_encode_transitions(build_turn_graph(shape, costs))
                for shape in shapes.to_pylist()
            ],
            _TRANSITIONS_TYPE,
        )

    boundary_states = _resolve_boundary_states(
        segments.select(*keys, compute_transitions("shape").alias("moves")),
        segment_size,
        scratch,
    )
    return null_safe_join(segments, boundary_states, keys).withColumn(
        "is_whole", F.lit(False)
    )


def _resolve_boundary_states(
    segments: DataFrame, group_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Find each segment's ``entry`` and ``exit`` state on the minimum-cost path, given its transitions in ``moves``.

    Each search covers ``group_size`` segments. If there are more, recurse with each group as a single segment.
    """

    def decode_groups(steps: pa.Array) -> Iterator[list[list[Transition]]]:
        return (
            [
                [Transition(**fields) for fields in transitions]
                for transitions in group.as_py()
            ]
            for group in steps
        )

    def select_transitions(
        steps: list[list[Transition]], entry: int, exit: int
    ) -> list[Transition]:
        rank_codes = build_segment_graph(steps).cheapest(entry, exit).edits
        return [
            transitions[ascii_lowercase.index(code)]
            for transitions, code in zip(steps, rank_codes, strict=True)
        ]

    @F.arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compute_transitions(steps: pa.Array) -> pa.Array:
        return pa.array(
            [
                _rank_encode_transitions(build_segment_graph(group))
                for group in decode_groups(steps)
            ],
            _TRANSITIONS_TYPE,
        )

    @F.arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def find_best_paths(
        steps: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    select_transitions,
                    decode_groups(steps),
                    entries.to_pylist(),
                    exits.to_pylist(),
                )
            ),
            _TRANSITIONS_TYPE,
        )

    parts = segments.selectExpr(
        "conv_id",
        f"stretch DIV {group_size} AS stretch",
        "struct(stretch, moves) AS part",
    )
    groups = parts.groupBy("conv_id", "stretch").agg(
        F.expr("sort_array(collect_list(part)) AS parts")
    )
    groups = scratch.store(groups, "groups")
    if groups.where("stretch > 0").isEmpty():
        groups = groups.withColumns({"entry": F.lit(START), "exit": F.lit(ENDED)})
    else:
        parent_segments = groups.select(
            "conv_id", "stretch", compute_transitions("parts.moves").alias("moves")
        )
        groups = null_safe_join(
            groups,
            _resolve_boundary_states(parent_segments, group_size, scratch),
            ["conv_id", "stretch"],
        )
    paths = groups.select(
        "conv_id",
        "parts.stretch",
        find_best_paths("parts.moves", "entry", "exit").alias("move"),
    )
    return paths.selectExpr("conv_id", "inline(arrays_zip(stretch, move))").select(
        "conv_id", "stretch", "move.entry", "move.exit"
    )


def _rank_encode_transitions(graph: SearchGraph) -> list[Transition]:
    """Return the graph's transitions, replacing each edit sequence with one letter that preserves its sort order."""
    return [
        transition._replace(edits=code)
        for transition, code in zip(graph.ways(), ascii_lowercase, strict=False)
    ]


def _diagnose_segments(segments: DataFrame) -> DataFrame:
    """Derive per-turn diagnostics (``found``) and a symbol string (``shape``) from ``turns`` and ``is_first`` flags."""
    fault_sql = f"""CASE WHEN said.text RLIKE {_BLANK_PATTERN} THEN 'blank' WHEN NOT first THEN 'duplicate'
        WHEN NOT said.text RLIKE {_SENTENCE_END_PATTERN} THEN 'truncated' END"""
    diagnostic_sql = f"(said, first) -> struct(said.turn AS turn, left(said.role, 1) AS initial, {fault_sql} AS fault)"
    role_sql = "IF(said.initial IN ('s', 'u', 'a'), said.initial, 'o')"
    symbol_sql = f"IF(said.fault IS NULL, {role_sql}, IF(said.fault = 'truncated', upper({role_sql}), '{DOOMED}'))"
    shape_sql = f"concat(array_join(transform(found, said -> {symbol_sql}), ''), IF(is_last, '{END}', ''))"
    diagnosed_df = with_columns_evaluated_once(
        segments, found=f"zip_with(turns, is_first, {diagnostic_sql})"
    )
    return with_columns_evaluated_once(diagnosed_df, shape=shape_sql).select(
        "conv_id", "stretch", "turns", "found", "shape"
    )


def _apply_edits(segments: DataFrame, costs: Costs) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_PLAN_TYPE))
    def compute_plans(shapes: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        # Cache the plans, since most conversations share a few shapes.
        cached_plan_edits = functools.cache(functools.partial(_plan_edits, costs))
        return pa.array(
            list(
                map(
                    cached_plan_edits,
                    shapes.to_pylist(),
                    entries.to_pylist(),
                    exits.to_pylist(),
                )
            ),
            _PLAN_TYPE,
        )

    repaired_turn_sql = """step -> struct(
        coalesce(step.role, get(turns, step.source).role) AS role, coalesce(get(turns, step.source).text, '') AS text,
        step.edit AS edit, get(turns, step.source).turn AS turn)"""
    planned_df = segments.select(
        "*", F.inline(F.array(compute_plans("shape", "entry", "exit")))
    )
    return planned_df.selectExpr(
        "conv_id",
        "stretch",
        "is_whole",
        "found",
        "cost",
        "audit",
        f"transform(steps, {repaired_turn_sql}) AS repaired",
    )


def _plan_edits(
    costs: Costs, shape: str, entry: int, exit: int
) -> tuple[int, str, list[tuple]]:
    """Return a segment's cost and audit, plus the edit, source index and new role of each output turn."""
    best_path = build_turn_graph(shape, costs).cheapest(entry, exit)
    state = entry
    source_indices = itertools.count()
    steps = []
    for edit in best_path.edits:
        source_index = None if edit == "I" else next(source_indices)
        if edit != "D":
            state = (
                BRIEFED
                if edit == "K" and shape[source_index] in "sS"
                else state_after_turn(state)
            )
            steps.append(
                (
                    edit,
                    source_index,
                    None if edit == "K" else "user" if state == ASKED else "assistant",
                )
            )
    return best_path.cost, best_path.edits, steps
