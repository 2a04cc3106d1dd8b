"""Order and number the turns of arbitrarily long conversations.

The input is a DataFrame of turns with ``conv_id, turn, role, text``. Turns are ordered by ``turn``
(nulls first), then by role and text. A null role or text is treated as empty, rows with a null
``conv_id`` form one conversation, duplicate rows are separate turns, and other columns are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annals.llm.corpus import text_or_empty
from annals.operators.running import with_running_sums
from annals.operators.skew import Lookup
from annals.runtime import ScratchSpace

# Conversations with more turns than this are never collected into a single task.
SEGMENT_TURNS = 1024

TURN_ORDER = ("turn", "role", "text")


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select the four turn columns, replacing null roles and texts with empty strings."""
    return turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )


def split_by_conversation_size(
    turns: DataFrame, max_weight: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns of conversations with total ``weight`` up to ``max_weight``, and the rest (None if empty)."""
    totals = turns.groupBy("conv_id").agg(F.sum("weight").alias("total"))
    long_ids = Lookup(
        totals.filter(F.col("total") > max_weight).select("conv_id"),
        ["conv_id"],
        nulls_match=True,
    )
    return (
        (turns, None)
        if long_ids.is_empty
        else (long_ids.join(turns, "anti"), long_ids.join(turns, "semi"))
    )


def assign_positions_by_range(
    turns: DataFrame, order_by: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add ``position`` (the cumulative ``weight`` of preceding turns) and the conversation's ``total`` weight.

    A single range-partitioned sort distributes each conversation, even its duplicate rows, across many tasks.
    """
    row_id = F.monotonically_increasing_id()
    indexed_df = scratch.store(turns.withColumn("serial", row_id), "turns")
    sorted_df = scratch.store(
        indexed_df.orderBy("conv_id", *order_by, "serial").withColumn("serial", row_id),
        "ordered",
    )
    cumulative_df = with_running_sums(
        sorted_df, ["conv_id"], "serial", "shiftright(serial, 14)", ["weight"]
    )
    return cumulative_df.selectExpr(
        *turns.columns, "running_weight - weight AS position", "whole_weight AS total"
    )


def number_turns(
    turns: DataFrame,
    scratch: ScratchSpace,
    order_by: Sequence[str] = TURN_ORDER,
    max_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Add each turn's zero-based ``position`` and its conversation's ``total`` turn count."""
    short_df, long_df = split_by_conversation_size(
        turns.withColumn("weight", F.lit(1)), max_turns
    )
    window = Window.partitionBy("conv_id").orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = short_df.withColumns(
        {
            "position": F.row_number().over(window).cast("long") - 1,
            "total": F.count("*").over(unbounded_window),
        }
    )
    return (
        numbered_df
        if long_df is None
        else numbered_df.unionByName(
            assign_positions_by_range(long_df, order_by, scratch)
        )
    ).drop("weight")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or anti join using null-safe equality on the join keys."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
