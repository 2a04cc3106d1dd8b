"""Exact similarity join for strings within edit distance 2, without an all-pairs comparison."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.operators.skew import Lookup
from annals.runtime import task_count

MAX_EDITS = 2

# More segments yield fewer false-positive candidates but more signatures per string: 27 vs. 252.
_FEW_PIECES, _MANY_PIECES = 3, 8
_SMALL_BLOCK_THRESHOLD = 64

# Possible offsets of the substrings between and after two edits, in a matching string of equal or
# greater length.
_SHIFTS = [
    (between, after)
    for after in range(MAX_EDITS + 1)
    for between in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(between) + abs(after - between) <= MAX_EDITS
]


def find_similar_text_pairs(texts: DataFrame) -> DataFrame:
    """Return pairs ``text_a`` < ``text_b`` in the same ``block`` with an edit ``distance`` of at most 2.

    When the shorter string is split into segments, two edits affect at most two of them, and the rest
    appear in the longer string at a small offset. Each string therefore gets signatures for every way
    of omitting two segments, and only strings that share a signature are compared. Large blocks use more
    segments, so the candidate count depends on the number of near-duplicates rather than on block size.
    """
    large_blocks = (
        texts.groupBy("block")
        .count()
        .filter(f"count > {_SMALL_BLOCK_THRESHOLD}")
        .selectExpr("block", f"{_MANY_PIECES} AS pieces")
    )
    joined_df = Lookup(large_blocks, ["block"]).join(
        texts.select("block", "text"), "left"
    )
    repartitioned_df = joined_df.fillna(_FEW_PIECES).repartition(
        task_count(texts.sparkSession), "block", "text"
    )
    distinct_df = repartitioned_df.distinct()
    shorter = _generate_signatures(distinct_df, [(0, 0)]).withColumnRenamed(
        "text", "shorter"
    )
    longer = _generate_signatures(distinct_df, _SHIFTS).withColumnRenamed(
        "text", "longer"
    )
    # Force a sort-merge join: the optimizer misses the signature fan-out and would otherwise broadcast.
    return (
        shorter.join(longer.hint("merge"), ["signature", "block"])
        .filter("(length(shorter), shorter) < (length(longer), longer)")
        .selectExpr(
            "block",
            "least(shorter, longer) AS text_a",
            "greatest(shorter, longer) AS text_b",
            f"levenshtein(shorter, longer, {MAX_EDITS}) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def _generate_signatures(
    texts: DataFrame, shifts: Sequence[tuple[int, int]]
) -> DataFrame:
    """Hash each string once per shift and pair of omitted segments.

    Segment boundaries are those of a matching string that is ``after`` characters shorter.
    """

    def variants_sql(num_segments: int) -> str:
        omitted_pairs = itertools.combinations(range(num_segments), 2)
        structs = (
            str((*pair, *shift))
            for pair, shift in itertools.product(omitted_pairs, shifts)
        )
        return f"WHEN {num_segments} THEN array({', '.join(structs)})"

    def substring_sql(start: str, end: str, shift: str) -> str:
        start_offset, end_offset = (
            f"({segment}) * size DIV pieces" for segment in (start, end)
        )
        return (
            f"substr(text, {start_offset} + {shift} + 1, {end_offset} - {start_offset})"
        )

    substrings = [
        substring_sql("0", "first", "0"),
        substring_sql("first + 1", "second", "between"),
        substring_sql("second + 1", "pieces", "after"),
    ]
    all_variants_sql = (
        f"CASE pieces {variants_sql(_FEW_PIECES)} {variants_sql(_MANY_PIECES)} END"
    )
    return (
        texts.selectExpr(
            "*", f"inline({all_variants_sql}) AS (first, second, between, after)"
        )
        .withColumn("size", F.expr("length(text) - after"))
        .selectExpr(
            "block",
            "text",
            f"xxhash64(block, size, first, second, {', '.join(substrings)}) AS signature",
        )
    )
