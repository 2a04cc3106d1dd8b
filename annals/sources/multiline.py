"""Read CSV files with line breaks in quoted fields while keeping the files splittable.

Spark's ``multiLine`` option reads each file in a single task, because a task that starts mid-file
cannot know whether it is inside a quoted field. This module evaluates every line for both starting
states, combines the results into a quote state transition per block, and derives each block's
starting state from the preceding blocks. No task needs more than one block at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import SOURCE_LINE_COLUMN
from annals.functions.csv_text import (
    RAGGED_COLUMN,
    is_blank_sql,
    has_unclosed_quote_sql,
    strip_carriage_return_sql,
)
from annals.sources.csv_files import LINE, SourceFile, build_lineage_exprs, load_paths
from annals.sources.csv_lines import parse_csv_lines

_BLOCK_WINDOW = "PARTITION BY path, block ORDER BY position ROWS UNBOUNDED PRECEDING"
_FILE_WINDOW = "PARTITION BY path ORDER BY block ROWS UNBOUNDED PRECEDING"
_CONCAT_LINES_SQL = r"array_join(sort_array(collect_list(struct(block, position, text))).text, char(10))"


def scan_multiline_csv(
    spark: SparkSession, files: Sequence[SourceFile], numbered: bool = False
) -> DataFrame:
    """Read each CSV record as a row of string columns. A line break inside quotes is kept as one line feed.

    After an unclosed quote, the rest of the file is read line by line rather than as one field.
    If ``numbered`` is set, each record also gets a unique line ID, which depends on how its file is split.
    """
    if files:
        records_df = _assemble_records(_read_physical_lines(spark, files))
    else:
        records_df = spark.range(0).selectExpr(
            "'' AS path", "'' AS text", "id AS line_id"
        )
    lineage_exprs = build_lineage_exprs("path", files[0] if files else None)
    lines_df = records_df.selectExpr(
        *lineage_exprs, f"text AS {LINE}", f"line_id AS {SOURCE_LINE_COLUMN}"
    )
    return parse_csv_lines(
        lines_df if numbered else lines_df.drop(SOURCE_LINE_COLUMN), files
    ).drop(LINE, RAGGED_COLUMN)


def _read_physical_lines(spark: SparkSession, files: Sequence[SourceFile]) -> DataFrame:
    """Read physical lines and compute each line's ending quote state when starting outside and inside quotes."""
    lines_df = load_paths(
        spark.read.format("text").option("lineSep", "\n"), spark, files
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        f"{strip_carriage_return_sql('value')} AS text",
    )
    return lines_df.selectExpr(
        "*",
        f"{has_unclosed_quote_sql('text')} AS from_outside",
        f"""{has_unclosed_quote_sql("concat(char(34), text)")} AS from_inside""",
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: str) -> DataFrame:
    """Replace ``from_outside`` and ``from_inside`` with the cumulative quote state over ``window``.

    Each transition resets the state to a fixed value, preserves it or toggles it. The resulting state is
    the last fixed value (or the initial state if there is none), inverted once per subsequent toggle.
    """
    flipped_sql = f"count_if(from_outside AND NOT from_inside) OVER ({window}) % 2 = 1"
    fixed_state_sql = "IF(from_outside = from_inside, from_outside != flipped, NULL)"
    return (
        transitions_df.withColumn("flipped", F.expr(flipped_sql))
        .withColumn("fixed", F.expr(f"last({fixed_state_sql}, true) OVER ({window})"))
        .withColumns(
            {
                "from_outside": F.expr("coalesce(fixed, false) != flipped"),
                "from_inside": F.expr("coalesce(fixed, true) != flipped"),
            }
        )
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate physical lines into records and drop each file's header."""
    lines_df = _accumulate_quote_state(lines_df, _BLOCK_WINDOW)
    blocks_df = lines_df.groupBy("path", "block").agg(
        F.max_by("from_outside", "position").alias("from_outside"),
        F.max_by("from_inside", "position").alias("from_inside"),
        F.min(F.expr(f"IF({is_blank_sql('text')}, NULL, position)")).alias(
            "first_text"
        ),
        F.expr("bool_or(NOT from_inside) AS closes"),
    )
    block_states_df = _accumulate_quote_state(blocks_df, _FILE_WINDOW).selectExpr(
        "path",
        "block",
        "closes",
        "max_by(from_outside, block) OVER (PARTITION BY path) AS ends_open",
        "lag(from_outside, 1, false) OVER (PARTITION BY path ORDER BY block) AS entered_inside",
        f"count(first_text) OVER ({_FILE_WINDOW}) = 1 AND first_text IS NOT NULL AS has_header",
    )
    # A record that continues into a block started in the last preceding block that is not entirely inside quotes.
    start_block_sql = "max(IF(closes OR NOT entered_inside, block, NULL))"
    block_states_df = block_states_df.selectExpr(
        "* EXCEPT (closes, ends_open)",
        f"{start_block_sql} OVER (PARTITION BY path ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS begun_in",
        f"IF(ends_open, {start_block_sql} OVER (PARTITION BY path), NULL) AS left_open_in",
    )
    lag_window = "PARTITION BY path, block ORDER BY position"
    flagged_lines_df = (
        lines_df.join(block_states_df, ["path", "block"])
        .withColumn("open", F.expr("IF(entered_inside, from_inside, from_outside)"))
        .selectExpr(
            "path",
            "block",
            "position",
            "text",
            "open",
            "entered_inside",
            "begun_in",
            "left_open_in",
            f"NOT coalesce(lag(open) OVER ({lag_window}), entered_inside) AS starts",
            f"""has_header AND count_if(NOT {is_blank_sql("text")}) OVER ({_BLOCK_WINDOW}) = 1
                AND NOT {is_blank_sql("text")} AS is_header""",
        )
        .filter("NOT is_header")
    )
    # Assemble records within each block first, so at most two boundary fragments per block are shuffled again.
    fragments_df = (
        flagged_lines_df.withColumn(
            "record", F.expr(f"count_if(starts) OVER ({_BLOCK_WINDOW})")
        )
        .groupBy("path", "block", "record", "begun_in", "left_open_in")
        .agg(
            F.expr(f"{_CONCAT_LINES_SQL} AS text"),
            F.expr("min(position) AS line_id"),
            F.expr("bool_or(starts OR NOT entered_inside) AS starts"),
            F.expr("bool_or(NOT open) AS ends"),
        )
        .withColumnRenamed("record", "position")
        .withColumn("begun_in", F.expr("IF(starts, block, begun_in)"))
        .withColumn("is_unclosed", F.expr("NOT ends AND begun_in <=> left_open_in"))
    )
    cross_block_df = (
        fragments_df.filter("NOT (starts AND ends OR is_unclosed)")
        .groupBy("path", "begun_in")
        .agg(
            F.expr(f"{_CONCAT_LINES_SQL} AS text"),
            F.expr("min_by(line_id, struct(block, position)) AS line_id"),
        )
    )
    within_block_df = fragments_df.filter("starts AND ends OR is_unclosed").selectExpr(
        "path",
        "line_id",
        "posexplode(IF(is_unclosed, split(text, char(10)), array(text))) AS (line, text)",
    )
    return within_block_df.selectExpr(
        "path", "text", "line_id + line AS line_id"
    ).union(cross_block_df.drop("begun_in"))
