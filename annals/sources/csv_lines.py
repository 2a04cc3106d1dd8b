"""Parse a column of CSV lines using the header of each line's source file."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from annals.datasets import SOURCE_FILE_COLUMN, SOURCE_LINE_COLUMN
from annals.functions.conversions import literal, quoted
from annals.functions.csv_text import RAGGED_COLUMN, parse_fields_sql, is_blank_sql
from annals.operators.frames import with_columns_evaluated_once
from annals.operators.manifest import filter_by_files
from annals.sources.csv_files import LINE, SourceFile


def get_all_columns(files: Sequence[SourceFile]) -> list[str]:
    """Return the distinct column names across all files, in order of first appearance."""
    return list(
        dict.fromkeys(column for file in files for column in file.columns if column)
    )


def parse_csv_lines(lines_df: DataFrame, files: Sequence[SourceFile]) -> DataFrame:
    """Add one string column per header field to rows that have a ``_line`` and a ``src_file_name``.

    Blank lines and lines from other files are dropped. ``_ragged`` flags lines whose field count
    differs from the header's. This is a single narrow transformation that works in batch and streaming.
    """
    file_names_by_layout = defaultdict(list)
    for file in files:
        file_names_by_layout[file.columns].append(file.file_name)
    layouts = {
        f"_layout_{index}": layout for index, layout in enumerate(file_names_by_layout)
    }

    def build_parse_sql(layout: tuple[str | None, ...]) -> str:
        file_names_sql = ", ".join(map(literal, file_names_by_layout[layout]))
        return f"IF({SOURCE_FILE_COLUMN} IN ({file_names_sql}), {parse_fields_sql(LINE, layout)}, NULL)"

    def build_field_sql(column: str) -> str:
        struct_columns = [
            name
            for name, layout in layouts.items()
            if column in (*layout, RAGGED_COLUMN)
        ]
        return f"coalesce({''.join(f'{name}.{quoted(column)}, ' for name in struct_columns)}NULL)"

    filtered_df = filter_by_files(
        lines_df, [file.file_name for file in files], SOURCE_FILE_COLUMN
    )
    parsed_df = with_columns_evaluated_once(
        filtered_df.filter(f"NOT {is_blank_sql(LINE)}"),
        **{name: build_parse_sql(layout) for name, layout in layouts.items()},
    )
    return parsed_df.selectExpr(
        *map(quoted, lines_df.columns),
        f"{build_field_sql(RAGGED_COLUMN)} IS NOT NULL AS {RAGGED_COLUMN}",
        *(
            f"{build_field_sql(column)} AS {quoted(column)}"
            for column in get_all_columns(files)
        ),
    )


def parse_numbered_csv_lines(
    lines_df: DataFrame, files: Sequence[SourceFile]
) -> DataFrame:
    """Parse rows of ``line_id``, ``file_name`` and ``line``, keeping the line ID as a lineage column."""
    renamed_df = lines_df.selectExpr(
        f"line_id AS {SOURCE_LINE_COLUMN}",
        f"file_name AS {SOURCE_FILE_COLUMN}",
        f"line AS {LINE}",
    )
    return parse_csv_lines(renamed_df, files)
