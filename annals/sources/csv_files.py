"""Scan CSV files with differing headers.

Spark maps fields by position in a multi-file scan, which silently mislabels data when the column order
changes between years. Headers are therefore read first, and files share a scan only if their columns match.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from annals.datasets import LINEAGE_COLUMNS, SOURCE_FILE_COLUMN, SOURCE_ROOT_COLUMN
from annals.functions.conversions import quoted
from annals.functions.csv_text import (
    parse_fields_sql,
    parse_header_sql,
    normalize_column_name_sql,
    strip_carriage_return_sql,
)
from annals.operators.frames import with_columns_evaluated_once, union_all
from annals.runtime import local_frame, task_count
from annals.sinks.hadoop import escape_glob, qualify_paths
from annals.sources.aliases import alias_for, is_hidden, mount_aliases, real_name_sql
from annals.sources.file_tasks import read_first_lines, run_task

LINE = "_line"

# The CSV source drops each file's header and blank lines. Using Unicode noncharacters as the separator
# and quote stops it from splitting lines into fields. Only a line feed terminates a line.
_WHOLE_LINE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "sep": "\ufdd0\ufdd1",
    "quote": "\ufdd2",
}


class UnloadableFile(ValueError):
    """A file's name or header makes it unsafe to load. Raised before anything is written."""


@dataclass(frozen=True)
class SourceFile:
    """Metadata for a source CSV file. ``columns`` holds the normalized column names from its header."""

    file_name: str
    columns: tuple[str | None, ...]
    path: str | None = None
    size_bytes: int | None = None
    dataset: str | None = None
    period: date | None = None
    files_for_period: int = 1
    root_id: int | None = None

    def with_columns(
        self, renames: Mapping[str, str], reserved: Collection[str] = LINEAGE_COLUMNS
    ) -> "SourceFile":
        """Rename each column at most once, then check for empty, duplicate or reserved names."""
        columns = tuple(renames.get(column, column) for column in self.columns)
        if None in columns:
            position = columns.index(None) + 1
            raise UnloadableFile(
                f"{self.file_name}: heading {position} gives an empty name"
            )
        counts = Counter([*columns, *reserved])
        if duplicates := sorted(name for name, count in counts.items() if count > 1):
            raise UnloadableFile(
                f"{self.file_name}: clashing column names {duplicates}"
            )
        return replace(self, columns=columns)

    def with_usable_columns(
        self, reserved: Collection[str] = LINEAGE_COLUMNS
    ) -> "SourceFile":
        """Return a copy with reserved column names, and duplicates after the first occurrence, set to None."""
        usable_mask = [
            c not in reserved and c not in self.columns[:i]
            for i, c in enumerate(self.columns)
        ]
        return replace(
            self,
            columns=tuple(
                c if is_usable else None
                for c, is_usable in zip(self.columns, usable_mask, strict=True)
            ),
        )

    @property
    def is_hidden(self) -> bool:
        return is_hidden(self.file_name)

    def keeping(self, column_names: Collection[str]) -> "SourceFile":
        """Return a copy with columns not in ``column_names`` set to None, so they are pruned during parsing."""
        return replace(
            self, columns=tuple(c if c in column_names else None for c in self.columns)
        )


def add_csv_headers(files: DataFrame) -> DataFrame:
    """Add ``header`` and ``has_rows`` for each ``path``. Executors read only the first two non-blank lines."""
    repartitioned_df = files.repartition(task_count(files.sparkSession), "path")
    return run_task(
        repartitioned_df, read_first_lines, "header string, has_rows boolean"
    )


def collect_files(files: DataFrame) -> list[SourceFile]:
    """Collect rows with a ``file_name`` and ``header`` into ``SourceFile`` objects, latest period first.

    The driver receives one small row per file, no more than Spark itself holds to plan a file scan.
    """
    metadata_columns = [
        column for column in files.columns if column in SourceFile.__dataclass_fields__
    ]
    rows = files.select("header", F.struct(*metadata_columns)).collect()
    headers_df = local_frame(
        files.sparkSession, {(header,) for header, _ in rows}, "header string"
    )
    column_names_sql = f"transform({parse_header_sql('header')}, heading -> {normalize_column_name_sql('heading')})"
    columns_by_header = {
        header: tuple(columns)
        for header, columns in headers_df.selectExpr(
            "header", column_names_sql
        ).collect()
    }
    source_files = [
        SourceFile(columns=columns_by_header[header], **metadata.asDict())
        for header, metadata in rows
    ]
    return sorted(
        source_files,
        key=lambda f: (f.period or date.min, f.file_name, f.path),
        reverse=True,
    )


def scan_csv(spark: SparkSession, files: Sequence[SourceFile]) -> DataFrame:
    """Read each non-blank data line as a row of string columns, with its ``src_file_name``.

    The schema is the union of all files' columns, in order of first appearance. Every line feed ends
    a row, so files are splittable regardless of their names and no shuffle is needed. Files in
    landing roots also get ``src_root_id``.
    """
    file_groups = defaultdict(list)
    for file in files:
        if file.columns:
            file_groups[file.columns, file.file_name.count("/")].append(file)
    scans = [_scan_same_schema_files(spark, group) for group in file_groups.values()]
    return (
        union_all(scans)
        if scans
        else spark.range(0).selectExpr(f"'' AS {SOURCE_FILE_COLUMN}")
    )


def load_paths(
    reader: DataFrameReader, spark: SparkSession, files: Sequence[SourceFile]
) -> DataFrame:
    """Load files with ``reader``. Hidden files are read through aliases that preserve their root ID and depth."""

    def build_alias_path(file: SourceFile) -> str:
        root = "none" if file.root_id is None else file.root_id
        return f"{root}/{'in/' * (file.file_name.count('/') + 1)}{alias_for(file.file_name)}"

    hidden_files = [file for file in files if file.is_hidden]
    uris_by_alias = {
        f"{index}/{build_alias_path(file)}": uri
        for index, (file, uri) in enumerate(
            zip(
                hidden_files,
                qualify_paths(spark, [file.path for file in hidden_files]),
                strict=True,
            )
        )
    }
    aliases, options = mount_aliases(uris_by_alias)
    return reader.options(**options).load(
        [*(escape_glob(f.path) for f in files if not f.is_hidden), *aliases]
    )


def build_lineage_exprs(path_sql: str, file: SourceFile | None) -> list[str]:
    """Build SQL to extract the file name and any root ID from Spark's URL-encoded paths, at the depth of ``file``."""
    depth = file.file_name.count("/") + 1 if file else 1
    file_name_sql = real_name_sql(
        path_sql,
        f"url_decode(replace(substring_index({path_sql}, '/', -{depth}), '+', '%2B'))",
    )
    root_id_sql = f"try_cast(split_part({path_sql}, '/', -{depth + 2}) AS bigint) AS {SOURCE_ROOT_COLUMN}"
    return [
        f"{file_name_sql} AS {SOURCE_FILE_COLUMN}",
        *([root_id_sql] if file and file.root_id is not None else []),
    ]


def _scan_same_schema_files(spark: SparkSession, files: list[SourceFile]) -> DataFrame:
    first_file = files[0]
    reader = (
        spark.read.format("csv").schema(f"{LINE} string").options(**_WHOLE_LINE_OPTIONS)
    )
    lines_df = load_paths(reader, spark, files).selectExpr(
        f"{strip_carriage_return_sql(LINE)} AS {LINE}",
        *build_lineage_exprs("_metadata.file_path", first_file),
    )
    fields = [f"_fields.{quoted(column)}" for column in first_file.columns if column]
    return with_columns_evaluated_once(
        lines_df, _fields=parse_fields_sql(LINE, first_file.columns)
    ).selectExpr(*fields, *lines_df.columns[1:])
