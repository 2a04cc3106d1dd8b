"""Strict load that writes valid lines to the table and quarantines the rest with a rejection reason."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import (
    CURRENT_LOAD_DATE,
    GENERAL,
    LINEAGE_COLUMNS,
    PERIOD_COLUMN,
    SOURCE_FILE_COLUMN,
    SOURCE_LINE_COLUMN,
    Dataset,
)
from annals.functions.conversions import conversion_sql, quoted
from annals.functions.csv_text import RAGGED_COLUMN, is_blank_sql
from annals.operators.frames import with_columns_evaluated_once, union_all
from annals.operators.manifest import filter_by_files
from annals.operators.projection import to_typed_rows, with_lineage
from annals.plans.ingest import plan_load_from_listing
from annals.plans.settings import apply_stored_settings, save_settings
from annals.runtime import run_concurrently, new_shared_path
from annals.sinks.table import Table
from annals.sources.csv_files import LINE, SourceFile
from annals.sources.csv_lines import get_all_columns, parse_numbered_csv_lines
from annals.sources.records import read_table


def load_valid_lines(
    listing: DataFrame,
    lines: DataFrame,
    dataset: Dataset,
    table: Table,
    quarantine: Table,
    load_date: date,
) -> None:
    """Overwrite the latest files' periods in both tables, then reconcile row counts with the source.

    A rejected line's ``reason`` is the first that applies: an odd number of ``quotes``, a ``field_count``
    that differs from the header's, ``no_record_id``, or a ``bad_value`` in one of its ``bad_columns``.
    """
    dataset = apply_stored_settings(table, dataset)
    files = plan_load_from_listing(
        listing, dataset, reserved=(*LINEAGE_COLUMNS, SOURCE_LINE_COLUMN)
    )
    flagged_df = _with_rejection_reason(
        parse_numbered_csv_lines(lines, files), get_all_columns(files), dataset
    )
    valid_df = flagged_df.filter("_reason IS NULL").select(
        SOURCE_LINE_COLUMN, SOURCE_FILE_COLUMN, *get_all_columns(files)
    )
    rejected_df = flagged_df.filter("_reason IS NOT NULL").selectExpr(
        SOURCE_LINE_COLUMN,
        SOURCE_FILE_COLUMN,
        f"{LINE} AS line",
        "_reason AS reason",
        "IF(_reason = 'bad_value', _bad_columns, NULL) AS bad_columns",
    )
    writes = [
        (table, to_typed_rows(valid_df, dataset, load_date)),
        (quarantine, with_lineage(rejected_df, load_date, [dataset])),
    ]
    save_settings(table, dataset, writes[0][1].schema)
    periods = [(file.period,) for file in files]
    run_concurrently(
        table.spark, lambda write: write[0].replace(write[1], periods), writes
    )
    _check_row_counts(lines, files, [table, quarantine])


def load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_date: date = CURRENT_LOAD_DATE,
) -> DataFrame:
    """Load the valid general payment lines and return the quarantined ones."""
    output = output or new_shared_path(spark, "strict-load")
    table = Table(spark, f"{output}/general")
    quarantine = Table(spark, f"{output}/quarantine")
    listing = read_table(spark, data_dir, "csv_files")
    lines = read_table(spark, data_dir, "csv_lines")
    load_valid_lines(listing, lines, GENERAL, table, quarantine, load_date)
    return quarantine.read().selectExpr(
        f"{SOURCE_LINE_COLUMN} AS line_id",
        f"{SOURCE_FILE_COLUMN} AS file_name",
        "line",
        "reason",
        "bad_columns",
    )


def _with_rejection_reason(
    parsed_df: DataFrame, columns: Sequence[str], dataset: Dataset
) -> DataFrame:
    cast_checks = [
        f"IF({quoted(name)} IS NOT NULL AND {conversion_sql(name, dataset.types.of(name))} IS NULL, "
        f"'{name}', NULL)"
        for name in dataset.types.declared
        if name in columns
    ]
    checked_df = with_columns_evaluated_once(
        parsed_df,
        _odd_quotes=f"(octet_length({LINE}) - octet_length(replace({LINE}, '\"'))) % 2 = 1",
        _bad_columns=f"concat_ws({', '.join(["','", *cast_checks])})",
    )
    record_id = "record_id" if "record_id" in columns else "NULL"
    reason_sql = f"""CASE WHEN _odd_quotes THEN 'quotes'
                      WHEN {RAGGED_COLUMN} THEN 'field_count'
                      WHEN {record_id} IS NULL THEN 'no_record_id'
                      WHEN _bad_columns != '' THEN 'bad_value' END"""
    return checked_df.withColumn("_reason", F.expr(reason_sql))


def _check_row_counts(
    lines: DataFrame, files: Sequence[SourceFile], tables: Sequence[Table]
) -> None:
    """Recount non-blank source lines without parsing them, and raise if the stored row count differs."""
    source_df = filter_by_files(lines, [file.file_name for file in files])
    period_filter = F.col(PERIOD_COLUMN).isin([file.period for file in files])
    tagged_dfs = [
        source_df.filter(f"NOT {is_blank_sql('line')}").selectExpr("true AS was_read"),
        *(
            table.read().filter(period_filter).selectExpr("false AS was_read")
            for table in tables
        ),
    ]
    counts_df = union_all(tagged_dfs).selectExpr(
        "count_if(was_read)", "count_if(NOT was_read)"
    )
    lines_read, rows_stored = counts_df.first()
    if lines_read != rows_stored:
        raise RuntimeError(
            f"{lines_read} lines were read, but {rows_stored} rows are stored"
        )
