"""Infer each column's type from all its values, so that amounts and dates are not silently left as strings."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from annals.datasets import DATASETS, Dataset
from annals.functions.aggregates import exprs
from annals.functions.conversions import date_sql, double_sql, int_sql, literal
from annals.operators.frames import union_all
from annals.operators.manifest import parse_file_names, flag_latest_files
from annals.runtime import local_frame
from annals.sources.csv_files import (
    SourceFile,
    collect_files,
    scan_csv,
    add_csv_headers,
)
from annals.sources.csv_lines import get_all_columns
from annals.sources.landing import discover_files

_COUNTS = {
    "filled": "count(value)",
    "whole_numbers": f"count_if(NOT contains(value, '.') AND {int_sql('value')} IS NOT NULL)",
    "numbers": f"count({double_sql('value')})",
    "dates": f"count({date_sql('value')})",
    "zero_padded": r"count_if(trim(value) RLIKE r'^0[0-9]+\z')",
}

# Casting ids and zero-padded codes to numbers is lossy. Other types require 90% of non-null values to parse.
_SUGGESTED_TYPE_SQL = """CASE WHEN filled = 0 OR endswith(column_name, '_id') OR 100 * zero_padded > filled THEN 'string'
    WHEN 10 * dates >= 9 * filled THEN 'date'
    WHEN 10 * whole_numbers >= 9 * filled THEN 'int'
    WHEN 10 * numbers >= 9 * filled THEN 'double'
    ELSE 'string' END"""


def suggest_types(
    spark: SparkSession, landing: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """For each column of the latest files, count the values that parse as each type and add a ``suggested_type``.

    Declared types and unnamed columns are ignored, and duplicate names in a file keep their first
    occurrence. The files are scanned once, and only counts are shuffled.
    """
    latest_files = flag_latest_files(
        parse_file_names(discover_files(spark, landing, datasets), datasets)
    ).filter("is_winner")
    files = [
        file.with_usable_columns(())
        for file in collect_files(add_csv_headers(latest_files))
    ]
    files_by_dataset = {
        dataset.name: [file for file in files if file.dataset == dataset.name]
        for dataset in datasets
    }
    placeholder_rows = [
        (name, column, None)
        for name, dataset_files in files_by_dataset.items()
        for column in get_all_columns(dataset_files)
    ]
    value_dfs = [
        local_frame(
            spark, placeholder_rows, "dataset string, column_name string, value string"
        )
    ]
    value_dfs += [
        _values(spark, name, dataset_files)
        for name, dataset_files in files_by_dataset.items()
        if get_all_columns(dataset_files)
    ]
    counts = (
        union_all(value_dfs)
        .groupBy("dataset", "column_name")
        .agg(*exprs(*(f"{sql} AS {alias}" for alias, sql in _COUNTS.items())))
    )
    return counts.selectExpr("*", f"{_SUGGESTED_TYPE_SQL} AS suggested_type")


def _values(spark: SparkSession, dataset: str, files: list[SourceFile]) -> DataFrame:
    """Unpivot the files to one row per field. Numbered aliases avoid name collisions with lineage columns."""
    aliases = {
        column: f"c{index}" for index, column in enumerate(get_all_columns(files))
    }
    df = scan_csv(
        spark,
        [
            replace(file, columns=tuple(map(aliases.get, file.columns)))
            for file in files
        ],
    )
    stack_args = ", ".join(
        f"{literal(column)}, {alias}" for column, alias in aliases.items()
    )
    return df.selectExpr(
        f"{literal(dataset)} AS dataset",
        f"stack({len(aliases)}, {stack_args}) AS (column_name, value)",
    )
