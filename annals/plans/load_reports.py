"""Post-load reports. All metrics are computed from data read back from storage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from annals.datasets import (
    EXACT_AMOUNT_COLUMN,
    GENERAL,
    LINEAGE_COLUMNS,
    LOAD_DATE_COLUMN,
    PERIOD_COLUMN,
    SOURCE_FILE_COLUMN,
    ColumnTypes,
)
from annals.functions.aggregates import exprs, total
from annals.functions.conversions import quoted
from annals.operators.frames import union_datasets, union_all
from annals.operators.projection import select_or_null
from annals.runtime import local_frame
from annals.sources.csv_files import SourceFile

_YEAR_AS_INT = ColumnTypes(ints=["program_year"])


def build_run_report(
    spark: SparkSession, files: Sequence[SourceFile], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each loaded file's column count, with the candidate file count and row count of its period."""
    files_df = local_frame(
        spark,
        [
            (f.dataset, f.period, f.file_name, f.files_for_period, len(f.columns))
            for f in files
        ],
        f"dataset string, {PERIOD_COLUMN} date, {SOURCE_FILE_COLUMN} string, files_for_period int, "
        "column_count int",
    )
    counts_df = (
        _union_tables(tables, PERIOD_COLUMN, "program_year")
        .groupBy("dataset", PERIOD_COLUMN)
        .agg(
            *exprs(
                "count(*) AS row_count", "count(program_year) AS rows_with_program_year"
            )
        )
    )
    return files_df.join(counts_df, ["dataset", PERIOD_COLUMN], "left").fillna(0)


def build_period_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the source file, load date, row count and distinct record ID count of each non-empty period."""
    lineage_columns = (PERIOD_COLUMN, SOURCE_FILE_COLUMN, LOAD_DATE_COLUMN)
    return (
        _union_tables(tables, *lineage_columns, "record_id")
        .groupBy("dataset", *lineage_columns)
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count(DISTINCT record_id) AS distinct_record_ids",
            )
        )
    )


def build_schema_report(
    files: Sequence[SourceFile], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report the position, type, year range and non-null count of each data column in each table."""
    column_metadata, count_dfs = [], []
    for dataset, df in tables.items():
        columns = [
            dtype
            for dtype in df.dtypes
            if dtype[0] not in (*LINEAGE_COLUMNS, EXACT_AMOUNT_COLUMN)
        ]
        for position, (name, sql_type) in enumerate(columns, start=1):
            years = [
                f.period.year
                for f in files
                if f.dataset == dataset and name in f.columns
            ]
            year_range = (min(years, default=None), max(years, default=None))
            column_metadata.append((dataset, name, position, sql_type, *year_range))
        counts_sql = ", ".join(
            f"'{name}', count({quoted(name)})" for name in df.columns
        )
        non_null_counts_df = df.selectExpr(
            f"explode(map({counts_sql})) AS (column_name, filled_rows)"
        )
        count_dfs.append(non_null_counts_df.selectExpr(f"'{dataset}' AS dataset", "*"))
    schema = (
        "dataset string, column_name string, position int, data_type string, first_year int, "
        "last_year int"
    )
    counts_df = union_all(count_dfs)
    return local_frame(counts_df.sparkSession, column_metadata, schema).join(
        counts_df, ["dataset", "column_name"]
    )


def totals_by_program_year(general_df: DataFrame) -> DataFrame:
    """Aggregate general payment counts and amounts by program year.

    The year comes from each row's ``program_year``, which may differ from the year of its source file.
    """
    payment_count_column = "number_of_payments_included_in_total_amount"
    payments_df = select_or_null(
        general_df,
        ["program_year", payment_count_column, EXACT_AMOUNT_COLUMN, SOURCE_FILE_COLUMN],
        GENERAL.types,
    )
    return payments_df.groupBy("program_year").agg(
        *exprs("count(*) AS row_count", f"count({EXACT_AMOUNT_COLUMN}) AS priced_rows"),
        total("total_amount", EXACT_AMOUNT_COLUMN),
        *exprs(
            f"coalesce(sum({payment_count_column}), 0) AS payments_included",
            f"count(DISTINCT {SOURCE_FILE_COLUMN}) AS files",
        ),
    )


def _union_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    aligned_dfs = {
        name: select_or_null(df, columns, _YEAR_AS_INT) for name, df in tables.items()
    }
    return union_datasets(aligned_dfs, *columns)
