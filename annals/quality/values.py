"""Data quality checks on raw string values: conversion failures, period mismatches and drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import DELETED, GENERAL, OWNERSHIP, RESEARCH, Dataset
from annals.functions.aggregates import arg_max, exprs, total
from annals.functions.conversions import (
    conversion_sql,
    date_sql,
    int_sql,
    quoted,
    to_double,
    to_int,
    to_us_date,
)
from annals.functions.file_names import extract_year
from annals.operators.frames import union_datasets, union_all
from annals.sources.records import (
    read_general_payments,
    read_table,
    read_research_payments,
)


def conversion_failures(records: Sequence[tuple[Dataset, DataFrame]]) -> DataFrame:
    """Count missing, converted and failed values per file and declared column.

    Only failed values keep their raw text, so all others aggregate to two rows before the shuffle.
    """

    def check_conversions(dataset: Dataset, df: DataFrame) -> DataFrame:
        checks = [
            f"'{name}', {quoted(name)} IS NULL, "
            f"IF({conversion_sql(name, dataset.types.of(name))} IS NULL, {quoted(name)}, NULL)"
            for name in dataset.types.declared
        ]
        stack_sql = f"stack({len(checks)}, {', '.join(checks)}) AS (column_name, absent, failed_value)"
        return df.selectExpr(f"'{dataset.name}' AS dataset", "file_name", stack_sql)

    group_keys = ["dataset", "file_name", "column_name"]
    return (
        union_all([check_conversions(dataset, df) for dataset, df in records])
        .groupBy(*group_keys, "absent", "failed_value")
        .agg(F.expr("count(*) AS found"))
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sum(IF(absent, found, 0)) AS missing",
                "sum(IF(NOT absent AND failed_value IS NULL, found, 0)) AS converted",
                "sum(IF(failed_value IS NULL, 0, found)) AS failed",
            ),
            arg_max("top_failed_value", "failed_value", by="found"),
        )
    )


def period_mismatches(payments: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows whose program year or payment date conflicts with their file, per dataset and file year."""
    combined = union_datasets(
        payments,
        "year",
        "amount",
        "payment_date",
        f"{int_sql('program_year')} AS stated_year",
        f"{date_sql('payment_publication_date')} AS published",
    )
    audit = combined.groupBy("dataset", "year").agg(
        *exprs(
            "count(*) AS row_count",
            "count_if(stated_year IS NULL) AS program_year_unreadable",
            "count_if(stated_year != year) AS program_year_differs",
            "count_if(payment_date IS NULL) AS undated",
            "count_if(year(payment_date) < year) AS paid_before",
            "count_if(year(payment_date) > year) AS paid_after",
            "count_if(payment_date > published) AS paid_after_publication",
        ),
        total("misplaced_total", where="year(payment_date) != year"),
    )
    return audit.filter("year IS NOT NULL")


def column_profiles(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column per file year: null and distinct counts, lengths and the most frequent value.

    All columns are profiled in one scan, as counts of (year, column, value).
    """
    stack_args = ", ".join(f"'{name}', {quoted(name)}" for name in columns)
    return (
        records.withColumn("year", extract_year())
        .selectExpr(
            "year", f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
        )
        .groupBy("year", "column_name", "value")
        .agg(F.expr("count(*) AS found"))
        .groupBy("year", "column_name")
        .agg(
            *exprs(
                "sum(found) AS row_count",
                "sum(IF(value IS NULL, found, 0)) AS null_count",
                "count(value) AS distinct_count",
                "min(length(value)) AS min_length",
                "max(length(value)) AS max_length",
            ),
            arg_max("top_value", "value", by="found"),
            F.expr("max(IF(value IS NULL, 0, found)) AS top_count"),
        )
    )


def conversion_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that type conversion silently turns into null, per file and declared column."""
    tables = [
        (GENERAL, "general_records"),
        (RESEARCH, "research_records"),
        (OWNERSHIP, "ownership_records"),
        (DELETED, "removed_records"),
    ]
    return conversion_failures(
        [(dataset, read_table(spark, data_dir, name)) for dataset, name in tables]
    )


def period_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments whose program year or payment date does not match their yearly file."""
    return period_mismatches(
        {
            GENERAL.name: read_general_payments(spark, data_dir),
            RESEARCH.name: read_research_payments(spark, data_dir),
        }
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw string column of the general payments by year."""
    return column_profiles(
        read_table(spark, data_dir, "general_records"), GENERAL.columns
    )


def payment_counts_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each general payment's number of included payments as raw text and as a parsed int."""
    return _select_raw_and_parsed(
        spark, data_dir, "number_of_payments_included_in_total_amount", to_int
    )


def amounts_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each general payment's amount as raw text and as a parsed double."""
    return _select_raw_and_parsed(spark, data_dir, GENERAL.amount, to_double)


def dates_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each general payment's date as raw text and as a parsed date."""
    return _select_raw_and_parsed(spark, data_dir, "date_of_payment", to_us_date)


def _select_raw_and_parsed(
    spark: SparkSession, data_dir: str, column: str, convert
) -> DataFrame:
    raw_values = read_table(spark, data_dir, "general_records").selectExpr(
        "row_id", f"{column} AS text"
    )
    return raw_values.withColumn("value", convert("text"))
