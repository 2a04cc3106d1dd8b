"""A summary table per payer and year, refreshed incrementally for the years a release replaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.operators.manifest import filter_by_files, get_latest_file_names
from annals.reports.payers import aggregate_by_payer_year
from annals.runtime import new_shared_path
from annals.sinks.table import Table
from annals.sources.records import read_general_payments, read_prior_payments


def refresh_years(summary: Table, payments: DataFrame) -> list[int]:
    """Overwrite the partition for each year in ``payments`` with the summary of its latest file.

    Payers missing from that file are dropped from the year's summary. Returns the refreshed years.
    """
    latest_files = get_latest_file_names(payments)
    summary.overwrite(
        aggregate_by_payer_year(filter_by_files(payments, latest_files.values()))
    )
    return sorted(period.year for period in latest_files)


def refresh_payer_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise the prior releases, then refresh the years present in the current release."""
    summary = Table(spark, output or new_shared_path(spark, "payer-summary"), ("year",))
    refresh_years(summary, read_prior_payments(spark, data_dir))
    refreshed_years = refresh_years(summary, read_general_payments(spark, data_dir))
    stored = summary.read().select(
        "year", "payer_id", "payments", "total_amount", "recipients"
    )
    return stored.withColumn("refreshed", F.col("year").isin(refreshed_years))
