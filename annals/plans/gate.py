"""Data quality gate that rejects a year whose incoming file appears corrupt.

Each file overwrites its entire year, so a truncated file or a renamed amount column would cause
silent data loss. A legitimate correction changes a year by only a few percent.
"""

import logging
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import (
    CURRENT_LOAD_DATE,
    EXACT_AMOUNT_COLUMN,
    GENERAL,
    PERIOD_COLUMN,
    PRIOR_LOAD_DATE,
    Dataset,
)
from annals.functions.aggregates import exprs
from annals.operators.manifest import filter_by_files, get_latest_file_names
from annals.operators.projection import select_or_null, to_typed_records
from annals.plans.backfill import store_winning_files
from annals.plans.ingest import plan_load, scan_typed
from annals.plans.settings import apply_stored_settings, save_settings
from annals.runtime import local_frame, new_shared_path
from annals.sinks.table import Table
from annals.sources.records import read_table

log = logging.getLogger(__name__)

MAX_LOSS_PERCENT = 10

_REPORT_SCHEMA = f"{PERIOD_COLUMN} date, action string, reason string, rows_before bigint, rows_offered bigint"


class PeriodCounts(NamedTuple):
    """Counts of rows, non-null record IDs and parseable amounts in a period."""

    rows: int = 0
    ids: int = 0
    amounts: int = 0


def replace_valid_periods(
    table: Table,
    dataset: Dataset,
    incoming_df: DataFrame,
    periods: Iterable[date],
    max_loss_percent: int = MAX_LOSS_PERCENT,
) -> DataFrame:
    """Overwrite each given period with its typed rows, unless the loss would exceed ``max_loss_percent``.

    Each period's ``action`` is ``added``, ``replaced`` or ``held``. A held period keeps its existing
    rows, and its ``reason`` names the first count that failed the check: ``rows``, ``ids`` or ``amounts``.
    """
    existing_counts = _counts(table.read(), dataset) if table.schema() else {}
    incoming_counts = _counts(incoming_df, dataset)

    def validate_period(period: date) -> tuple:
        old = existing_counts.get(period, PeriodCounts())
        new = incoming_counts.get(period, PeriodCounts())
        failed_checks = (
            name
            for name, before, after in zip(PeriodCounts._fields, old, new, strict=True)
            if 100 * (before - after) > max_loss_percent * before
        )
        reason = next(failed_checks, None)
        if reason:
            log.warning(
                "Holding back %s of %s: %s against %s",
                period.year,
                table.location,
                new,
                old,
            )
        action = "held" if reason else "replaced" if old.rows else "added"
        return period, action, reason, old.rows, new.rows

    results = [validate_period(period) for period in periods]
    valid_periods = [period for period, action, *_ in results if action != "held"]
    table.replace(
        incoming_df.filter(F.col(PERIOD_COLUMN).isin(valid_periods)), zip(valid_periods)
    )
    final_counts_df = (
        table.read().groupBy(PERIOD_COLUMN).agg(F.expr("count(*) AS rows_after"))
    )
    return (
        local_frame(table.spark, results, _REPORT_SCHEMA)
        .join(final_counts_df, PERIOD_COLUMN, "left")
        .fillna(0)
    )


def load_plausible(
    spark: SparkSession,
    dataset: Dataset,
    landing: str,
    table: Table,
    load_date: date,
    max_loss_percent: int = MAX_LOSS_PERCENT,
) -> DataFrame:
    """Load the latest landed file per period through the quality gate, using the table's stored settings."""
    dataset = apply_stored_settings(table, dataset)
    files = plan_load(spark, landing, [dataset])
    incoming_df = scan_typed(spark, dataset, files, load_date)
    save_settings(table, dataset, incoming_df.schema)
    return replace_valid_periods(
        table, dataset, incoming_df, [f.period for f in files], max_loss_percent
    )


def gate_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_loss_percent: int = MAX_LOSS_PERCENT,
) -> DataFrame:
    """Backfill prior releases, then load the years of the current release that pass the quality gate."""
    table = Table(spark, output or new_shared_path(spark, "general"))
    store_winning_files(
        table, read_table(spark, data_dir, "general_prior"), GENERAL, PRIOR_LOAD_DATE
    )
    records = read_table(spark, data_dir, "general_records")
    latest_files = get_latest_file_names(records, [GENERAL])
    incoming_df = to_typed_records(
        filter_by_files(records, latest_files.values()), GENERAL, CURRENT_LOAD_DATE
    )
    return replace_valid_periods(
        table, GENERAL, incoming_df, latest_files, max_loss_percent
    )


def _counts(df: DataFrame, dataset: Dataset) -> dict[date, PeriodCounts]:
    """Collect counts per period to the driver. There is at most one row per four-digit year."""
    by_period = select_or_null(
        df, [PERIOD_COLUMN, "record_id", EXACT_AMOUNT_COLUMN], dataset.types
    ).groupBy(PERIOD_COLUMN)
    counts_df = by_period.agg(
        *exprs("count(*)", "count(record_id)", f"count({EXACT_AMOUNT_COLUMN})")
    )
    return {period: PeriodCounts(*counts) for period, *counts in counts_df.collect()}
