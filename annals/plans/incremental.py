"""Incremental loading, also used to resume an interrupted load.

The table's lineage columns record the source file of each period. There is no separate state
that could get out of sync with the table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from annals.datasets import (
    EXACT_AMOUNT_COLUMN,
    PERIOD_COLUMN,
    SOURCE_FILE_COLUMN,
    Dataset,
)
from annals.functions.aggregates import TOTAL_TYPE, exprs, total
from annals.operators.manifest import get_latest_file_names
from annals.plans.ingest import load_files, plan_load
from annals.plans.settings import apply_stored_settings
from annals.runtime import local_frame
from annals.sinks.table import Table


def load_changed(
    spark: SparkSession,
    dataset: Dataset,
    landing: str,
    table: Table,
    load_date: date,
    period_by_period: bool = False,
) -> DataFrame:
    """Load files that add a period or supersede a loaded file, and report on every period.

    A period's ``action`` is ``added``, ``replaced``, ``skipped`` if the loaded file is still the latest,
    or ``kept`` if the landing folder has no file for it. Only the headers of skipped files are read.
    The other files are read using the table's stored settings.

    With ``period_by_period``, each period is committed separately, newest first. An interrupted
    run then keeps its completed periods and exposes no partial data from the one in progress.
    """
    dataset = apply_stored_settings(table, dataset)
    loaded_names, rows_before = _get_loaded_periods(table)
    incoming_files = {
        file.period: file for file in plan_load(spark, landing, [dataset])
    }
    file_names = [
        *loaded_names.values(),
        *(file.file_name for file in incoming_files.values()),
    ]
    latest_names = get_latest_file_names(
        local_frame(spark, zip(file_names), "file_name string"), [dataset]
    )

    def choose_action(period: date) -> str:
        if period not in loaded_names:
            return "added"
        if period not in incoming_files:
            return "kept"
        return "skipped" if latest_names[period] == loaded_names[period] else "replaced"

    changed_files = [
        file
        for period, file in incoming_files.items()
        if choose_action(period) in ("added", "replaced")
    ]
    if period_by_period and changed_files:
        for file in changed_files:
            load_files(table, dataset, [file], load_date)
    elif changed_files or table.schema() is None:
        load_files(table, dataset, changed_files, load_date)

    periods_df = local_frame(
        spark,
        [
            (period, choose_action(period), name, rows_before.get(period, 0))
            for period, name in latest_names.items()
        ],
        f"{PERIOD_COLUMN} date, action string, {SOURCE_FILE_COLUMN} string, rows_before bigint",
    )
    by_period = table.read().groupBy(PERIOD_COLUMN)
    totals_df = by_period.agg(
        *exprs("count(*) AS stored_rows"), total("stored_total", EXACT_AMOUNT_COLUMN)
    )
    return periods_df.join(totals_df, PERIOD_COLUMN, "left").selectExpr(
        *periods_df.columns,
        "coalesce(stored_rows, 0) AS rows_after",
        f"CAST(coalesce(stored_total, 0) AS {TOTAL_TYPE}) AS total_amount",
    )


def _get_loaded_periods(table: Table) -> tuple[dict[date, str], dict[date, int]]:
    """Return the table's source file names and row counts, each keyed by period."""
    if table.schema() is None:
        return {}, {}
    counts = table.read().groupBy(PERIOD_COLUMN, SOURCE_FILE_COLUMN).count().collect()
    return {period: name for period, name, _ in counts}, {
        period: row_count for period, _, row_count in counts
    }
