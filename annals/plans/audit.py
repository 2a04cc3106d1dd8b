"""Reconcile a table against its source files and reload any years that differ."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from annals.datasets import PERIOD_COLUMN, Dataset
from annals.operators.reconcile import compare_checksums, find_unmatched_rows
from annals.plans.ingest import load_files, plan_load, scan_typed
from annals.plans.settings import apply_stored_settings
from annals.runtime import local_frame
from annals.sinks.table import Snapshot, Table

_REPORT_SCHEMA = (
    f"{PERIOD_COLUMN} date, file_rows bigint, table_rows bigint, missing_rows bigint, extra_rows bigint, "
    "action string, rows_after bigint"
)


def audit_table(
    table: Table,
    dataset: Dataset | None,
    landing_dir: str,
    diff_snapshot: Snapshot,
    load_date: date,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Reconcile each period (optionally limited to ``years``) with its latest file and reload it on mismatch.

    Rows are compared on all non-lineage columns, and duplicate counts must match. Unmatched rows are
    written to ``diff_snapshot`` with their ``_missing`` and ``_extra`` counts. Each period's ``action``
    is ``sound`` (no differences), ``reloaded``, or ``orphaned`` (no source file; its rows are retained).

    Files are read with the table's stored settings, so ``dataset`` is only required if there are none.
    Per-period checksums, which avoid shuffling rows, determine which periods need a full comparison.
    """
    table.check_writable()
    spark, dataset = table.spark, apply_stored_settings(table, dataset)
    files = [
        file
        for file in plan_load(spark, landing_dir, [dataset])
        if years is None or file.period.year in years
    ]
    partitions = None if years is None else [(date(year, 12, 31),) for year in years]
    stats_df = compare_checksums(
        scan_typed(spark, dataset, files, load_date),
        table.read(partitions),
        [PERIOD_COLUMN],
    )
    stats = {period: values for period, *values in stats_df.collect()}

    suspect_periods = {
        period for period, (_, _, is_suspect) in stats.items() if is_suspect
    }
    source_df = scan_typed(
        spark,
        dataset,
        [file for file in files if file.period in suspect_periods],
        load_date,
    )
    diff_snapshot.replace(
        find_unmatched_rows(
            source_df, table.read(zip(suspect_periods)), [PERIOD_COLUMN]
        )
    )
    diff_counts_df = (
        diff_snapshot.read().groupBy(PERIOD_COLUMN).sum("_missing", "_extra")
    )
    diff_counts = {period: counts for period, *counts in diff_counts_df.collect()}

    rows_after = {
        period: table_rows
        for period, (_, table_rows, _) in stats.items()
        if period not in suspect_periods
    }
    if files_to_reload := [file for file in files if file.period in diff_counts]:
        load_files(table, dataset, files_to_reload, load_date)
    rows_after.update(
        table.read(zip(suspect_periods)).groupBy(PERIOD_COLUMN).count().collect()
    )
    actions = {
        file.period: "reloaded" if file in files_to_reload else "sound"
        for file in files
    }
    report = [
        (
            p,
            *stats.get(p, (0, 0))[:2],
            *diff_counts.get(p, (0, 0)),
            actions.get(p, "orphaned"),
            rows_after.get(p, 0),
        )
        for p in {*stats, *actions}
    ]
    return local_frame(spark, report, _REPORT_SCHEMA)
