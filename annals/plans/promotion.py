"""Promote loaded tables to another catalog or schema, so its readers see only promoted loads."""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import (
    LINEAGE_COLUMNS,
    LOAD_DATE_COLUMN,
    PERIOD_COLUMN,
    SOURCE_FILE_COLUMN,
    ColumnTypes,
)
from annals.operators.projection import select_or_null
from annals.runtime import run_concurrently, local_frame
from annals.sinks.catalog import added_columns
from annals.sinks.table import SchemaConflict, Table
from annals.sinks.targets import FolderTarget, in_periods, resolve_target

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    f"dataset string, {PERIOD_COLUMN} date, action string, rows_before bigint, rows_after bigint, "
    f"{SOURCE_FILE_COLUMN} string, {LOAD_DATE_COLUMN} date, distinct_profile_ids bigint"
)

# Row counts keyed by period, then by (source file, load date).
LoadsByPeriod = dict[date | None, dict[tuple[str, date], int]]


def promote(
    spark: SparkSession,
    sources: Mapping[str, Table],
    catalog: str,
    schema: str,
    warehouse: str | None = None,
    again: Collection[date] = (),
) -> DataFrame:
    """Sync each source to ``catalog.schema.<name>``, copying only the periods that changed.

    Supports the session catalog (with files in ``warehouse``), JDBC catalogs and any catalog whose tables
    support overwrite by filter. Changes are detected from lineage, so there is no separate state and an
    interrupted run can be retried. A period's ``action`` is ``added``, ``cleared``, ``replaced``, or ``kept``
    if its source file and load date match on both sides. Periods in ``again`` are always copied, as are all
    periods of a source with renamed or retyped columns. All targets are validated before any is written.
    """
    targets = {
        name: resolve_target(spark, f"{catalog}.{schema}.{name}", warehouse)
        for name in sources
    }
    target_paths = {
        target.table.location
        for target in targets.values()
        if isinstance(target, FolderTarget)
    }
    if conflicting_paths := target_paths.intersection(
        source.location for source in sources.values()
    ):
        raise ValueError(
            f"A table cannot be promoted onto a source: {sorted(conflicting_paths)}"
        )
    source_dfs = {name: source.read() for name, source in sources.items()}
    target_dfs = {name: target.read() for name, target in targets.items()}
    for name, df in target_dfs.items():
        if df is not None and not set(LINEAGE_COLUMNS) <= set(df.columns):
            raise SchemaConflict(
                f"{targets[name].name} has no lineage, so it is no promoted table"
            )
    loads = run_concurrently(
        spark,
        lambda name: (
            _collect_loads(source_dfs[name]),
            _collect_loads(target_dfs[name]),
        ),
        list(sources),
    )

    changes = []
    for name, (new, old) in zip(sources, loads, strict=True):
        df, target = source_dfs[name], targets[name]
        needs_rebuild = (
            target_dfs[name] is not None
            and added_columns(target_dfs[name].schema, df.schema) is None
        )
        actions = {
            period: _choose_action(
                new.get(period), old.get(period), needs_rebuild or period in again
            )
            for period in {*new, *old}
        }
        changed_periods = [
            period for period, action in actions.items() if action != "kept"
        ]
        if mismatched_periods := [
            period
            for period in actions.keys() - changed_periods
            if new[period] != old[period]
        ]:
            log.warning(
                "%s has other row counts than its source in %s; promote these again",
                target.name,
                mismatched_periods,
            )
        if needs_rebuild:
            target.rebuild(df)
        else:
            target.replace(df.filter(in_periods(changed_periods)), changed_periods)
        changes += [
            (name, period, action, sum(old.get(period, {}).values()))
            for period, action in actions.items()
        ]

    promoted_dfs = [target.read() for target in targets.values()]
    target_stats = dict(
        zip(
            targets,
            run_concurrently(spark, _collect_period_stats, promoted_dfs),
            strict=True,
        )
    )
    return local_frame(
        spark,
        [
            (*row, *target_stats[row[0]].get(row[1], (0, None, None, 0)))
            for row in changes
        ],
        _REPORT_SCHEMA,
    )


def _choose_action(
    source_loads: Mapping | None, target_loads: Mapping | None, force: bool
) -> str:
    if not source_loads or not target_loads:
        return "added" if source_loads else "cleared"
    return (
        "kept"
        if source_loads.keys() == target_loads.keys() and not force
        else "replaced"
    )


def _collect_loads(rows: DataFrame | None) -> LoadsByPeriod:
    """Count rows per load. Reads only the three lineage columns and collects one row per source file."""
    loads = defaultdict(dict)
    for period, file_name, load_date, count in (
        rows.groupBy(*LINEAGE_COLUMNS).count().collect() if rows is not None else ()
    ):
        loads[period][file_name, load_date] = count
    return dict(loads)


def _collect_period_stats(rows: DataFrame) -> dict[date | None, list]:
    by_period = select_or_null(
        rows, [*LINEAGE_COLUMNS, "profile_id"], ColumnTypes()
    ).groupBy(PERIOD_COLUMN)
    stats_df = by_period.agg(
        F.count("*"),
        F.max(SOURCE_FILE_COLUMN),
        F.max(LOAD_DATE_COLUMN),
        F.count_distinct("profile_id"),
    )
    return {period: stats for period, *stats in stats_df.collect()}
