"""Sync a table loaded from multiple landing roots with the files in their ``main`` folders.

A *shard* is the set of rows for one root and period. Executors list the roots, and a join on the table's
lineage columns matches each shard to its latest file. No other state is stored, so an interrupted run can be rerun.
The driver holds one batch of files at a time, and only partitions with changed shards are written.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.datasets import (
    PERIOD_COLUMN,
    SOURCE_FILE_COLUMN,
    SOURCE_ROOT_COLUMN,
    Dataset,
)
from annals.functions.aggregates import exprs
from annals.functions.file_names import release_date_sql
from annals.operators.frames import union_all
from annals.operators.manifest import parse_file_names, latest_per_period
from annals.operators.reconcile import compare_checksums, find_unmatched_rows
from annals.plans.ingest import scan_typed
from annals.plans.settings import apply_stored_settings
from annals.plans.waves import (
    FILES_PER_BATCH,
    FileBatches,
    load_batches,
    plan_batch,
    with_root_column,
)
from annals.runtime import (
    ScratchSpace,
    limit_listing_parallelism,
    local_frame,
    materialize,
)
from annals.sinks.sharded import ShardedTable
from annals.sinks.table import Snapshot
from annals.sources.csv_files import add_csv_headers
from annals.sources.landing import list_main_files

_SHARD_KEYS = ["period", "root_id"]
_STORED_SHARD_KEYS = [PERIOD_COLUMN, SOURCE_ROOT_COLUMN]


def load_changed_roots(
    sharded: ShardedTable,
    dataset: Dataset | None,
    landing: str,
    load_date: date,
    files_per_wave: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally load files that are new or supersede those in the table, and report on every shard.

    A shard's ``action`` is ``added``, ``replaced``, ``kept`` if its root has no file for it, or ``skipped``
    if the table is up to date or both sides are empty. Only two lines of each skipped file are read. Other files
    are read with the table's stored settings, so ``dataset`` is only required if it has none.
    """
    sharded.table.check_writable()
    dataset = apply_stored_settings(sharded.table, dataset)
    action_sql = """CASE WHEN file_name IS NULL THEN 'kept' WHEN standing IS NULL THEN IF(has_rows, 'added', 'skipped')
        WHEN struct(release_date, file_name) > standing THEN 'replaced' ELSE 'skipped' END"""
    needs_load = "action IN ('added', 'replaced')"
    with ScratchSpace(sharded.table.spark, "roots") as scratch:
        shards = scratch.store(
            _match_shards_to_files(sharded, dataset, landing).withColumn(
                "action", F.expr(action_sql)
            ),
            "shards",
        )
        loaded_counts = _load(
            sharded,
            dataset,
            FileBatches(shards.filter(needs_load), files_per_wave),
            load_date,
            scratch,
        )
        report = shards.join(loaded_counts, _SHARD_KEYS, "left").selectExpr(
            "root_id",
            f"period AS {PERIOD_COLUMN}",
            "action",
            f"IF({needs_load} OR standing IS NULL, file_name, standing.file_name) AS {SOURCE_FILE_COLUMN}",
            "rows_before",
            f"IF({needs_load}, coalesce(loaded_rows, 0), rows_before) AS rows_after",
        )
        return materialize(report, "changed-roots")


def audit_roots(
    sharded: ShardedTable,
    dataset: Dataset | None,
    landing: str,
    differences: Snapshot,
    load_date: date,
    files_per_wave: int = FILES_PER_BATCH,
) -> DataFrame:
    """Reconcile each shard with its latest file row by row, and reload it on a mismatch.

    Unmatched rows are written to ``differences`` before anything is reloaded. A shard's ``action`` is
    ``sound``, ``reloaded``, or ``orphaned`` if its root has no file for it. Orphaned rows are retained.

    Files are read with the table's stored settings. A per-shard checksum, which avoids shuffling rows,
    identifies the shards that need a full comparison, and only their files are read again.
    """
    sharded.table.check_writable()
    spark, dataset = sharded.table.spark, apply_stored_settings(sharded.table, dataset)

    def read_comparison_inputs(
        batch: DataFrame,
    ) -> tuple[DataFrame, DataFrame, Sequence[str]]:
        files = plan_batch(batch.filter("file_name IS NOT NULL"), [dataset])
        return (
            with_root_column(scan_typed(spark, dataset, files, load_date)),
            _read_batch_shards(sharded, batch),
            _STORED_SHARD_KEYS,
        )

    with ScratchSpace(spark, "audit") as scratch, limit_listing_parallelism(spark):
        batches = FileBatches(
            _match_shards_to_files(sharded, dataset, landing), files_per_wave
        )
        checksums = union_all(
            [
                scratch.store(compare_checksums(*read_comparison_inputs(batch)), "sums")
                for batch in batches
            ]
        )
        shards = batches.files.join(_rename_shard_keys(checksums), _SHARD_KEYS, "left")

        mismatched_batches = FileBatches(shards.filter("is_suspect"), files_per_wave)
        differences.replace(
            union_all(
                [
                    scratch.store(
                        find_unmatched_rows(*read_comparison_inputs(batch)), "rows"
                    )
                    for batch in mismatched_batches
                ]
            )
        )
        unmatched_by_shard = _rename_shard_keys(
            differences.read().select(*_STORED_SHARD_KEYS, "_missing", "_extra")
        ).groupBy(*_SHARD_KEYS)
        unmatched_counts = unmatched_by_shard.agg(
            *exprs("sum(_missing) AS missing_rows", "sum(_extra) AS extra_rows")
        )

        reload_batches = FileBatches(
            mismatched_batches.files.filter("file_name IS NOT NULL"), files_per_wave
        )
        loaded_counts = _load(sharded, dataset, reload_batches, load_date, scratch)
        report = (
            shards.join(unmatched_counts, _SHARD_KEYS, "left")
            .join(loaded_counts, _SHARD_KEYS, "left")
            .selectExpr(
                "root_id",
                f"period AS {PERIOD_COLUMN}",
                *(
                    f"coalesce({name}_rows, 0) AS {name}_rows"
                    for name in ("file", "table", "missing", "extra")
                ),
                "CASE WHEN file_name IS NULL THEN 'orphaned' WHEN is_suspect THEN 'reloaded' ELSE 'sound' END AS action",
                "IF(is_suspect AND file_name IS NOT NULL, coalesce(loaded_rows, 0), rows_before) AS rows_after",
            )
        )
        return materialize(report, "audited-roots")


def _match_shards_to_files(
    sharded: ShardedTable, dataset: Dataset, landing: str
) -> DataFrame:
    """Return each shard with its latest landing file, if any, ``rows_before``, and its currently loaded file (``standing``)."""
    spark = sharded.table.spark
    latest_files = add_csv_headers(
        latest_per_period(
            parse_file_names(list_main_files(spark, landing), [dataset]), ["root_id"]
        )
    )
    if sharded.table.exists():
        lineage = (
            sharded.read()
            .select(*_STORED_SHARD_KEYS, SOURCE_FILE_COLUMN)
            .toDF(*_SHARD_KEYS, "file_name")
        )
    else:
        lineage = local_frame(
            spark, [], "period date, root_id bigint, file_name string"
        )
    stored_shards = (
        lineage.groupBy(*lineage.columns)
        .count()
        .groupBy(*_SHARD_KEYS)
        .agg(
            F.expr(
                f"max(struct({release_date_sql(datasets=[dataset])} AS release_date, file_name)) AS standing"
            ),
            F.sum("count").alias("rows_before"),
        )
    )
    return latest_files.join(stored_shards, _SHARD_KEYS, "full").fillna(
        0, "rows_before"
    )


def _load(
    sharded: ShardedTable,
    dataset: Dataset,
    batches: FileBatches,
    load_date: date,
    scratch: ScratchSpace,
) -> DataFrame:
    """Load the batches and read back each shard's row count as ``loaded_rows``."""
    load_batches(batches, {dataset.name: sharded}, [dataset], load_date)
    batch_counts = (
        _read_batch_shards(sharded, batch).groupBy(*_STORED_SHARD_KEYS).count()
        for batch in batches
    )
    return union_all(
        [
            scratch.store(counts.toDF(*_SHARD_KEYS, "loaded_rows"), "loaded")
            for counts in batch_counts
        ]
    )


def _read_batch_shards(sharded: ShardedTable, batch: DataFrame) -> DataFrame:
    return sharded.read(batch.select(*_SHARD_KEYS).collect())


def _rename_shard_keys(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        dict(zip(_STORED_SHARD_KEYS, _SHARD_KEYS, strict=True))
    )
