"""Load files from any number of landing roots in bounded batches.

Spark plans a scan from a list of paths. Batching limits the size of that list and of each commit.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from annals.datasets import (
    LINEAGE_COLUMNS,
    ROOT_GROUP_COLUMN,
    SOURCE_ROOT_COLUMN,
    Dataset,
)
from annals.plans.ingest import check_files, scan_typed
from annals.plans.settings import save_settings
from annals.runtime import (
    checkpoint_with_metrics,
    run_concurrently,
    limit_listing_parallelism,
)
from annals.sinks.sharded import ShardedTable, root_group_sql
from annals.sources.csv_files import SourceFile, collect_files

log = logging.getLogger(__name__)

FILES_PER_BATCH = 20_000

# Source file headers must not use these column names.
RESERVED_COLUMNS = (*LINEAGE_COLUMNS, SOURCE_ROOT_COLUMN, ROOT_GROUP_COLUMN)

_SMALL_FILE_BYTES = 16 << 20

# Assign all files of a partition to the same batch so that no partition is written twice.
_PARTITION_HASH = f"xxhash64(period, {root_group_sql('root_id')})"


class FileBatches:
    """A checkpointed DataFrame with one row per file, iterated in batches of about ``size``."""

    def __init__(self, files: DataFrame, size: int, hash_sql: str = _PARTITION_HASH):
        self.files, metrics = checkpoint_with_metrics(files, files="count(*)")
        self._count = metrics.get("files", 0) // size + 1
        self._dealt_by = hash_sql

    def __iter__(self) -> Iterator[DataFrame]:
        for batch_index in range(self._count):
            log.info("Wave %d of %d", batch_index + 1, self._count)
            yield self.files.filter(
                f"pmod({self._dealt_by}, {self._count}) = {batch_index}"
            )


def plan_batch(files: DataFrame, datasets: Sequence[Dataset]) -> list[SourceFile]:
    """Collect a batch of files and validate their headers for scanning."""
    return check_files(collect_files(files), datasets, RESERVED_COLUMNS)


def load_batches(
    batches: FileBatches,
    tables: Mapping[str, ShardedTable],
    datasets: Sequence[Dataset],
    load_date: date,
) -> None:
    """Load each batch of files. Headers are validated first, so an invalid one leaves all tables untouched."""
    plan_batch(batches.files.dropDuplicates(["dataset", "header"]), datasets)
    for batch in batches:
        _load_batch(
            batch.sparkSession, plan_batch(batch, datasets), tables, datasets, load_date
        )


def with_root_column(rows: DataFrame) -> DataFrame:
    """Add the source root column if it is missing, as happens when no files were scanned."""
    return (
        rows
        if SOURCE_ROOT_COLUMN in rows.columns
        else rows.selectExpr("*", f"0L AS {SOURCE_ROOT_COLUMN}")
    )


def _load_batch(
    spark: SparkSession,
    files: Sequence[SourceFile],
    tables: Mapping[str, ShardedTable],
    datasets: Sequence[Dataset],
    load_date: date,
) -> None:
    def load_dataset(dataset: Dataset) -> None:
        dataset_files = [file for file in files if file.dataset == dataset.name]
        sharded = tables[dataset.name]
        df = with_root_column(scan_typed(spark, dataset, dataset_files, load_date))
        save_settings(sharded.table, dataset, sharded.filed(df).schema)
        if dataset_files:
            has_small_files = (
                sum(file.size_bytes for file in dataset_files)
                < len(dataset_files) * _SMALL_FILE_BYTES
            )
            sharded.replace(
                df,
                [(file.period, file.root_id) for file in dataset_files],
                gather=has_small_files,
            )

    with limit_listing_parallelism(spark):
        run_concurrently(spark, load_dataset, datasets)
