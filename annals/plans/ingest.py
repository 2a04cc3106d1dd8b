"""Ingest yearly CSV files from a landing folder into typed tables.

A load lists the folder, selects the latest file per year and validates all file names and headers
before writing. The write is one job per dataset: a scan and a projection, with no shuffle.
"""

import logging
from collections.abc import Collection, Container, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from annals.datasets import DATASETS, LINEAGE_COLUMNS, PERIOD_COLUMN, Dataset
from annals.operators.manifest import parse_file_names, flag_latest_files
from annals.operators.projection import select_or_null, to_typed_rows
from annals.plans.load_reports import build_run_report
from annals.plans.settings import apply_stored_settings, save_settings
from annals.runtime import run_concurrently
from annals.sinks.catalog import check_catalog, publish, warehouse_folder
from annals.sinks.table import Table
from annals.sources.csv_files import (
    SourceFile,
    UnloadableFile,
    collect_files,
    scan_csv,
    add_csv_headers,
)
from annals.sources.landing import discover_files
from annals.sources.multiline import scan_multiline_csv

log = logging.getLogger(__name__)


def ingest(
    spark: SparkSession,
    dataset: Dataset,
    landing: str,
    table_name: str,
    load_date: date,
    warehouse: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Load one dataset from a landing folder, publish its table and return the table's rows.

    Each file overwrites only its own year, so the load is idempotent.
    """
    table = resolve_table(spark, table_name, warehouse)
    load_table(table, landing, load_date, dataset, multiline=multiline)
    return publish(table, table_name)


def ingest_all(
    spark: SparkSession,
    landing: str,
    catalog: str,
    schema: str,
    load_date: date,
    warehouse: str | None = None,
    datasets: Sequence[Dataset] = DATASETS,
    multiline: bool | None = None,
    years: Container[int] | None = None,
) -> DataFrame:
    """Load and publish all datasets as ``catalog.schema.<dataset>``, and report on every file."""
    table_names = {
        dataset.name: f"{catalog}.{schema}.{dataset.name}" for dataset in datasets
    }
    tables = {
        dataset: resolve_table(spark, name, warehouse)
        for dataset, name in table_names.items()
    }
    files = load_folder(spark, landing, tables, load_date, datasets, multiline, years)
    published_dfs = {
        dataset: publish(table, table_names[dataset])
        for dataset, table in tables.items()
    }
    return build_run_report(spark, files, published_dfs)


def resolve_table(
    spark: SparkSession,
    name: str,
    warehouse: str | None = None,
    partition_by: Sequence[str] = (PERIOD_COLUMN,),
) -> Table:
    """Resolve a catalog name to a table in ``warehouse``, which defaults to the session's warehouse.

    Names that cannot be published are rejected here, before any data is written.
    """
    check_catalog(spark, name)
    return Table(spark, warehouse_folder(spark, name, warehouse), partition_by)


def load_table(
    table: Table,
    landing: str,
    load_date: date,
    dataset: Dataset | None = None,
    years: Container[int] | None = None,
    multiline: bool | None = None,
) -> list[SourceFile]:
    """Run ``load_folder`` for a single table. ``dataset`` is optional if the table has been loaded before."""
    dataset = apply_stored_settings(table, dataset)
    return load_folder(
        table.spark,
        landing,
        {dataset.name: table},
        load_date,
        [dataset],
        multiline,
        years,
    )


def load_folder(
    spark: SparkSession,
    landing: str,
    tables: dict[str, Table],
    load_date: date,
    datasets: Sequence[Dataset] = DATASETS,
    multiline: bool | None = None,
    years: Container[int] | None = None,
) -> list[SourceFile]:
    """Load a landing folder, optionally filtered to ``years``, into one table per dataset name.

    Stored table settings override the dataset's; see ``apply_stored_settings``. Returns the files that were read.
    """
    for table in tables.values():
        table.check_writable()
    datasets = [
        apply_stored_settings(tables[dataset.name], dataset, multiline)
        for dataset in datasets
    ]
    files = [
        file
        for file in plan_load(spark, landing, datasets)
        if years is None or file.period.year in years
    ]

    def load_dataset(dataset: Dataset) -> None:
        dataset_files = [file for file in files if file.dataset == dataset.name]
        load_files(tables[dataset.name], dataset, dataset_files, load_date)

    run_concurrently(spark, load_dataset, datasets)
    return files


def plan_load(
    spark: SparkSession, landing: str, datasets: Sequence[Dataset] = DATASETS
) -> list[SourceFile]:
    """Validate and return the latest landed file per dataset and period, newest period first."""
    files = _get_candidate_files(discover_files(spark, landing, datasets), datasets)
    return check_files(collect_files(add_csv_headers(files)), datasets)


def plan_load_from_listing(
    listing: DataFrame, dataset: Dataset, reserved: Collection[str] = LINEAGE_COLUMNS
) -> list[SourceFile]:
    """Plan a line-by-line load from a listing with ``file_name`` and ``header`` columns; see ``plan_load``."""
    if dataset.multiline:
        raise ValueError(
            f"Single lines cannot be loaded as {dataset.name}, whose records span lines"
        )
    return check_files(
        collect_files(_get_candidate_files(listing, [dataset])), [dataset], reserved
    )


def check_files(
    files: Sequence[SourceFile],
    datasets: Sequence[Dataset],
    reserved: Collection[str] = LINEAGE_COLUMNS,
) -> list[SourceFile]:
    """Apply each dataset's column renames, and raise if a file has no year or an invalid header."""
    if undated_files := [file.file_name for file in files if file.period is None]:
        raise UnloadableFile(
            f"No four-digit year follows the prefix of {undated_files}"
        )
    renames = {dataset.name: dataset.renames for dataset in datasets}
    return [file.with_columns(renames[file.dataset], reserved) for file in files]


def scan_typed(
    spark: SparkSession, dataset: Dataset, files: Sequence[SourceFile], load_date: date
) -> DataFrame:
    """Read the files and convert their rows to the dataset's table schema."""
    scan = scan_multiline_csv if dataset.multiline else scan_csv
    return to_typed_rows(scan(spark, files), dataset, load_date)


def load_files(
    table: Table, dataset: Dataset, files: Sequence[SourceFile], load_date: date
) -> None:
    """Overwrite each file's period partition with its rows. A file with no rows clears its partition.

    The files must have been planned for ``dataset``, whose settings are saved to the table.
    """
    typed_df = scan_typed(table.spark, dataset, files, load_date)
    save_settings(table, dataset, typed_df.schema)
    table.replace(typed_df, [(file.period,) for file in files])
    log.info("Loaded %s into %s", [file.file_name for file in files], table.location)


def select_known_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Project a loaded table onto a fixed schema, regardless of which years it contains.

    Selects the dataset's current and former columns plus the lineage columns. Each former column
    follows the column that replaced it.
    """
    former_names = {new: old for old, new in dataset.former_columns.items()}
    columns = [
        name
        for column in dataset.columns
        for name in (column, former_names.get(column))
    ]
    return select_or_null(df, [*filter(None, columns), *LINEAGE_COLUMNS], dataset.types)


def _get_candidate_files(files: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return the latest file per dataset and period, plus files with no year so validation can reject them."""
    return flag_latest_files(parse_file_names(files, datasets)).filter(
        "is_winner OR period IS NULL"
    )
