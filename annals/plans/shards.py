"""Load ZIP archives from multiple landing roots into tables in a single run."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import (
    DATASETS,
    EXACT_AMOUNT_COLUMN,
    LOAD_DATE_COLUMN,
    PERIOD_COLUMN,
    SOURCE_FILE_COLUMN,
    SOURCE_ROOT_COLUMN,
    Dataset,
)
from annals.functions.aggregates import TOTAL_TYPE, exprs, total
from annals.operators.frames import union_datasets, union_all
from annals.operators.manifest import parse_file_names, latest_per_period
from annals.plans.promotion import promote
from annals.plans.settings import apply_stored_settings
from annals.plans.unpack import problems, restore_members
from annals.plans.waves import (
    FILES_PER_BATCH,
    RESERVED_COLUMNS,
    FileBatches,
    load_batches,
    with_root_column,
)
from annals.runtime import ScratchSpace, limit_listing_parallelism
from annals.sinks.catalog import SESSION_CATALOG, publish, warehouse_folder
from annals.sinks.sharded import ShardedTable
from annals.sinks.table import Snapshot
from annals.sinks.targets import resolve_target
from annals.sources.csv_files import collect_files, scan_csv, add_csv_headers
from annals.sources.landing import MAIN_DIR, SUPPLEMENT_DIR, list_landing_roots


@dataclass(frozen=True)
class ArchiveLoad:
    """Result of an archive load: ``tables`` by dataset, a per-file ``report``, and extraction ``problems``."""

    tables: dict[str, ShardedTable]
    report: DataFrame
    problems: DataFrame


def load_archives(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    load_date: date,
    denied: Collection[str] = (),
    datasets: Sequence[Dataset] = DATASETS,
    files_per_wave: int = FILES_PER_BATCH,
    keep_existing: bool = False,
    multiline: bool | None = None,
) -> ArchiveLoad:
    """Extract every root's archives and load the latest files into ``<warehouse>/<dataset>``.

    The latest files are selected per root after extraction, so an unreadable release falls back to
    an older one. Each file overwrites the rows for its root and period. Unreadable and unsafe items are
    recorded in ``<warehouse>/unpack_problems``. A table's stored settings take precedence over its dataset's.

    Spark plans a scan from a list of paths, so files are loaded in batches of about
    ``files_per_wave``. This bounds the list and each commit regardless of the number of roots. Every
    distinct header is validated before the first batch, so an invalid one leaves all tables untouched.
    """
    tables = {
        dataset.name: ShardedTable(spark, f"{warehouse}/{dataset.name}")
        for dataset in datasets
    }
    for sharded in tables.values():
        sharded.table.check_writable()
    datasets = [
        apply_stored_settings(tables[dataset.name].table, dataset, multiline)
        for dataset in datasets
    ]
    members = restore_members(
        list_landing_roots(spark, landing), denied, keep_existing=keep_existing
    )
    unpack_problems = Snapshot(spark, f"{warehouse}/unpack_problems")
    unpack_problems.replace(problems(members))
    latest_files = latest_per_period(
        parse_file_names(_select_supplied_files(members, MAIN_DIR), datasets),
        ["root_id"],
    )
    batches = FileBatches(add_csv_headers(latest_files), files_per_wave)
    load_batches(batches, tables, datasets, load_date)
    return ArchiveLoad(
        tables, _build_report(batches.files, tables), unpack_problems.read()
    )


def publish_archives(
    spark: SparkSession,
    landing: str,
    denied: Collection[str],
    catalog: str,
    schema: str,
    load_date: date,
    warehouse: str | None = None,
    datasets: Sequence[Dataset] = DATASETS,
    multiline: bool | None = None,
) -> ArchiveLoad:
    """Run the scheduled job: call ``load_archives``, then publish each table as ``catalog.schema.<dataset>``.

    The session catalog references the stored tables in place; other catalogs get copies of the loaded periods.
    A catalog that cannot accept the tables is rejected before extraction, and existing files are
    preserved. Each run updates the published tables with new periods and columns, and reruns are
    idempotent.
    """
    table_names = {
        dataset.name: f"{catalog}.{schema}.{dataset.name}" for dataset in datasets
    }
    for name in table_names.values():
        resolve_target(spark, name, warehouse)
    warehouse_dir = warehouse_folder(spark, f"{catalog}.{schema}", warehouse)
    result = load_archives(
        spark,
        landing,
        warehouse_dir,
        load_date,
        denied,
        datasets,
        keep_existing=True,
        multiline=multiline,
    )
    tables = {name: sharded.table for name, sharded in result.tables.items()}
    if catalog.lower() == SESSION_CATALOG:
        for name, table in tables.items():
            publish(table, table_names[name])
    else:
        # File names repeat across roots, so lineage cannot detect a root added on the same day.
        loaded_periods = [
            period
            for (period,) in result.report.select(PERIOD_COLUMN).distinct().collect()
        ]
        promote(spark, tables, catalog, schema, again=loaded_periods)
    return result


def load_profiles(
    spark: SparkSession,
    landing: str,
    location: str,
    load_date: date,
    files_per_wave: int = FILES_PER_BATCH,
) -> DataFrame:
    """Extract the supplement archives and overwrite the profile table with all their CSV files.

    Unnamed columns are ignored, and duplicate names keep their first occurrence. Files are read in batches of
    about ``files_per_wave``, and the table is replaced once, after the last batch.
    """
    members = restore_members(list_landing_roots(spark, landing), folder=SUPPLEMENT_DIR)
    profile_files = add_csv_headers(
        _select_supplied_files(members, SUPPLEMENT_DIR).filter(
            "file_name ILIKE '%.csv'"
        )
    )
    table = Snapshot(spark, location)
    with ScratchSpace(spark, "profiles") as scratch, limit_listing_parallelism(spark):
        staged = [
            scratch.store(
                with_root_column(
                    scan_csv(
                        spark,
                        [file.with_usable_columns(RESERVED_COLUMNS) for file in files],
                    )
                ),
                "wave",
            )
            for files in map(
                collect_files,
                FileBatches(profile_files, files_per_wave, "xxhash64(path)"),
            )
        ]
        table.replace(union_all(staged).withColumn(LOAD_DATE_COLUMN, F.lit(load_date)))
    return table.read()


def _select_supplied_files(members: DataFrame, folder: str) -> DataFrame:
    return members.filter(f"supplies AND folder = '{folder}'").selectExpr(
        "root_id",
        "archive_name",
        "member AS file_name",
        "size_bytes",
        "concat(directory, '/', member) AS path",
    )


def _build_report(
    latest_files: DataFrame, tables: Mapping[str, ShardedTable]
) -> DataFrame:
    loaded_files = latest_files.selectExpr(
        "root_id",
        "dataset",
        f"period AS {PERIOD_COLUMN}",
        f"file_name AS {SOURCE_FILE_COLUMN}",
        "archive_name",
    )
    table_dfs = {name: table.read() for name, table in tables.items()}
    shard_keys = ["root_id", "dataset", PERIOD_COLUMN]
    shard_totals = (
        union_datasets(
            table_dfs,
            f"{SOURCE_ROOT_COLUMN} AS root_id",
            PERIOD_COLUMN,
            EXACT_AMOUNT_COLUMN,
        )
        .groupBy(*shard_keys)
        .agg(
            *exprs("count(*) AS stored_rows"),
            total("stored_total", EXACT_AMOUNT_COLUMN),
        )
    )
    return loaded_files.join(shard_totals, shard_keys, "left").selectExpr(
        *loaded_files.columns,
        "coalesce(stored_rows, 0) AS row_count",
        f"CAST(coalesce(stored_total, 0) AS {TOTAL_TYPE}) AS total_amount",
    )
