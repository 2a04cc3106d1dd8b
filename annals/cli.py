"""Command-line interface: ``python -m annals <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from annals.datasets import DATASETS, GENERAL, ColumnTypes, Dataset
from annals.functions.conversions import identifier_sql
from annals.jobs import discover_jobs
from annals.operators.frames import union_datasets
from annals.plans import shards, unpack
from annals.plans.audit import audit_table
from annals.plans.compaction import TARGET_FILE_BYTES, adopt, compact
from annals.plans.gate import MAX_LOSS_PERCENT, load_plausible
from annals.plans.incremental import load_changed
from annals.plans.ingest import ingest_all, resolve_table
from annals.plans.inventory import landing_manifest, missing_archives
from annals.plans.migration import Migration, migrate_table
from annals.plans.promotion import promote
from annals.plans.record_tables import write_record_tables
from annals.plans.roots import audit_roots, load_changed_roots
from annals.plans.settings import apply_stored_settings, save_settings
from annals.quality.column_types import suggest_types
from annals.runtime import build_session, local_frame
from annals.sinks.catalog import check_name, publish, warehouse_folder
from annals.sinks.sharded import ShardedTable
from annals.sinks.table import Snapshot, Table
from annals.sources.archives import find_archives
from annals.sources.landing import list_landing_roots
from annals.streaming.job import read_table_stream
from annals.streaming.loads import ArchiveUnpacker, LatestReleaseIngest
from annals.streaming.records import RecordDeduplicator, MonthlyTotals
from annals.streaming.thresholds import ThresholdAlerts

_RECORD_STREAMS = {
    "totals": MonthlyTotals,
    "distinct": RecordDeduplicator,
    "alerts": ThresholdAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its report."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, job in discover_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    report = options.run(SparkSession.getActiveSession() or build_session(), options)
    if options.save:
        report.write.parquet(options.save)
    else:
        report.show(options.show, truncate=60)


def _missing(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the release archives missing from each landing root."""
    roots = list_landing_roots(spark, options.landing)
    landed_archives = find_archives(roots).withColumnRenamed(
        "archive_name", "file_name"
    )
    return missing_archives(roots, landed_archives, options.date, options.stamp)


def _run_manifest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the dataset files in all landing roots, showing which to load and in what order."""
    return landing_manifest(spark, options.landing)


def _unpack(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Unpack the archives in all landing roots into their main and supplement folders."""
    return options.mode(spark, options.landing, options.deny)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of yearly CSV files into four catalog tables."""
    return ingest_all(
        spark,
        options.landing,
        options.catalog,
        options.schema,
        options.date,
        options.warehouse,
        _resolve_datasets(options),
        options.multiline,
        options.years,
    )


def _run_load_changed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally load years whose source file changed, one at a time. Also resumes an interrupted load."""
    return _load_each_dataset(
        spark, options, partial(load_changed, period_by_period=True)
    )


def _run_load_validated(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder, skipping years that exceed the loss threshold for rows, IDs or amounts."""
    return _load_each_dataset(
        spark, options, partial(load_plausible, max_loss_percent=options.max_loss)
    )


def _load_each_dataset(
    spark: SparkSession, options: argparse.Namespace, load_fn: Callable
) -> DataFrame:
    reports = {}
    for dataset in _resolve_datasets(options):
        table_name = f"{options.catalog}.{options.schema}.{dataset.name}"
        table = resolve_table(spark, table_name, options.warehouse)
        dataset = apply_stored_settings(table, dataset, options.multiline)
        if options.multiline is not None and table.exists():
            save_settings(table, dataset, table.schema())
        reports[dataset.name] = load_fn(
            spark, dataset, options.landing, table, options.date
        )
        publish(table, table_name)
    return union_datasets(reports, "*")


def _run_load_archives(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the archives in all landing roots into four dataset tables and the profile table."""
    landing = options.landing
    warehouse = options.warehouse
    load_date = options.date
    result = shards.load_archives(
        spark,
        landing,
        warehouse,
        load_date,
        options.deny,
        _resolve_datasets(options),
        multiline=options.multiline,
    )
    shards.load_profiles(spark, landing, f"{warehouse}/profiles", load_date)
    return result.report


def _run_publish_archives(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Load the archives in all landing roots into four tables and register them in the catalog."""
    target_args = options.catalog, options.schema, options.date, options.warehouse
    return shards.publish_archives(
        spark,
        options.landing,
        options.deny,
        *target_args,
        _resolve_datasets(options),
        options.multiline,
    ).report


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reconcile the tables with their source files row by row and reload mismatched years."""

    def audit(
        spark: SparkSession,
        dataset: Dataset,
        landing: str,
        table: Table,
        load_date: date,
    ) -> DataFrame:
        return audit_table(
            table, dataset, landing, _differences(table), load_date, options.years
        )

    return _load_each_dataset(spark, options, audit)


def _run_load_roots(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally load changed unpacked files from all roots. Also resumes an interrupted multi-root load."""
    return _sync_each_dataset(spark, options, load_changed_roots)


def _run_audit_roots(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reconcile the tables with the unpacked files in all roots and reload mismatched roots and years."""

    def audit(
        sharded: ShardedTable, dataset: Dataset, landing: str, load_date: date
    ) -> DataFrame:
        return audit_roots(
            sharded, dataset, landing, _differences(sharded.table), load_date
        )

    return _sync_each_dataset(spark, options, audit)


def _sync_each_dataset(
    spark: SparkSession, options: argparse.Namespace, sync_fn: Callable
) -> DataFrame:
    reports = {}
    for dataset in _resolve_datasets(options):
        table_name = f"{options.catalog}.{options.schema}.{dataset.name}"
        sharded = ShardedTable(
            spark, warehouse_folder(spark, table_name, options.warehouse)
        )
        check_name(sharded.table, table_name)
        dataset = apply_stored_settings(sharded.table, dataset, options.multiline)
        reports[dataset.name] = sync_fn(sharded, dataset, options.landing, options.date)
        publish(sharded.table, table_name)
    return union_datasets(reports, "*")


def _differences(table: Table) -> Snapshot:
    return Snapshot(table.spark, f"{table.location}_differences")


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the small files in each partition of a stored table."""
    return compact(Table.open(spark, options.table), options.target_bytes)


def _run_adopt(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy a streaming file sink's committed output into a table that supports overwrite and compaction."""
    table = adopt(Table.open(spark, options.table), options.new_table)
    return table.read().groupBy(*table.partition_by).count()


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Register or refresh a stored table in the catalog and show its partitions."""
    publish(Table.open(spark, options.table), options.name, options.rescan)
    return spark.sql(f"SHOW PARTITIONS {identifier_sql(options.name)}")


def _run_settings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show a stored table's load settings."""
    dataset = apply_stored_settings(Table.open(spark, options.table))
    rows = [
        (name, None, str(getattr(dataset, name)))
        for name in ("name", "prefix", "amount", "multiline")
    ]
    rows += [("rename", *pair) for pair in dataset.renames.items()]
    rows += [("type", *pair) for pair in dataset.types.named().items()]
    return local_frame(spark, rows, "setting string, column_name string, value string")


def _run_migrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rename and cast a stored table's columns without its source files, and count the values lost."""
    table = Table.open(spark, options.table)
    renames = dict(options.renames)
    types = ColumnTypes(options.ints, options.doubles, options.dates)
    if options.dry_run:
        return Migration(table, renames, types).preview()
    report = migrate_table(table, renames, types)
    if options.name:
        publish(table, options.name)
    return report


def _run_promote(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy the changed years of the four loaded tables to a schema in any configured catalog."""
    source_dir = warehouse_folder(
        spark, f"{options.catalog}.{options.schema}", options.warehouse
    )
    sources = {
        dataset.name: Table.open(spark, f"{source_dir}/{dataset.name}")
        for dataset in DATASETS
    }
    forced_periods = [date(year, 12, 31) for year in options.again]
    return promote(
        spark,
        sources,
        options.to_catalog,
        options.to_schema,
        options.warehouse,
        forced_periods,
    )


def _run_suggest_types(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Suggest column types from a full scan of a folder of yearly CSV files."""
    return suggest_types(spark, options.landing)


def _run_records(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Split a folder of yearly CSV files into the record tables that the jobs read."""
    return write_record_tables(
        spark, options.landing, options.data_dir, options.supplement
    )


def _run_catch_up(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the archives or general records that arrived since its last run."""
    if options.stream == "unpack":
        job = ArchiveUnpacker(spark, options.folder, options.deny)
        job.take_in(options.inbox)
        return job.read()
    if options.stream == "releases":
        job = LatestReleaseIngest(spark, options.folder, GENERAL, options.date)
    else:
        job = _RECORD_STREAMS[options.stream](spark, options.folder)
    job.catch_up(read_table_stream(spark, options.inbox, "general_records"))
    return job.read()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the checks, reports or models on a folder of Parquet tables."""
    return discover_jobs()[options.name](spark, options.data_dir)


def _resolve_datasets(options: argparse.Namespace) -> Sequence[Dataset]:
    return (
        [d.with_renames(d.former_columns) for d in DATASETS]
        if options.rename
        else DATASETS
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="annals")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "jobs", help="List the jobs that the job command runs."
    ).set_defaults(run=None)

    def add_command(name: str, handler, *arguments: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--save", "--show"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    load_args = (
        "landing",
        "schema",
        "--catalog",
        "--warehouse",
        "--date",
        "--rename",
        "--multiline",
    )
    add_command("missing", _missing, "landing", "stamp", "--date")
    unpack_parser = add_command("unpack", _unpack, "landing", "--deny")
    unpack_parser.set_defaults(mode=unpack.unpack_archives)
    mode_group = unpack_parser.add_mutually_exclusive_group()
    for flag, mode in (
        ("--dry-run", unpack.pending_members),
        ("--finish", unpack.finish_unpacking),
    ):
        summary = mode.__doc__.splitlines()[0]
        mode_group.add_argument(
            flag, dest="mode", action="store_const", const=mode, help=summary
        )
    add_command("manifest", _run_manifest, "landing")
    add_command("load", _load, *load_args, "--years")
    add_command("load-changed", _run_load_changed, *load_args)
    add_command("load-plausible", _run_load_validated, *load_args, "--max-loss")
    add_command(
        "load-archives",
        _run_load_archives,
        "landing",
        "warehouse",
        "--deny",
        "--date",
        "--rename",
        "--multiline",
    )
    add_command("publish-archives", _run_publish_archives, *load_args, "--deny")
    add_command("load-roots", _run_load_roots, *load_args)
    add_command("audit", _run_audit, *load_args, "--years")
    add_command("audit-roots", _run_audit_roots, *load_args)
    add_command("compact", _run_compact, "table", "--target-bytes")
    add_command("adopt", _run_adopt, "table", "new_table")
    add_command("publish", _run_publish, "table", "name", "--rescan")
    add_command("settings", _run_settings, "table")
    add_command(
        "migrate",
        _run_migrate,
        "table",
        "--renames",
        "--ints",
        "--doubles",
        "--dates",
        "--name",
        "--dry-run",
    )
    add_command(
        "promote",
        _run_promote,
        "schema",
        "to_catalog",
        "to_schema",
        "--catalog",
        "--warehouse",
        "--again",
    )
    add_command("suggest-types", _run_suggest_types, "landing")
    add_command("records", _run_records, "landing", "data_dir", "--supplement")
    add_command(
        "catch-up", _run_catch_up, "stream", "inbox", "folder", "--deny", "--date"
    )
    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the jobs command"
    )
    job_parser.add_argument("data_dir", **_ARGUMENTS["data_dir"])
    return parser


_ARGUMENTS = {
    "landing": {"help": "the landing folder"},
    "data_dir": {"help": "the folder that holds the tables as <name>.parquet"},
    "stream": {"choices": ["unpack", "releases", *_RECORD_STREAMS]},
    "inbox": {
        "help": "the folder in which Parquet files of records arrive, or the landing folder"
    },
    "folder": {"help": "the folder for the stream's checkpoint and tables"},
    "--supplement": {"help": "the folder of profile lists"},
    "schema": {"help": "the schema to publish the tables in"},
    "table": {"help": "the folder of a stored table"},
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size that files should have",
    },
    "stamp": {"help": "the release stamp in the archive names, as MMddyy"},
    "warehouse": {"help": "the folder to store the tables in"},
    "--warehouse": {"help": "the folder to store the tables in, if not the session's"},
    "--catalog": {
        "default": "spark_catalog",
        "help": "the catalog to publish the tables in",
    },
    "--date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the date of this run",
    },
    "--deny": {
        "nargs": "*",
        "default": [],
        "help": "archives to skip, without their extension",
    },
    "--rename": {
        "action": "store_true",
        "help": "give former columns their current names",
    },
    "--multiline": {
        "action": argparse.BooleanOptionalAction,
        "help": "keep line breaks inside quoted fields; a table remembers this",
    },
    "--years": {"nargs": "+", "type": int, "help": "load only these years"},
    "new_table": {"help": "the folder for the new table"},
    "name": {"help": "the table's name, as catalog.schema.table"},
    "--name": {"help": "a further catalog name that is to show the result"},
    "--rescan": {
        "action": "store_true",
        "help": "also find the partitions that other tools have added",
    },
    "--renames": {
        "nargs": "*",
        "default": [],
        "type": lambda pair: pair.split("="),
        "metavar": "OLD=NEW",
    },
    "--ints": {"nargs": "*", "default": [], "help": "columns to read as int"},
    "--doubles": {"nargs": "*", "default": [], "help": "columns to read as double"},
    "--dates": {"nargs": "*", "default": [], "help": "columns to read as MM/dd/yyyy"},
    "--dry-run": {
        "action": "store_true",
        "help": "only count the values that would be lost",
    },
    "to_catalog": {"help": "the catalog to promote the tables into"},
    "to_schema": {"help": "the schema in that catalog"},
    "--again": {
        "nargs": "*",
        "default": [],
        "type": int,
        "help": "years to copy even if they seem unchanged",
    },
    "--max-loss": {
        "type": int,
        "default": MAX_LOSS_PERCENT,
        "help": "the percentage a year may lose",
    },
    "--save": {"help": "write the whole report to this new Parquet folder"},
    "--show": {
        "type": int,
        "default": 50,
        "help": "how many rows of the report to print",
    },
}
