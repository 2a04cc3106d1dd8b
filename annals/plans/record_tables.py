"""Convert landed CSV files into the record tables used by checks, reports and models.

A regular load keeps typed data from one file per year. Record tables preserve the raw text and
the superseded general releases, so invalid values and corrections can still be analyzed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.datasets import (
    DATASETS,
    DELETED,
    GENERAL,
    OWNERSHIP,
    RESEARCH,
    SOURCE_FILE_COLUMN,
    SOURCE_LINE_COLUMN,
    ColumnTypes,
)
from annals.operators.frames import union_datasets
from annals.operators.manifest import parse_file_names, flag_latest_files
from annals.operators.projection import select_or_null
from annals.plans.ingest import check_files, plan_load
from annals.runtime import run_concurrently
from annals.sources.csv_files import SourceFile, collect_files, add_csv_headers
from annals.sources.landing import discover_files, list_folder_files
from annals.sources.multiline import scan_multiline_csv
from annals.sources.records import SCHEMAS, read_table

_CURRENT_TABLES = {
    "general_records": GENERAL,
    "research_records": RESEARCH,
    "ownership_records": OWNERSHIP,
    "removed_records": DELETED,
}
_PRIOR_TABLE = "general_prior"


def write_record_tables(
    spark: SparkSession, landing: str, data_dir: str, supplement: str | None = None
) -> DataFrame:
    """Write the landed yearly files as record tables in a new ``data_dir``, and return row counts per file.

    Former columns are renamed to their current names. CSV files in ``supplement`` are loaded as recipient profiles.
    """
    datasets = [dataset.with_renames(dataset.former_columns) for dataset in DATASETS]
    latest_files = plan_load(spark, landing, datasets)
    sources = {
        name: [f for f in latest_files if f.dataset == d.name]
        for name, d in _CURRENT_TABLES.items()
    }
    general_files = flag_latest_files(
        parse_file_names(discover_files(spark, landing, [GENERAL]))
    )
    sources[_PRIOR_TABLE] = check_files(
        collect_files(add_csv_headers(general_files.filter("NOT is_winner"))), datasets
    )
    if supplement:
        profile_files = list_folder_files(spark, supplement).filter(
            "file_name ILIKE '%.csv'"
        )
        sources["recipient_profiles"] = [
            f.with_usable_columns()
            for f in collect_files(add_csv_headers(profile_files))
        ]

    def write_table(name: str) -> None:
        _read_records(spark, sources[name], SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )

    run_concurrently(spark, write_table, list(sources))
    written_dfs = {
        name: read_table(spark, data_dir, name)
        for name in (*_CURRENT_TABLES, _PRIOR_TABLE)
    }
    return (
        union_datasets(written_dfs, "file_name")
        .groupBy(F.col("dataset").alias("table_name"), "file_name")
        .agg(F.expr("count(*) AS row_count"))
    )


def _read_records(
    spark: SparkSession, files: Sequence[SourceFile], schema: str
) -> DataFrame:
    """Read one untyped row per CSV record, including multiline records, and select the columns in ``schema``."""
    raw_df = scan_multiline_csv(spark, files, numbered=True).withColumns(
        {"file_name": F.col(SOURCE_FILE_COLUMN), "row_id": F.col(SOURCE_LINE_COLUMN)}
    )
    return select_or_null(raw_df, StructType.fromDDL(schema).names, ColumnTypes())
