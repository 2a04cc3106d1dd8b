"""Inventory of landed files, missing archives and load order. These jobs read only file listings."""

from collections.abc import Collection
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import CURRENT_LOAD_DATE
from annals.operators.manifest import (
    parse_file_names,
    latest_per_period,
    flag_latest_files,
    with_load_order,
)
from annals.sources.archives import (
    KNOWN_BAD_ARCHIVES,
    SUPPLEMENT_PREFIX,
    YEARLY_PREFIX,
    exclude_denied,
)
from annals.sources.landing import MAIN_DIR, list_main_files
from annals.sources.records import read_table

# Each year is first published with a two-year lag, and each release republishes seven years.
YEARS_BACK = range(2, 9)
CURRENT_STAMP = "011824"


def expected_archives(as_of: date, stamp: str) -> dict[str, date | None]:
    """Map each archive name in a complete release to its period, or to ``None`` for the supplement."""
    years = [as_of.year - offset for offset in YEARS_BACK]
    yearly_archives = {
        f"{YEARLY_PREFIX}{year % 100:02d}_P{stamp}.ZIP": date(year, 12, 31)
        for year in years
    }
    return {**yearly_archives, f"{SUPPLEMENT_PREFIX}_P{stamp}.ZIP": None}


def missing_archives(
    roots: DataFrame, archives: DataFrame, as_of: date, stamp: str
) -> DataFrame:
    """Return the expected archives missing from each root, matching on the exact ``file_name``."""
    archive_periods = F.create_map(
        *map(F.lit, chain.from_iterable(expected_archives(as_of, stamp).items()))
    )
    root_ids_df = roots.select("root_id").distinct()
    expected_df = root_ids_df.select(
        "root_id", F.explode(archive_periods).alias("file_name", "period")
    )
    return expected_df.join(
        archives.select("root_id", "file_name"), ["root_id", "file_name"], "anti"
    )


def file_manifest(listing: DataFrame) -> DataFrame:
    """List all dataset files in each root's main folder, marking which to load and in what order."""
    files = flag_latest_files(_dataset_files(listing), ["root_id"])
    # Give each superseded file its own window partition to avoid skew when a root has many old files.
    ranked_df = with_load_order(files, ["root_id", "IF(is_winner, NULL, file_name)"])
    return ranked_df.selectExpr(
        "root_id",
        "file_name",
        "dataset",
        "period",
        "release_date",
        "size_bytes",
        "is_winner",
        "IF(is_winner, load_order, NULL) AS load_order",
    )


def landing_manifest(spark: SparkSession, landing: str) -> DataFrame:
    """Build the ``file_manifest`` for the files currently in a landing folder's roots. Listing runs on executors."""
    return file_manifest(
        list_main_files(spark, landing).withColumn("folder", F.lit(MAIN_DIR))
    )


def missing_releases(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CURRENT_LOAD_DATE,
    stamp: str = CURRENT_STAMP,
) -> DataFrame:
    """Return the expected archives that still need to be downloaded to each root."""
    archives = read_table(spark, data_dir, "archives")
    roots = archives.select("root_id").union(
        _read_listing(spark, data_dir).select("root_id")
    )
    return missing_archives(roots, archives, as_of, stamp)


def build_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed dataset files with their period and release date, marking which to load and in what order."""
    return file_manifest(_read_listing(spark, data_dir))


def file_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period parsed from each landed dataset file's name."""
    files = _dataset_files(_read_listing(spark, data_dir))
    return files.select("root_id", "file_name", "dataset", "period")


def winning_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed file for each root, dataset and period."""
    latest_df = latest_per_period(
        _dataset_files(_read_listing(spark, data_dir)), ["root_id"]
    )
    return latest_df.select(
        "root_id", "dataset", "period", "file_name", "files_for_period"
    )


def load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest files within each root and dataset, newest period first."""
    ranked_df = with_load_order(winning_files(spark, data_dir), ["root_id"])
    return ranked_df.select("root_id", "dataset", "load_order", "file_name")


def allowed_archives(
    spark: SparkSession, data_dir: str, denied: Collection[str] = KNOWN_BAD_ARCHIVES
) -> DataFrame:
    """Return the landed archives that are not on the deny list."""
    archives = read_table(spark, data_dir, "archives")
    return exclude_denied(
        archives.selectExpr("root_id", "file_name AS archive_name"), denied
    )


def _read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _dataset_files(listing: DataFrame) -> DataFrame:
    return parse_file_names(listing.filter(f"folder = '{MAIN_DIR}'"))
