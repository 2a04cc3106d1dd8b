"""Discover ZIP archives, route them to their target folders and list their members."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.runtime import task_count
from annals.sources.file_tasks import read_zip_directories, run_task
from annals.sources.landing import ARCHIVES_DIR, MAIN_DIR, SUPPLEMENT_DIR, list_files

# File name prefixes of the publisher's archives.
YEARLY_PREFIX = "PGYR"
SUPPLEMENT_PREFIX = "PHPRFL"

# Archives from the January 2024 release that are known to fail extraction.
KNOWN_BAD_ARCHIVES = ("PGYR21_P011824", "PGYR22_P011824")

_MEMBER_COLUMNS = (
    "member string, opened boolean, size_bytes bigint, packed_bytes bigint, method int, "
    "checksum bigint"
)


def find_archives(roots_df: DataFrame) -> DataFrame:
    """List all files in each root's archive folder as ``archive_name``, ``archive_path`` and ``archive_bytes``."""
    files_df = list_files(
        roots_df.selectExpr("*", f"concat(root, '/{ARCHIVES_DIR}') AS directory")
    )
    return files_df.selectExpr(
        "root_id",
        "root",
        "file_name AS archive_name",
        "path AS archive_path",
        "size_bytes AS archive_bytes",
    )


def exclude_denied(archives_df: DataFrame, denylist: Collection[str]) -> DataFrame:
    """Drop archives whose name, without its extension, is in ``denylist``."""
    stem = F.expr(r"regexp_replace(archive_name, r'\.[^.]*\z', '')")
    return archives_df.filter(~stem.isin(list(denylist)))


def route_archives(archives_df: DataFrame, denylist: Collection[str] = ()) -> DataFrame:
    """Select the archives to extract and add each one's target ``folder``."""
    folder = F.expr(
        f"""CASE WHEN startswith(archive_name, '{YEARLY_PREFIX}') THEN '{MAIN_DIR}'
                 WHEN startswith(archive_name, '{SUPPLEMENT_PREFIX}') THEN '{SUPPLEMENT_DIR}' END"""
    )
    return (
        exclude_denied(archives_df, denylist)
        .withColumn("folder", folder)
        .filter("folder IS NOT NULL")
    )


def list_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per archive member, reading only the ZIP central directory.

    For duplicate member names, the last entry is kept. An archive that cannot be opened yields one row
    with ``opened`` false. Repartitioning by archive path balances the work even when roots are skewed.
    """
    repartitioned_df = archives_df.repartition(
        task_count(archives_df.sparkSession), "archive_path"
    )
    return run_task(repartitioned_df, read_zip_directories, _MEMBER_COLUMNS)


def archive_contents(roots_df: DataFrame) -> DataFrame:
    """List the declared members of every archive in the roots, regardless of its name or validity."""
    return list_members(find_archives(roots_df)).drop(
        "root", "archive_path", "archive_bytes"
    )
