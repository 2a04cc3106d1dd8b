"""List the contents of landing folders.

Large releases are sharded. Each shard has its own numbered root under the landing folder::

    <landing>/<root_id>/archives/     raw downloaded ZIP archives
    <landing>/<root_id>/main/         yearly CSV files
    <landing>/<root_id>/supplement/   profile lists
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import DATASETS, Dataset
from annals.functions.file_names import extract_dataset
from annals.runtime import local_frame, task_count
from annals.sinks.hadoop import Folder
from annals.sources.file_tasks import list_directories, list_subfolders, run_task

ARCHIVES_DIR = "archives"
MAIN_DIR = "main"
SUPPLEMENT_DIR = "supplement"


def list_landing_roots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the numbered subfolders of a landing folder as ``root_id`` and ``root``.

    The listing runs on an executor and is then repartitioned, so roots are never collected to the driver.
    """
    folders_df = run_task(
        _create_directory_df(spark, landing_dir), list_subfolders, "name string"
    )
    roots_df = folders_df.filter(r"name RLIKE r'^-?[0-9]+\z'").selectExpr(
        "try_cast(name AS bigint) AS root_id", "concat(directory, '/', name) AS root"
    )
    return roots_df.filter("root_id IS NOT NULL").repartition(task_count(spark), "root")


def list_files(directories_df: DataFrame, recursive: bool = False) -> DataFrame:
    """Return one row per file in each ``directory``, adding ``file_name``, ``size_bytes`` and ``path``.

    Spark's built-in file listing omits empty files, which are needed here: an empty archive must be
    reported, and an empty extracted file must be rewritten.
    """
    task = partial(list_directories, recursive=recursive)
    files_df = run_task(directories_df, task, "file_name string, size_bytes bigint")
    return files_df.withColumn(
        "path", F.expr("concat(directory, '/', file_name)")
    ).drop("directory")


def list_unpacked_files(roots_df: DataFrame) -> DataFrame:
    """Recursively list the files in each root's ``main`` and ``supplement`` folders."""
    folders_df = roots_df.selectExpr(
        "*", f"explode(array('{MAIN_DIR}', '{SUPPLEMENT_DIR}')) AS folder"
    )
    directories_df = folders_df.selectExpr(
        "root_id", "folder", "concat(root, '/', folder) AS directory"
    )
    return list_files(directories_df, recursive=True)


def list_main_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the top-level files in each root's ``main`` folder, with their ``root_id``."""
    return list_files(
        list_landing_roots(spark, landing_dir).selectExpr(
            "root_id", f"concat(root, '/{MAIN_DIR}') AS directory"
        )
    )


def list_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the top-level files in ``folder``."""
    return list_files(_create_directory_df(spark, folder))


def discover_files(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """List the files in ``folder`` whose names match a dataset prefix, regardless of extension."""
    files_df = list_folder_files(spark, folder).withColumn(
        "dataset", extract_dataset(datasets=datasets)
    )
    return files_df.filter("dataset IS NOT NULL")


def _create_directory_df(spark: SparkSession, folder: str) -> DataFrame:
    return local_frame(spark, [(Folder(spark, folder).uri,)], "directory string")
