"""Select the latest source file for each period.

Old releases are never removed from a landing folder, so a year often has several files. The latest
file is chosen by release date (a missing date counts as oldest), with ties going to the greatest name.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.datasets import DATASETS, Dataset
from annals.functions.file_names import (
    extract_dataset,
    extract_period,
    extract_release_date,
)


def parse_file_names(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Parse ``dataset``, ``period`` and ``release_date`` from file names, dropping unrecognized files."""
    parsed_df = files.withColumns(
        {
            "dataset": extract_dataset(datasets=datasets),
            "period": extract_period(datasets=datasets),
            "release_date": extract_release_date(datasets=datasets),
        }
    )
    return parsed_df.filter("dataset IS NOT NULL")


def flag_latest_files(files: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Flag each period's latest file as ``is_winner`` and add the count ``files_for_period``.

    Files without a period are never flagged. ``extra_keys`` adds window partition columns, such as the
    root folder. Each window partition holds only the releases of one year of one dataset in one folder.
    """
    partition_sql = f"PARTITION BY {', '.join([*extra_keys, 'dataset', 'period'])}"
    rank_sql = f"row_number() OVER ({partition_sql} ORDER BY release_date DESC NULLS LAST, file_name DESC)"
    return files.selectExpr(
        "*",
        f"period IS NOT NULL AND {rank_sql} = 1 AS is_winner",
        f"CAST(count(*) OVER ({partition_sql}) AS int) AS files_for_period",
    )


def latest_per_period(files: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest file for each dataset and period."""
    return flag_latest_files(files, extra_keys).filter("is_winner").drop("is_winner")


def with_load_order(
    latest_files: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``load_order``, starting at 1 for the newest period so its columns come first in the table.

    Each window partition holds at most one file per four-digit year.
    """
    partition_keys = ", ".join([*extra_keys, "dataset"])
    rank_sql = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY period DESC)"
    return latest_files.withColumn("load_order", F.expr(rank_sql))


def get_latest_file_names(
    df: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> dict[date, str]:
    """Map each period in ``df`` to its latest ``file_name``. Collects at most one row per year."""
    files = df.select("file_name").distinct()
    parsed_df = files.withColumns(
        {
            "period": extract_period(datasets=datasets),
            "release_date": extract_release_date(datasets=datasets),
        }
    )
    latest_file_name = F.expr(
        "max(struct(release_date, file_name)).file_name AS file_name"
    )
    return dict(
        parsed_df.filter("period IS NOT NULL")
        .groupBy("period")
        .agg(latest_file_name)
        .collect()
    )


def filter_by_files(
    df: DataFrame, file_names: Iterable[str], column: str = "file_name"
) -> DataFrame:
    """Keep rows from the given files. Predicate pushdown lets the scan skip other files' row groups."""
    return df.filter(F.col(column).isin(list(file_names)))
