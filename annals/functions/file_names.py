"""Extract the dataset, year, period and release date from a file name.

``OP_DTL_GNRL_PGYR2021_P01182024.csv`` contains general payments for 2021, released on 2024-01-18.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from annals.datasets import DATASETS, Dataset
from annals.functions.conversions import literal, quoted

_YEAR_PATTERN = "^[0-9]{4}"
_YEAR_AND_RELEASE_PATTERN = _YEAR_PATTERN + "_P[0-9]{4}(?!0000)[0-9]{4}"


def extract_dataset(
    column: str = "file_name", datasets: Sequence[Dataset] = DATASETS
) -> Column:
    """Return the dataset whose prefix matches the file name. Files in subdirectories yield null."""
    dataset_name = _case_by_prefix_sql(
        column, datasets, lambda dataset: literal(dataset.name)
    )
    return F.expr(f"IF(contains({quoted(column)}, '/'), NULL, {dataset_name})")


def extract_year(
    column: str = "file_name", datasets: Sequence[Dataset] = DATASETS
) -> Column:
    """Return the four-digit year after the prefix, or null if there is none."""
    return F.expr(_year_sql(column, datasets))


def extract_period(
    column: str = "file_name", datasets: Sequence[Dataset] = DATASETS
) -> Column:
    """Return the file's period, 31 December of its year. Tables are overwritten by period."""
    return F.expr(f"make_date({_year_sql(column, datasets)}, 12, 31)")


def extract_release_date(
    column: str = "file_name", datasets: Sequence[Dataset] = DATASETS
) -> Column:
    """Return the MMddyyyy date after the year and ``_P``, or null if it is missing or invalid."""
    return F.expr(release_date_sql(column, datasets))


def release_date_sql(
    column: str = "file_name", datasets: Sequence[Dataset] = DATASETS
) -> str:
    suffix = _after_prefix_sql(column, datasets, len("yyyy_PMMddyyyy"))
    iso_date = f"concat_ws('-', substr({suffix}, 11), substr({suffix}, 7, 2), substr({suffix}, 9, 2))"
    return f"IF({suffix} RLIKE '{_YEAR_AND_RELEASE_PATTERN}', try_cast({iso_date} AS date), NULL)"


def _year_sql(column: str, datasets: Sequence[Dataset]) -> str:
    digits = _after_prefix_sql(column, datasets, len("yyyy"))
    return f"IF({digits} RLIKE '{_YEAR_PATTERN}', CAST({digits} AS int), NULL)"


def _after_prefix_sql(column: str, datasets: Sequence[Dataset], length: int) -> str:
    """Build SQL for the ``length`` characters after the prefix. Regexes run per row, so their input is kept short."""
    return _case_by_prefix_sql(
        column,
        datasets,
        lambda d: f"substr({quoted(column)}, {len(d.prefix) + 1}, {length})",
    )


def _case_by_prefix_sql(
    column: str, datasets: Sequence[Dataset], value_fn: Callable[[Dataset], str]
) -> str:
    cases = (
        f"WHEN startswith({quoted(column)}, {literal(d.prefix)}) THEN {value_fn(d)}"
        for d in datasets
    )
    return f"CASE {' '.join(cases)} END"
