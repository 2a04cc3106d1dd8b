"""Helpers for writing synthetic yearly landing files and listing a table's files."""

from datetime import date
from pathlib import Path

from annals.datasets import GENERAL, Dataset
from annals.sinks.table import Table
from tests.archives import write_files

EARLIER = date(2023, 7, 1)
TODAY = date(2024, 2, 1)
Y18, Y19, Y20, Y21 = (date(year, 12, 31) for year in range(2018, 2022))


def write_landing_files(folder: Path, dataset: Dataset = GENERAL, **texts: str) -> str:
    """Write one CSV file per keyword argument, whose name gives the year (e.g. ``y2020``)."""
    files = {
        f"{dataset.prefix}{name[1:]}_P01182024.csv": text.encode()
        for name, text in texts.items()
    }
    return write_files(folder, files)


def list_table_files(table: Table) -> set[Path]:
    return {
        path
        for path in Path(table.location.removeprefix("file:")).rglob("*")
        if path.is_file()
    }
