"""Checks on the headers of CSV files, given as rows of ``file_name`` and ``header``."""

from pyspark.sql import DataFrame, SparkSession

from annals.datasets import LINEAGE_COLUMNS
from annals.functions.aggregates import exprs
from annals.functions.csv_text import parse_header_sql, normalize_column_name_sql
from annals.operators.manifest import parse_file_names, latest_per_period
from annals.sources.records import read_table


def explode_headings(files: DataFrame) -> DataFrame:
    """Return one row per header field, with its 1-based ``position``, ``raw_heading`` and ``column_name``."""
    passthrough_columns = [column for column in files.columns if column != "header"]
    exploded = files.selectExpr(
        *passthrough_columns,
        f"posexplode({parse_header_sql('header')}) AS (index, raw_heading)",
    )
    return exploded.selectExpr(
        *passthrough_columns,
        "index + 1 AS position",
        "raw_heading",
        f"{normalize_column_name_sql('raw_heading')} AS column_name",
    )


def check_headings(files: DataFrame) -> DataFrame:
    """Return every header field with any ``problem`` that would fail a load: ``empty``, ``reserved`` or ``clash``."""
    return explode_headings(files.select("file_name", "header")).selectExpr(
        "*",
        f"""CASE WHEN column_name IS NULL THEN 'empty'
                 WHEN column_name IN {LINEAGE_COLUMNS} THEN 'reserved'
                 WHEN count(*) OVER (PARTITION BY file_name, column_name) > 1 THEN 'clash'
            END AS problem""",
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Return the columns that differ between each year's latest file and that of the previous available year.

    A column is ``added``, ``dropped``, ``respelled`` or only ``moved``. Columns are matched by normalized
    name, so a rename appears as one dropped and one added column.
    """
    year_window = "OVER (PARTITION BY dataset ORDER BY period)"
    header_pairs = latest_per_period(parse_file_names(files)).selectExpr(
        "dataset",
        "year(period) AS year",
        f"lag(year(period)) {year_window} AS previous_year",
        f"map('old', lag(header) {year_window}, 'new', header) AS headers",
    )
    headers = header_pairs.filter("previous_year IS NOT NULL").selectExpr(
        "dataset", "year", "previous_year", "explode(headers) AS (side, header)"
    )
    first_occurrence_sql = (
        "min(struct(position, raw_heading)) FILTER (WHERE side = '{0}') AS {0}"
    )
    compared = (
        explode_headings(headers)
        .filter("column_name IS NOT NULL")
        .groupBy("dataset", "year", "column_name", "previous_year")
        .agg(
            *exprs(
                first_occurrence_sql.format("old"), first_occurrence_sql.format("new")
            )
        )
    )
    return compared.filter("old IS DISTINCT FROM new").selectExpr(
        "dataset",
        "year",
        "column_name",
        "previous_year",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'dropped'
                WHEN old.raw_heading != new.raw_heading THEN 'respelled'
                ELSE 'moved' END AS change""",
        "old.raw_heading AS old_heading",
        "new.raw_heading AS new_heading",
        "old.position AS old_position",
        "new.position AS new_position",
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header field to its normalized column name, and flag those that cannot be loaded."""
    return check_headings(read_table(spark, data_dir, "csv_files"))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year header changes for each dataset."""
    return header_drift(read_table(spark, data_dir, "csv_files"))
