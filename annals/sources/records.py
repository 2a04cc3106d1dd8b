"""Read input tables from a data folder that stores each table as ``<name>.parquet``.

Record tables have one row per CSV record with every field as a string, plus the source ``file_name``
and a ``row_id`` in arrival order. Reports use *payments*: records with four derived fact columns.

``year``, ``release_date``   parsed from the file name
``amount``                   the dataset's main amount, as an exact decimal
``payment_date``             the date of payment; null for ownership interests
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import (
    DELETED,
    EXACT_AMOUNT_COLUMN,
    GENERAL,
    LINEAGE_COLUMNS,
    OWNERSHIP,
    PERIOD_COLUMN,
    RESEARCH,
    SOURCE_FILE_COLUMN,
    Dataset,
)
from annals.functions.conversions import to_money, to_us_date
from annals.functions.file_names import extract_release_date, extract_year
from annals.operators.projection import select_or_null

FACT_COLUMNS = ("year", "release_date", "amount", "payment_date")

_PROFILE_COLUMNS = (
    "profile_id",
    "associated_profile_id_1",
    "associated_profile_id_2",
    "provider_number",
    "first_name",
    "last_name",
    "street",
    "city",
    "state",
    "zip",
    "specialty",
)


def _build_string_ddl(*columns: str) -> str:
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    "general_records": "row_id bigint, "
    + _build_string_ddl("file_name", *GENERAL.columns),
    "general_prior": "row_id bigint, "
    + _build_string_ddl("file_name", *GENERAL.columns),
    "research_records": "row_id bigint, "
    + _build_string_ddl("file_name", *RESEARCH.columns),
    "ownership_records": "row_id bigint, "
    + _build_string_ddl("file_name", *OWNERSHIP.columns),
    "removed_records": _build_string_ddl("file_name", *DELETED.columns),
    "recipient_profiles": _build_string_ddl(*_PROFILE_COLUMNS),
    "csv_files": _build_string_ddl("file_name", "header"),
    "csv_lines": "line_id bigint, " + _build_string_ddl("file_name", "line"),
    "landed_files": "root_id bigint, folder string, file_name string, size_bytes bigint",
    "archives": "root_id bigint, file_name string, modified_at timestamp, content binary",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def add_payment_facts(records_df: DataFrame, dataset: Dataset = GENERAL) -> DataFrame:
    """Add the four fact columns to raw string records. Spark prunes any that a query does not use."""
    has_payment_date = "date_of_payment" in dataset.types.dates
    return records_df.withColumns(
        {
            "year": extract_year(),
            "release_date": extract_release_date(),
            "amount": to_money(dataset.amount),
            "payment_date": (
                to_us_date("date_of_payment")
                if has_payment_date
                else F.expr("date(NULL)")
            ),
        }
    )


def add_payment_facts_to_loaded(
    loaded_df: DataFrame, dataset: Dataset = GENERAL
) -> DataFrame:
    """Add the fact columns to a table loaded from CSV files so that reports can run on it."""
    projected_df = select_or_null(
        loaded_df,
        [*dataset.columns, EXACT_AMOUNT_COLUMN, *LINEAGE_COLUMNS],
        dataset.types,
    )
    has_payment_date = "date_of_payment" in dataset.types.dates
    return projected_df.withColumns(
        {
            "file_name": F.col(SOURCE_FILE_COLUMN),
            "year": F.year(PERIOD_COLUMN),
            "release_date": extract_release_date(SOURCE_FILE_COLUMN),
            "amount": F.col(EXACT_AMOUNT_COLUMN),
            "payment_date": F.expr(
                "date_of_payment" if has_payment_date else "date(NULL)"
            ),
        }
    )


def read_general_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read general payments from the current release."""
    return add_payment_facts(read_table(spark, data_dir, "general_records"))


def read_prior_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read general payments from earlier releases."""
    return add_payment_facts(read_table(spark, data_dir, "general_prior"))


def read_research_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_payment_facts(read_table(spark, data_dir, "research_records"), RESEARCH)


def read_ownership_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_payment_facts(
        read_table(spark, data_dir, "ownership_records"), OWNERSHIP
    )


def read_all_payments(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read general payments, research payments and ownership interests, keyed by dataset name."""
    return {
        GENERAL.name: read_general_payments(spark, data_dir),
        RESEARCH.name: read_research_payments(spark, data_dir),
        OWNERSHIP.name: read_ownership_interests(spark, data_dir),
    }


def read_removal_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "removed_records")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read recipient profiles. A profile may appear more than once, but only as an exact duplicate row."""
    return read_table(spark, data_dir, "recipient_profiles")
