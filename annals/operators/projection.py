"""Convert raw string columns to their declared types and add lineage, in a single projection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.datasets import (
    DATASETS,
    EXACT_AMOUNT_COLUMN,
    LINEAGE_COLUMNS,
    LOAD_DATE_COLUMN,
    PERIOD_COLUMN,
    SOURCE_FILE_COLUMN,
    ColumnTypes,
    Dataset,
)
from annals.functions.conversions import MONEY_TYPE, conversion_sql, quoted, to_money
from annals.functions.file_names import extract_period


def convert_columns(df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Cast the columns of ``df`` to their declared types. Invalid values become null instead of raising."""
    return df.selectExpr(
        *(
            f"{conversion_sql(name, types.of(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def with_lineage(
    df: DataFrame, load_date: date, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Add the period and load date lineage columns.

    The period is derived from ``src_file_name``, regardless of the year recorded in the row.
    """
    run_date = F.expr(f"DATE '{load_date.isoformat()}'")
    return df.withColumns(
        {
            PERIOD_COLUMN: extract_period(SOURCE_FILE_COLUMN, datasets),
            LOAD_DATE_COLUMN: run_date,
        }
    )


def to_typed_rows(df: DataFrame, dataset: Dataset, load_date: date) -> DataFrame:
    """Convert raw string rows with a ``src_file_name`` column to the dataset's table schema."""
    has_amount = dataset.amount in df.columns
    exact_amount = (
        to_money(dataset.amount)
        if has_amount
        else F.expr(f"CAST(NULL AS {MONEY_TYPE})")
    )
    typed_df = convert_columns(
        df.withColumn(EXACT_AMOUNT_COLUMN, exact_amount), dataset.types
    )
    data_columns = [column for column in df.columns if column not in LINEAGE_COLUMNS]
    output_df = with_lineage(typed_df, load_date, [dataset])
    return output_df.selectExpr(
        *map(quoted, [*data_columns, EXACT_AMOUNT_COLUMN, *LINEAGE_COLUMNS])
    )


def to_typed_records(
    records: DataFrame, dataset: Dataset, load_date: date
) -> DataFrame:
    """Apply ``to_typed_rows`` to a record table, whose source file column is ``file_name``."""
    return to_typed_rows(
        records.withColumnRenamed("file_name", SOURCE_FILE_COLUMN), dataset, load_date
    )


def select_or_null(
    df: DataFrame, columns: Sequence[str], types: ColumnTypes
) -> DataFrame:
    """Select columns by name, using typed nulls for any that have not yet appeared in a loaded file."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                quoted(name)
                if name in existing_columns
                else f"CAST(NULL AS {types.of(name)}) AS {quoted(name)}"
            )
            for name in columns
        )
    )
