"""Detect duplicate records with the same id or with different ids."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import TOTAL_TYPE, exprs
from annals.functions.conversions import quoted
from annals.operators.frames import union_all
from annals.operators.skew import Lookup
from annals.sources.records import (
    FACT_COLUMNS,
    read_all_payments,
    read_general_payments,
)


def find_duplicate_ids(records: Mapping[str, DataFrame]) -> DataFrame:
    """Find record ids shared by multiple rows of a dataset. ``versions`` is 1 for exact duplicates.

    Duplicates are detected from the id column alone. Contents are compared by SHA-256 hash
    to avoid shuffling wide rows.
    """

    def hash_rows(name: str, df: DataFrame) -> DataFrame:
        content_columns = [
            quoted(c)
            for c in df.columns
            if c not in ("row_id", "file_name", *FACT_COLUMNS)
        ]
        digest_sql = (
            f"unhex(sha2(to_json(struct({', '.join(content_columns)})), 256)) AS digest"
        )
        return df.selectExpr(
            f"'{name}' AS dataset", "record_id", "row_id", "file_name", digest_sql
        )

    record_keys = ["dataset", "record_id"]
    hashed_rows = union_all([hash_rows(name, df) for name, df in records.items()])
    hashed_rows = hashed_rows.filter("record_id IS NOT NULL")
    duplicate_ids = (
        hashed_rows.groupBy(*record_keys)
        .agg(
            *exprs(
                "count(*) AS row_count", "min(row_id) AS first", "max(row_id) AS last"
            )
        )
        .filter("row_count > 1")
    )
    return (
        Lookup(duplicate_ids, record_keys)
        .join(hashed_rows, spread_by=["row_id"])
        .groupBy(*duplicate_ids.columns)
        .agg(
            *exprs(
                "count(DISTINCT file_name) AS files",
                "count(DISTINCT digest) AS versions",
            )
        )
        .selectExpr(
            *record_keys,
            "row_count",
            "files",
            "versions",
            "first AS first_row_id",
            "last AS last_row_id",
        )
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find payments with the same payer, recipient, date, amount and nature but different record ids."""
    payment_keys = [
        "payer_id",
        "profile_id",
        "payment_date",
        "amount",
        "nature_of_payment",
    ]
    return (
        payments.select(*payment_keys, "record_id")
        .dropna(
            subset=["record_id", "payer_id", "profile_id", "payment_date", "amount"]
        )
        .distinct()
        .groupBy(*payment_keys)
        .agg(*exprs("count(*) AS records", "min(record_id) AS first_record_id"))
        .filter("records > 1")
        .withColumn(
            "excess_amount", F.expr(f"CAST(amount * (records - 1) AS {TOTAL_TYPE})")
        )
    )


def duplicate_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record ids that occur more than once, as exact duplicates or conflicting versions."""
    return find_duplicate_ids(read_all_payments(spark, data_dir))


def suspected_double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return general payments that appear to be reported twice under different record ids."""
    return find_duplicate_payments(read_general_payments(spark, data_dir))
