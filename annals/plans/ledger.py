"""Unified ledger of general payments, research payments and ownership interests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from annals.datasets import OWNERSHIP
from annals.functions.conversions import to_money
from annals.operators.frames import union_datasets
from annals.operators.skew import Lookup
from annals.runtime import new_shared_path
from annals.sinks.table import Table
from annals.sources.records import read_all_payments, profiles

_ENTRY_COLUMNS = (
    "row_id",
    "year",
    "record_id",
    "payer_id",
    "profile_id",
    "amount",
    "payment_date",
)


def ledger_table(spark: SparkSession, location: str) -> Table:
    """Return the ledger table, partitioned by dataset and year."""
    return Table(spark, location, ("dataset", "year"))


def ledger_entries(
    payments: Mapping[str, DataFrame], profiles_df: DataFrame
) -> DataFrame:
    """Build one ledger entry per record, enriched with the recipient's profile.

    Ownership interests use the amount invested. The profile's state takes precedence over the record's.
    """
    invested_amount = to_money("total_amount_invested_usdollars")
    payments_with_amount = {
        name: df.withColumn("amount", invested_amount) if name == OWNERSHIP.name else df
        for name, df in payments.items()
    }
    entries = union_datasets(payments_with_amount, *_ENTRY_COLUMNS, "recipient_state")
    lookup_df = profiles_df.selectExpr(
        "profile_id", "provider_number", "specialty", "state", "true AS listed"
    ).distinct()
    joined_df = Lookup(lookup_df, ["profile_id"]).join(
        entries, "left", spread_by=["row_id"]
    )
    return joined_df.selectExpr(
        "dataset",
        *_ENTRY_COLUMNS,
        "listed IS NOT NULL AS has_profile",
        "provider_number",
        "specialty",
        "upper(trim(coalesce(state, recipient_state))) AS state",
    )


def unified_payment_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all three datasets to one typed table with common columns and profile details."""
    entries = ledger_entries(
        read_all_payments(spark, data_dir), profiles(spark, data_dir)
    )
    ledger = ledger_table(spark, output or new_shared_path(spark, "ledger"))
    ledger.replace_all(entries)
    return ledger.read().select(*entries.columns)
