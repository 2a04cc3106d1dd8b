"""Reproducible stratified random sampling of payments for audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.operators.skew import Lookup
from annals.sources.records import read_general_payments

_STRATUM_COLUMNS = ["year", "nature_of_payment"]
_SLOT_BITS = 12


def draw_stratified_sample(
    payments: DataFrame, one_in_n: int = 100, min_rows: int = 5, seed: int = 0
) -> DataFrame:
    """Draw an exact-size sample stratified by year and nature of payment.

    Each stratum contributes ``max(ceil(size / one_in_n), min_rows)`` rows, capped at its size.
    Rows with the lowest hash of row ID and seed are selected, regardless of input order or
    partitioning. Hashes are first counted in 4,096 buckets per stratum. Only the lowest buckets
    are then sorted, each independently, so a large stratum is never shuffled to a single task.
    """
    hash_sql = f"xxhash64(row_id, {seed})"
    hashed_rows = payments.selectExpr(
        "row_id",
        "record_id",
        *_STRATUM_COLUMNS,
        "amount",
        f"{hash_sql} AS lot",
        f"shiftright({hash_sql}, {64 - _SLOT_BITS}) AS slot",
    )
    partition_sql = f"PARTITION BY {', '.join(_STRATUM_COLUMNS)}"
    sample_size_sql = f"least(greatest((stratum_rows + {one_in_n - 1}) DIV {one_in_n}, {min_rows}), stratum_rows)"
    selected_buckets = (
        hashed_rows.groupBy(*_STRATUM_COLUMNS, "slot")
        .agg(F.expr("count(*) AS held"))
        .selectExpr(
            *_STRATUM_COLUMNS,
            "slot",
            f"sum(held) OVER ({partition_sql} ORDER BY slot) - held AS drawn_before",
            f"sum(held) OVER ({partition_sql}) AS stratum_rows",
        )
        .withColumn("quota", F.expr(sample_size_sql))
        .filter("drawn_before < quota")
    )
    rank_sql = (
        f"drawn_before + row_number() OVER ({partition_sql}, slot ORDER BY lot, row_id)"
    )
    return (
        Lookup(selected_buckets, [*_STRATUM_COLUMNS, "slot"], nulls_match=True)
        .join(hashed_rows, spread_by=["row_id"])
        .withColumn("place", F.expr(rank_sql))
        .filter("place <= quota")
        .selectExpr(
            "row_id",
            "record_id",
            *_STRATUM_COLUMNS,
            "amount",
            "stratum_rows",
            "stratum_rows / quota AS weight",
        )
    )


def draw_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of general payments, stratified by year and nature of payment."""
    return draw_stratified_sample(read_general_payments(spark, data_dir))
