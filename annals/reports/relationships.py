"""Payer-recipient relationships over time, and recipient overlap between payers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs, total
from annals.functions.payments import INVESTIGATORS_SQL
from annals.operators.overlap import find_overlapping_sets
from annals.sources.records import read_general_payments, read_research_payments

_PAIR_KEYS = ["payer_id", "profile_id"]


def sessionize_payments(payments: DataFrame, max_gap_days: int = 365) -> DataFrame:
    """Group payments per payer and person into sessions, split at gaps longer than ``max_gap_days``."""
    pair_window = "OVER (PARTITION BY payer_id, profile_id ORDER BY payment_date)"
    gap_sql = f"datediff(payment_date, lag(payment_date) {pair_window})"
    return (
        _aggregate_by_pair_day(payments)
        .withColumn("starts", F.expr(f"({gap_sql} <= {max_gap_days}) IS NOT TRUE"))
        .withColumn("spell", F.expr(f"CAST(count_if(starts) {pair_window} AS int)"))
        .groupBy(*_PAIR_KEYS, "spell")
        .agg(
            *exprs(
                "min(payment_date) AS first_date",
                "max(payment_date) AS last_date",
                "sum(payments) AS payments",
            ),
            total("total_amount"),
        )
    )


def compare_around_first_research(
    research: DataFrame, general: DataFrame, window_days: int = 365
) -> DataFrame:
    """Compare general payments before and after each payer's first research payment for an investigator.

    The day of the first research payment is included in the "after" period.
    """
    first_research_dates = (
        research.dropna(subset=["payer_id", "payment_date"])
        .selectExpr(
            "payer_id", f"explode({INVESTIGATORS_SQL}) AS profile_id", "payment_date"
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.expr("min(payment_date) AS first_research_date"))
    )
    before_sql = f"offset BETWEEN -{window_days} AND -1"
    after_sql = f"offset BETWEEN 0 AND {window_days - 1}"
    return (
        first_research_dates.join(_aggregate_by_pair_day(general), _PAIR_KEYS, "left")
        .withColumn("offset", F.expr("datediff(payment_date, first_research_date)"))
        .groupBy(*_PAIR_KEYS, "first_research_date")
        .agg(
            F.expr(f"sum(IF({before_sql}, payments, 0)) AS rows_before"),
            total("total_before", where=before_sql),
            F.expr(f"sum(IF({after_sql}, payments, 0)) AS rows_after"),
            total("total_after", where=after_sql),
            F.expr("max(payment_date) FILTER (WHERE offset < 0) AS last_general_date"),
        )
    )


def shared_recipients(payments: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return payer pairs with at least ``min_shared`` recipients in common, and their Jaccard index."""
    payer_recipients = payments.dropna(subset=_PAIR_KEYS).selectExpr(
        "payer_id AS holder", "profile_id AS item"
    )
    return find_overlapping_sets(payer_recipients, min_shared).selectExpr(
        "holder_a AS payer_a",
        "holder_b AS payer_b",
        "shared",
        "size_a AS recipients_a",
        "size_b AS recipients_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def payment_relationship_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions of continuous payment activity (spells) for each payer and person."""
    return sessionize_payments(read_general_payments(spark, data_dir))


def payments_around_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report general payments to investigators in the year before and after a payer first funds them."""
    research = read_research_payments(spark, data_dir)
    general = read_general_payments(spark, data_dir)
    return compare_around_first_research(research, general)


def payer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of payers with overlapping recipients."""
    return shared_recipients(read_general_payments(spark, data_dir))


def _aggregate_by_pair_day(payments: DataFrame) -> DataFrame:
    """Aggregate by payer, person and day, so even a heavily skewed pair has at most one row per day."""
    return (
        payments.dropna(subset=[*_PAIR_KEYS, "payment_date"])
        .groupBy(*_PAIR_KEYS, "payment_date")
        .agg(*exprs("count(*) AS payments", "sum(amount) AS amount"))
    )
