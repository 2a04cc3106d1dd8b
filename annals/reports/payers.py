"""Yearly and daily general spending by payer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import TOTAL_TYPE, exprs, total
from annals.operators.running import cumulative_distribution
from annals.operators.skew import salted_join
from annals.runtime import checkpoint
from annals.sources.records import read_general_payments


def aggregate_by_payer_year(payments: DataFrame) -> DataFrame:
    """Compute the payment count, total amount and distinct recipient count per payer and year."""
    return payments.groupBy("payer_id", "year").agg(
        F.expr("count(*) AS payments"),
        total("total_amount"),
        F.expr("count(DISTINCT profile_id) AS recipients"),
    )


def rank_payers(payments: DataFrame) -> DataFrame:
    """Return yearly payer totals with rank, share of the year's spend and year-over-year growth."""
    totals = checkpoint(
        aggregate_by_payer_year(payments.dropna(subset=["payer_id", "year"]))
    )
    ranks = cumulative_distribution(totals, ["year"], "total_amount").selectExpr(
        "year",
        "total_amount",
        "CAST(whole_copies - running_copies + 1 AS int) AS spend_rank",
        "IF(whole_money > 0, double(total_amount) / double(whole_money), NULL) AS share",
    )
    previous_year_window = (
        "PARTITION BY payer_id ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    growth_sql = "double(total_amount - previous_total) / double(previous_total)"
    return (
        salted_join(totals, ranks, ["year", "total_amount"], spread_by=["payer_id"])
        .select(*totals.columns, "spend_rank", "share")
        .withColumn(
            "previous_total", F.expr(f"max(total_amount) OVER ({previous_year_window})")
        )
        .withColumn("growth", F.expr(f"IF(previous_total > 0, {growth_sql}, NULL)"))
    )


def rolling_spend(payments: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute daily spend per payer, with a rolling payment count, total and distinct recipient count.

    Uses running sums of deltas instead of materialising each trailing window. A day's payments are
    added on that day and subtracted ``window_days`` later, and a recipient is added or subtracted only
    across a gap of at least that length. The exact distinct count therefore costs two rows per
    recipient and day, and each payer's window partition has one row per day.
    """
    recipient_days = (
        payments.dropna(subset=["payer_id", "payment_date"])
        .groupBy("payer_id", "profile_id", F.expr("unix_date(payment_date) AS day"))
        .agg(F.expr("count(*) AS payments"), total("amount"))
    )
    pair_window = "OVER (PARTITION BY payer_id, profile_id ORDER BY day)"
    flagged_days = recipient_days.selectExpr(
        "*",
        f"profile_id IS NOT NULL AND (day - lag(day) {pair_window} < {window_days}) IS NOT TRUE AS enters",
        f"profile_id IS NOT NULL AND (lead(day) {pair_window} - day < {window_days}) IS NOT TRUE AS leaves",
    )
    events = flagged_days.selectExpr(
        "payer_id",
        "payments",
        "amount",
        f"stack(2, day, 1, int(enters), day + {window_days}, -1, int(leaves)) AS (event_day, sign, people)",
    )
    daily_deltas = events.groupBy("payer_id", "event_day").agg(
        F.expr("sum(IF(sign = 1, payments, 0)) AS day_payments"),
        total("day_total", where="sign = 1"),
        *exprs(
            "sum(sign * payments) AS payments",
            "sum(IF(sign = 1, amount, -amount)) AS amount",
            "sum(sign * people) AS people",
        ),
    )
    cumulative_window = (
        "OVER (PARTITION BY payer_id ORDER BY event_day ROWS UNBOUNDED PRECEDING)"
    )
    rolling_totals = daily_deltas.selectExpr(
        "payer_id",
        "date_from_unix_date(event_day) AS payment_date",
        "day_payments",
        "day_total",
        f"sum(payments) {cumulative_window} AS window_payments",
        f"CAST(sum(amount) {cumulative_window} AS {TOTAL_TYPE}) AS window_total",
        f"sum(people) {cumulative_window} AS window_recipients",
    )
    return rolling_totals.filter("day_payments > 0")


def payer_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payers by yearly general spending, with market share and growth."""
    return rank_payers(read_general_payments(spark, data_dir))


def rolling_payer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payer's daily general spending, with its trailing 90-day total and distinct recipients."""
    return rolling_spend(read_general_payments(spark, data_dir))
