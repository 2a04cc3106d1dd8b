"""Reports on payments received by people and hospitals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import OWNERSHIP
from annals.functions.aggregates import TOTAL_TYPE, arg_max, exprs, total
from annals.operators.frames import union_datasets
from annals.operators.running import cumulative_distribution
from annals.sources.records import read_all_payments, read_general_payments, profiles


def aggregate_by_recipient_year(payments: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each dataset's row count and total, plus distinct payers, per recipient and year.

    The recipient is identified by ``profile_id``, falling back to ``hospital_id``.
    """
    with_hospital_id = {
        name: (
            df
            if "hospital_id" in df.columns
            else df.withColumn("hospital_id", F.lit(None))
        )
        for name, df in payments.items()
    }
    combined = union_datasets(
        with_hospital_id,
        "IF(profile_id IS NULL, 'hospital', 'person') AS recipient_kind",
        "coalesce(profile_id, hospital_id) AS recipient_id",
        "year",
        "payer_id",
        "amount",
    )
    agg_exprs = []
    for name in payments:
        total_column = f"{name}_value" if name == OWNERSHIP.name else f"{name}_total"
        agg_exprs.append(F.expr(f"count_if(dataset = '{name}') AS {name}_rows"))
        agg_exprs.append(total(total_column, where=f"dataset = '{name}'"))
    return (
        combined.filter("recipient_id IS NOT NULL")
        .groupBy("recipient_kind", "recipient_id", "year")
        .agg(*agg_exprs, F.expr("count(DISTINCT payer_id) AS payers"))
    )


def rank_top_recipients(
    payments: DataFrame, profile_rows: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest-paid people per specialty and year, each with their largest payer.

    Spark keeps only each task's top ``top_n`` rows per group before the ranking shuffle.
    """
    person_totals = (
        payments.dropna(subset=["profile_id", "year"])
        .groupBy("profile_id", "year", "payer_id")
        .agg(F.expr("count(*) AS payments"), total("paid"))
        .groupBy("profile_id", "year")
        .agg(
            F.expr("sum(payments) AS payments"),
            total("total_amount", "paid"),
            arg_max("main_payer_id", "payer_id", by="paid"),
        )
    )
    specialty_profiles = profile_rows.dropna(subset="specialty").select(
        "profile_id", "specialty", "last_name"
    )
    rank_window = "PARTITION BY year, specialty ORDER BY total_amount DESC, profile_id"
    ranked = person_totals.join(specialty_profiles.distinct(), "profile_id").selectExpr(
        "year",
        "specialty",
        f"row_number() OVER ({rank_window}) AS place",
        "profile_id",
        "last_name",
        "payments",
        "total_amount",
        "main_payer_id",
    )
    return ranked.filter(f"place <= {top_n}")


def compute_concentration(payments: DataFrame) -> DataFrame:
    """Compute the share paid to the top 1% and 10% of people, and the Gini coefficient, per year.

    Only positive totals are included. The sum of all pairwise differences is derived from the ranks:
    a total is added once for each smaller total and subtracted once for each greater one.
    """
    totals = _aggregate_by_person_year(payments).filter("total_amount > 0")
    num_greater_sql = "(whole_copies - running_copies)"
    num_smaller_sql = "(running_copies - copies)"

    def top_share_sql(percent: int) -> str:
        cutoff_rank_sql = f"(whole_copies * {percent} + 99) DIV 100"
        num_included_sql = (
            f"least(copies, greatest({cutoff_rank_sql} - {num_greater_sql}, 0))"
        )
        share_sql = (
            f"double(sum(total_amount * {num_included_sql})) / double(sum(money))"
        )
        return f"{share_sql} AS top_{percent}_percent_share"

    pairwise_diff_sql = f"double(sum(money * ({num_smaller_sql} - {num_greater_sql})))"
    return (
        cumulative_distribution(totals, ["year"], "total_amount")
        .groupBy("year")
        .agg(
            *exprs(
                "sum(copies) AS recipients",
                f"CAST(sum(money) AS {TOTAL_TYPE}) AS total_amount",
                top_share_sql(1),
                top_share_sql(10),
                f"{pairwise_diff_sql} / (sum(copies) * double(sum(money))) AS gini",
            )
        )
    )


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute yearly retention for cohorts of people grouped by the year they were first paid.

    ``unbroken`` counts those paid in every year since. Each window partition has one row per year.
    """
    person_window = "OVER (PARTITION BY profile_id ORDER BY year)"
    person_years = _aggregate_by_person_year(payments).selectExpr(
        f"min(year) {person_window} AS cohort_year",
        "year",
        "total_amount",
        f"row_number() {person_window} AS paid",
    )
    cohort_years = person_years.groupBy("cohort_year", "year").agg(
        *exprs(
            "count(*) AS active", "count_if(paid = year - cohort_year + 1) AS unbroken"
        ),
        total("total_amount", "total_amount"),
    )
    cohort_size_sql = "first(active) OVER (PARTITION BY cohort_year ORDER BY year)"
    return cohort_years.withColumn("cohort_size", F.expr(cohort_size_sql)).selectExpr(
        "cohort_year",
        "year",
        "cohort_size",
        "active",
        "unbroken",
        "active / cohort_size AS retention",
        "total_amount",
    )


def recipient_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise general payments, research payments and ownership interests per recipient and year."""
    return aggregate_by_recipient_year(read_all_payments(spark, data_dir))


def top_recipients_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten highest-paid people per specialty and year, with their main payer."""
    return rank_top_recipients(
        read_general_payments(spark, data_dir), profiles(spark, data_dir)
    )


def recipient_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of each year's general payments among individual recipients."""
    return compute_concentration(read_general_payments(spark, data_dir))


def recipient_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly retention and payment totals for each first-payment-year cohort."""
    return compute_cohort_retention(read_general_payments(spark, data_dir))


def _aggregate_by_person_year(payments: DataFrame) -> DataFrame:
    person_payments = payments.dropna(subset=["profile_id", "year"])
    return person_payments.groupBy("profile_id", "year").agg(total("total_amount"))
