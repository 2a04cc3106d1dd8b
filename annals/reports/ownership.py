"""Ownership stakes in payers, and payments from those payers to their owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import TOTAL_TYPE, total
from annals.functions.payments import PROFILE_IDS_SQL
from annals.operators.frames import union_datasets
from annals.sources.records import (
    read_general_payments,
    read_ownership_interests,
    read_research_payments,
)

_STAKE_YEAR_KEYS = ["profile_id", "payer_id", "year"]


def payments_to_owners(
    interests: DataFrame, general: DataFrame, research: DataFrame
) -> DataFrame:
    """Return each stake's yearly value with the payer's payments to its owner in that year.

    A research payment counts in full for its recipient and for each investigator. The three datasets
    are unioned and aggregated once, which avoids join fan-out from multiple ownership rows.
    """
    research_by_person = research.withColumn(
        "profile_id", F.expr(f"explode({PROFILE_IDS_SQL})")
    )
    combined = union_datasets(
        {"ownership": interests, "general": general, "research": research_by_person},
        *_STAKE_YEAR_KEYS,
        "amount",
    )
    agg_exprs = [total("ownership_value", where="dataset = 'ownership'")]
    for name in ("general", "research"):
        agg_exprs.append(F.expr(f"count_if(dataset = '{name}') AS {name}_rows"))
        agg_exprs.append(total(f"{name}_total", where=f"dataset = '{name}'"))
    return (
        combined.dropna(subset=_STAKE_YEAR_KEYS)
        .groupBy(*_STAKE_YEAR_KEYS)
        .agg(*agg_exprs, F.expr("bool_or(dataset = 'ownership') AS owns"))
        .filter("owns")
        .drop("owns")
    )


def stake_changes(interests: DataFrame) -> DataFrame:
    """Classify each stake per year as ``new``, ``held``, ``resumed``, or ``ended`` once it goes unreported.

    No ``ended`` row is emitted past the last year in the data. Each window partition contains one
    row per year for a single stake.
    """
    valid_interests = interests.dropna(subset=_STAKE_YEAR_KEYS)
    last_year = valid_interests.select(F.max("year")).scalar()
    stake_window = "OVER (PARTITION BY profile_id, payer_id ORDER BY year)"
    yearly_stakes = (
        valid_interests.groupBy(*_STAKE_YEAR_KEYS)
        .agg(total("value"))
        .selectExpr(
            "*",
            f"year - lag(year) {stake_window} AS gap_before",
            f"lead(year) {stake_window} - year AS gap_after",
            f"value - lag(value) {stake_window} AS change",
        )
        .withColumn("ends", F.expr("NOT gap_after <=> 1") & (F.col("year") < last_year))
    )
    with_end_rows = yearly_stakes.selectExpr(
        "*", "explode(IF(ends, array(false, true), array(false))) AS ended"
    )
    return with_end_rows.selectExpr(
        "profile_id",
        "payer_id",
        "year + int(ended) AS year",
        """CASE WHEN ended THEN 'ended' WHEN gap_before IS NULL THEN 'new'
                WHEN gap_before = 1 THEN 'held' ELSE 'resumed' END AS status""",
        f"CAST(IF(ended, 0, value) AS {TOTAL_TYPE}) AS value",
        f"""CAST(CASE WHEN ended THEN -value WHEN gap_before = 1 THEN change END AS {TOTAL_TYPE})
            AS value_change""",
    )


def owner_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments from companies to people who held a stake in them in the same year."""
    return payments_to_owners(
        read_ownership_interests(spark, data_dir),
        read_general_payments(spark, data_dir),
        read_research_payments(spark, data_dir),
    )


def ownership_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year changes in each person's stake in a company."""
    return stake_changes(read_ownership_interests(spark, data_dir))
