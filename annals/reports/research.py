"""Research funding by investigator and by study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import INVESTIGATOR_COLUMNS
from annals.functions.aggregates import arg_max, exprs, total
from annals.functions.payments import INVESTIGATORS_SQL
from annals.operators.allocation import attribute_payments, attributed_totals
from annals.sources.records import read_research_payments

# Expressions whose distinct values are counted per study, keyed by output column name.
_DISTINCT_COUNT_EXPRS = {
    "years": ["string(year)"],
    "payers": ["payer_id"],
    "hospitals": ["hospital_id"],
    "investigators": INVESTIGATOR_COLUMNS,
}


def funding_by_investigator(research: DataFrame) -> DataFrame:
    """Aggregate research payments per listed investigator and year, regardless of the recipient."""
    return (
        attribute_payments(research, INVESTIGATORS_SQL, "profile_id")
        .filter("profile_id IS NOT NULL")
        .groupBy("profile_id", "year")
        .agg(
            *exprs(
                "count(*) AS payments",
                "count(DISTINCT study_id) AS studies",
                "count(DISTINCT payer_id) AS payers",
            ),
            *attributed_totals(),
        )
    )


def funding_by_study(research: DataFrame) -> DataFrame:
    """Summarise each study with its most frequent name, funding, date range and distinct counts.

    Rows are unpivoted into (kind, value) pairs, so one scan and two aggregations give the name and
    the distinct counts of years, payers, hospitals and investigators. Each input row produces exactly
    one ``name`` pair, so amounts are summed over those pairs only.
    """
    stack_args = ["'name', nullif(trim(study_name), '')"]
    stack_args += [
        f"'{kind}', {value}"
        for kind, values in _DISTINCT_COUNT_EXPRS.items()
        for value in values
    ]
    value_counts = (
        research.filter("study_id IS NOT NULL")
        .selectExpr(
            "study_id",
            "amount",
            "payment_date",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (kind, value)",
        )
        .groupBy("study_id", "kind", "value")
        .agg(
            *exprs(
                "count(*) AS found",
                "sum(amount) AS amount",
                "min(payment_date) AS first_date",
                "max(payment_date) AS last_date",
            )
        )
    )
    return value_counts.groupBy("study_id").agg(
        arg_max("study_name", "value", by="found", where="kind = 'name'"),
        F.expr("sum(found) FILTER (WHERE kind = 'name') AS payments"),
        total("total_amount", where="kind = 'name'"),
        *exprs("min(first_date) AS first_date", "max(last_date) AS last_date"),
        *exprs(
            *(
                f"count(value) FILTER (WHERE kind = '{kind}') AS {kind}"
                for kind in _DISTINCT_COUNT_EXPRS
            )
        ),
    )


def investigator_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly research payments attributed to the investigators they list."""
    return funding_by_investigator(read_research_payments(spark, data_dir))


def study_funding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study's name, funding, duration, sites and investigators across all yearly files."""
    return funding_by_study(read_research_payments(spark, data_dir))
