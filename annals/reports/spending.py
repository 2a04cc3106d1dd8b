"""General spending by state, nature of payment and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs, total
from annals.functions.payments import DISPUTED_SQL, PRODUCTS_SQL, STATE_SQL
from annals.operators.allocation import attribute_payments, attributed_totals
from annals.sources.records import read_general_payments

_ROLLUP_COLUMNS = ("year", "state", "nature_of_payment")


def state_rollup(payments: DataFrame) -> DataFrame:
    """Roll up totals by year, state and nature (``level`` 3), with subtotals and a grand total (0).

    Rows are pre-aggregated per person, so the four rollup levels do not multiply the raw rows.
    """
    person_totals = (
        payments.withColumn("state", F.expr(STATE_SQL))
        .groupBy(*_ROLLUP_COLUMNS, "profile_id")
        .agg(
            *exprs(
                "count(*) AS payments",
                "sum(amount) AS amount",
                f"count_if({DISPUTED_SQL}) AS disputed",
            )
        )
    )
    # A rollup of empty input has no grand total, so add a row of zeros to guarantee one.
    zero_row = payments.sparkSession.range(1).selectExpr(
        "0L AS payments", "0L AS disputed"
    )
    level_sql = " - ".join(
        [
            str(len(_ROLLUP_COLUMNS)),
            *(f"grouping({column})" for column in _ROLLUP_COLUMNS),
        ]
    )
    metric_columns = ["payments", "total_amount", "recipients", "disputed"]
    return (
        person_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            *exprs(f"CAST({level_sql} AS int) AS level", "sum(payments) AS payments"),
            total("total_amount"),
            *exprs(
                "count(DISTINCT profile_id) AS recipients", "sum(disputed) AS disputed"
            ),
        )
        .select("level", *_ROLLUP_COLUMNS, *metric_columns)
        .filter("level = 0 OR payments > 0")
    )


def spend_by_product(payments: DataFrame) -> DataFrame:
    """Aggregate payments per year and listed product. Payments with no product are grouped under null."""
    return (
        attribute_payments(payments, PRODUCTS_SQL, "product")
        .groupBy("year", "product")
        .agg(
            *exprs("count(*) AS payments", "count(DISTINCT profile_id) AS recipients"),
            *attributed_totals(),
        )
    )


def state_nature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report general payments by year, state and nature, with subtotals and dispute counts."""
    return state_rollup(read_general_payments(spark, data_dir))


def product_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report general spending attributed to the products listed on each payment."""
    return spend_by_product(read_general_payments(spark, data_dir))
