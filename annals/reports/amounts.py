"""Payment amount percentiles and outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from annals.functions.aggregates import TOTAL_TYPE
from annals.operators.running import exact_percentiles
from annals.operators.skew import Lookup
from annals.sources.records import read_general_payments

_PERCENTILES = {
    "min_amount": 0,
    **{f"p{p}": p for p in (25, 50, 75, 90, 99)},
    "max_amount": 100,
}
_PEER_GROUP_KEYS = ["nature_of_payment", "recipient_specialty"]


def amount_percentiles(payments: DataFrame) -> DataFrame:
    """Compute exact amount percentiles per year and nature of payment, without interpolation."""
    percentiles = exact_percentiles(
        payments, ["year", "nature_of_payment"], _PERCENTILES
    )
    return percentiles.withColumnRenamed("amounts", "payments")


def find_outliers(
    payments: DataFrame, min_peers: int = 20, iqr_factor: int = 10
) -> DataFrame:
    """Return payments more than ``iqr_factor`` interquartile ranges above their peer group's third quartile.

    A peer group is the positive payments with the same nature and specialty, across all years.
    """
    positive = payments.select(
        "row_id", "record_id", *_PEER_GROUP_KEYS, "amount"
    ).filter("amount > 0")
    thresholds = (
        exact_percentiles(positive, _PEER_GROUP_KEYS, {"q1": 25, "q3": 75})
        .filter(f"amounts >= {min_peers}")
        .selectExpr(
            *_PEER_GROUP_KEYS,
            "amounts AS peers",
            f"CAST(q3 + {iqr_factor} * (q3 - q1) AS {TOTAL_TYPE}) AS upper_fence",
        )
    )
    with_thresholds = Lookup(thresholds, _PEER_GROUP_KEYS, nulls_match=True).join(
        positive, spread_by=["row_id"]
    )
    return with_thresholds.filter("amount > upper_fence")


def payment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of general payment amounts by nature of payment and year."""
    return amount_percentiles(read_general_payments(spark, data_dir))


def payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unusually large general payments for their peer group, e.g. from a missing decimal point."""
    return find_outliers(read_general_payments(spark, data_dir))
