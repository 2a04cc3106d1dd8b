"""Alerts when a person's general payments in a year first reach a reporting threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from annals.functions.aggregates import TOTAL_TYPE, exprs, total
from annals.operators.frames import union_all
from annals.operators.running import with_running_sums
from annals.runtime import checkpoint
from annals.sinks.change_log import BATCH_ID, ChangeLog, with_batch_id
from annals.sinks.table import Table
from annals.sources.records import add_payment_facts
from annals.streaming.job import StreamJob

_PERSON_YEAR_KEYS = ["profile_id", "year"]
_RUNNING_TOTAL_SCHEMA = f"profile_id string, year int, amount {TOTAL_TYPE}, payments bigint, peak {TOTAL_TYPE}"

# Row ids are unique, so each bucket holds at most 2^16 of a person's rows.
_ROW_BUCKET_SQL = "shiftright(row_id, 16)"


class ThresholdAlerts(StreamJob):
    """Maintains a running total per person and year, assuming rows arrive in ``row_id`` order.

    The first row that brings a total up to a threshold triggers an alert. Refunds can lower the total
    again, so the state also tracks the peak to prevent duplicate alerts.

    A stateful function would process all of a person's rows in one task. Instead, state is stored in a
    table, and each micro-batch extends it with running sums that spread skewed keys across tasks. A
    batch reads only the state table buckets that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Sequence[int] = (1000, 10_000, 100_000),
    ):
        super().__init__(spark, folder)
        self._standings = ChangeLog(
            spark,
            f"{folder}/standings",
            _RUNNING_TOTAL_SCHEMA,
            _PERSON_YEAR_KEYS,
            rows_per_bucket=1 << 20,
        )
        self._alerts = Table(spark, f"{folder}/alerts", (BATCH_ID,))
        self._thresholds = thresholds

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        payments_df = (
            add_payment_facts(records_df)
            .select(*_PERSON_YEAR_KEYS, "row_id", "amount")
            .dropna()
        )
        return payments_df.writeStream.foreachBatch(self._advance)

    def read(self) -> DataFrame:
        return self._alerts.read().drop(BATCH_ID)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = batch_df.selectExpr(
            *_PERSON_YEAR_KEYS,
            "row_id",
            f"CAST(amount AS {TOTAL_TYPE}) AS amount",
            "1L AS payments",
        )
        # State rows have a null row id, so they sort before the batch's rows and seed the running sums.
        state_df = self._standings.read(before=batch_id, among=batch_df)
        running_df = with_running_sums(
            union_all([payments_df, state_df]),
            _PERSON_YEAR_KEYS,
            "row_id",
            _ROW_BUCKET_SQL,
            ["amount", "payments"],
        )
        crossings_sql = ", ".join(
            f"""{threshold}, IF(max(peak) >= {threshold}, NULL,
                min(struct(row_id, running_amount, running_payments))
                FILTER (WHERE running_amount >= {threshold}))"""
            for threshold in self._thresholds
        )
        updated_state_df = checkpoint(
            running_df.groupBy(*_PERSON_YEAR_KEYS).agg(
                total("amount"),
                *exprs(
                    "sum(payments) AS payments",
                    f"CAST(max(greatest(peak, running_amount)) AS {TOTAL_TYPE}) AS peak",
                    f"map({crossings_sql}) AS crossings",
                ),
            )
        )
        alerts_df = (
            updated_state_df.selectExpr(
                *_PERSON_YEAR_KEYS, "explode(crossings) AS (threshold, first)"
            )
            .filter("first IS NOT NULL")
            .selectExpr(
                *_PERSON_YEAR_KEYS,
                "threshold",
                "first.row_id",
                f"CAST(first.running_amount AS {TOTAL_TYPE}) AS running_total",
                "first.running_payments AS payments_so_far",
            )
        )
        self._standings.write(updated_state_df.drop("crossings"), batch_id)
        self._alerts.overwrite(with_batch_id(alerts_df, batch_id))
