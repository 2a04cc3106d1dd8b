"""Stateful streaming jobs over general payment records.

Corrections can arrive years late, so these jobs use no watermark and never drop late data.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from annals.datasets import GENERAL, SOURCE_FILE_COLUMN
from annals.functions.aggregates import exprs, total
from annals.functions.conversions import MONEY_TYPE
from annals.operators.frames import union_all
from annals.operators.skew import Lookup
from annals.releases.removals import get_notice_record_ids
from annals.runtime import task_count
from annals.sinks.change_log import BATCH_ID, ChangeLog, with_batch_id
from annals.sinks.table import Snapshot, Table
from annals.sources.records import add_payment_facts
from annals.streaming.job import StreamJob

_MATCH_COLUMNS = ("row_id", "record_id", "payer_id", "year", "amount")


class MonthlyTotals(StreamJob):
    """Maintains totals by payment month and nature of payment, with one state row per group."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = Snapshot(spark, f"{folder}/totals")

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        totals_df = (
            add_payment_facts(records_df)
            .groupBy(
                F.expr("trunc(payment_date, 'month') AS month"), "nature_of_payment"
            )
            .agg(
                F.expr("count(*) AS payments"),
                total("total_amount"),
                F.expr("max(amount) AS max_amount"),
            )
        )
        writer = totals_df.writeStream.outputMode("complete")
        return writer.foreachBatch(lambda batch_df, _: self._totals.replace(batch_df))

    def read(self) -> DataFrame:
        return self._totals.read()


class RecordDeduplicator(StreamJob):
    """Deduplicates by record id, keeping the row with the lowest ``row_id`` and counting occurrences.

    Uses an aggregation rather than ``dropDuplicates`` because an earlier row may arrive late, and because
    partial aggregation combines duplicates before the shuffle. Rows with a null record id are all kept.
    """

    large_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._survivors = ChangeLog(
            spark,
            f"{folder}/records",
            f"record_id string, lone_row bigint, row_id bigint, {SOURCE_FILE_COLUMN} string, "
            f"payer_id string, amount {MONEY_TYPE}, copies bigint",
            ["record_id", "lone_row"],
        )

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        first_row_sql = f"min(struct(row_id, file_name AS {SOURCE_FILE_COLUMN}, payer_id, amount)) AS first"
        deduplicated_df = (
            add_payment_facts(records_df)
            .groupBy(
                "record_id", F.expr("IF(record_id IS NULL, row_id, NULL) AS lone_row")
            )
            .agg(*exprs(first_row_sql, "count(*) AS copies"))
            .select("record_id", "lone_row", "first.*", "copies")
        )
        return deduplicated_df.writeStream.outputMode("update").foreachBatch(
            self._survivors.write
        )

    def read(self) -> DataFrame:
        return self._survivors.read().select(
            "row_id", "record_id", SOURCE_FILE_COLUMN, "payer_id", "amount", "copies"
        )


class RemovalMatcher(StreamJob):
    """Matches general payments to removal notices, regardless of which arrives first.

    Either side may arrive years after the other, so a stream-stream join would keep every payment in
    state indefinitely. Instead, both sides are appended to a table and each micro-batch is joined to
    the stored rows. A payment is matched exactly once, in the batch that completes the pair.
    Notices are counted at read time, since more can arrive after a match.

    ``arrivals`` is hash-partitioned by record id into ``buckets`` buckets, one per task by default; the first
    run fixes the bucket count. A batch reads notices only from the buckets it touches, and payments only
    from buckets with a new notice. Both tables can be compacted between runs.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        super().__init__(spark, folder)
        self.arrivals = Table(spark, f"{folder}/arrivals", ("event", "bucket"))
        self.matches = Table(spark, f"{folder}/matches", ("year",))
        self._buckets = self.arrivals.properties().get(
            "buckets", buckets or task_count(spark)
        )

    def writer(self, records_df: DataFrame, notices_df: DataFrame) -> DataStreamWriter:
        payments_df = add_payment_facts(records_df).selectExpr(
            *_MATCH_COLUMNS, "'payment' AS event"
        )
        notice_ids_df = get_notice_record_ids(notices_df, GENERAL.name).selectExpr(
            "record_id", "'notice' AS event"
        )
        events_df = union_all([payments_df, notice_ids_df]).filter(
            "record_id IS NOT NULL"
        )
        events_df = events_df.withColumn(
            "bucket", F.pmod(F.hash("record_id"), F.lit(self._buckets))
        )
        self.arrivals.grow_schema(
            with_batch_id(events_df, 0).schema, buckets=self._buckets
        )
        self.matches.grow_schema(events_df.select(*_MATCH_COLUMNS).schema)
        return events_df.writeStream.foreachBatch(self._match)

    def read(self) -> DataFrame:
        grouped_notices = self._stored("notice", range(self._buckets)).groupBy(
            "record_id"
        )
        notice_counts = Lookup(
            grouped_notices.agg(F.expr("count(*) AS notices")), ["record_id"]
        )
        return notice_counts.join(self.matches.read(), spread_by=["row_id"]).select(
            *_MATCH_COLUMNS, "notices"
        )

    def _stored(self, event_type: str, buckets: Iterable[int]) -> DataFrame:
        return self.arrivals.read((event_type, bucket) for bucket in buckets)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        def collect_buckets(df: DataFrame) -> list[int]:
            return [row.bucket for row in df.select("bucket").distinct().collect()]

        events_df = with_batch_id(batch_df, batch_id)
        self.arrivals.append_once(
            events_df.hint("rebalance", "event", "bucket"), self.id(), batch_id
        )
        grouped_notices = self._stored("notice", collect_buckets(batch_df)).groupBy(
            "record_id", "bucket"
        )
        removals = Lookup(
            grouped_notices.agg(F.min(BATCH_ID).alias("since")), ["record_id", "bucket"]
        )
        stored_df = self._stored(
            "payment",
            collect_buckets(removals.frame.filter(F.col("since") == batch_id)),
        )
        payments_df = stored_df.filter(F.col(BATCH_ID) < batch_id).unionByName(
            events_df.filter("event = 'payment'")
        )
        matches_df = removals.join(payments_df, spread_by=["row_id"]).filter(
            F.greatest("since", BATCH_ID) == batch_id
        )
        self.matches.append_once(
            matches_df.select(*_MATCH_COLUMNS).hint("rebalance", "year"),
            self.id(),
            batch_id,
        )
