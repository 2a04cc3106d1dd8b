"""A table of the latest version of each general record, upserted from each release."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import GENERAL, SOURCE_FILE_COLUMN
from annals.functions.aggregates import exprs
from annals.functions.conversions import quoted
from annals.operators.skew import Lookup
from annals.releases.removals import get_notice_record_ids
from annals.runtime import run_concurrently, new_shared_path
from annals.sinks.hadoop import Folder
from annals.sinks.table import Table
from annals.sources.records import (
    read_general_payments,
    read_prior_payments,
    read_removal_notices,
)

_BUCKETS = "_buckets"
_VERSION = "struct(release_date, precedence, row_id)"


class CurrentRecordStore:
    """Stores records in ``<location>/records`` and rows without an id in ``<location>/without_id``.

    Records are hash-partitioned into buckets by id, and only buckets with changed rows are rewritten.
    The first merge derives the bucket count from ``rows_per_bucket`` and persists it.
    """

    def __init__(
        self, spark: SparkSession, location: str, rows_per_bucket: int = 1_000_000
    ):
        self.records = Table(spark, f"{location}/records", ("bucket",))
        self.without_id = Table(
            spark, f"{location}/without_id", ("precedence", SOURCE_FILE_COLUMN)
        )
        self._folder = Folder(spark, location)
        self._rows_per_bucket = rows_per_bucket

    def merge(self, payments: DataFrame, precedence: int = 0) -> None:
        """Upsert ``payments`` by record id, keeping stored records that are absent from the input.

        The version with the latest release is kept, with ties broken by highest ``precedence``
        and then highest ``row_id``. This is a total ordering, so merges are order-independent
        and idempotent.
        """
        incoming = payments.withColumnRenamed("file_name", SOURCE_FILE_COLUMN)
        incoming = incoming.withColumn("precedence", F.lit(precedence))
        writes = [
            lambda: self._merge_keyed(incoming.filter("record_id IS NOT NULL")),
            lambda: self.without_id.overwrite(incoming.filter("record_id IS NULL")),
        ]
        run_concurrently(payments.sparkSession, lambda write: write(), writes)

    def delete(self, record_ids: DataFrame) -> None:
        """Delete the records whose ``record_id`` is in ``record_ids``."""
        id_lookup = Lookup(record_ids.select("record_id").distinct(), ["record_id"])
        stored = self._stored(self._buckets_of(record_ids))
        if buckets := self._buckets_of(
            id_lookup.join(stored.select("record_id"), "semi")
        ):
            self.records.replace(
                id_lookup.join(self._stored(buckets), "anti", ["record_id"]),
                zip(buckets),
            )

    def read(self) -> DataFrame:
        return self.records.read().drop("bucket")

    def _merge_keyed(self, incoming: DataFrame) -> None:
        if not self._folder.exists(_BUCKETS):
            self._folder.create_text(
                _BUCKETS, str(incoming.count() // self._rows_per_bucket + 1)
            )
        versions = incoming.withColumn("first_release", F.col("release_date"))
        if self.records.exists():
            buckets = self._buckets_of(self._changing(versions))
            stored = self._stored(buckets).drop("bucket")
            versions = stored.unionByName(
                versions.filter(self._bucket().isin(buckets)), allowMissingColumns=True
            )
        value_columns = [
            quoted(c)
            for c in versions.columns
            if c not in ("record_id", "first_release")
        ]
        latest_version_sql = f"max_by(struct({', '.join(value_columns)}), {_VERSION})"
        merged = versions.groupBy("record_id").agg(
            *exprs(
                f"{latest_version_sql} AS survivor",
                "min(first_release) AS first_release",
            )
        )
        flattened = merged.selectExpr("record_id", "survivor.*", "first_release")
        self.records.overwrite(
            flattened.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        )

    def _changing(self, versions: DataFrame) -> DataFrame:
        """Return ids that are new or have a later version or earlier first release. Reads only five columns."""
        incoming = versions.groupBy("record_id").agg(
            *exprs(f"max({_VERSION}) AS best", "min(first_release) AS first")
        )
        stored = self._stored(self._buckets_of(versions)).selectExpr(
            "record_id", f"{_VERSION} AS held", "first_release"
        )
        return incoming.join(stored, "record_id", "left").filter(
            "held IS NULL OR best > held OR NOT least(first, first_release) <=> first_release"
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash("record_id"), F.lit(int(self._folder.read_text(_BUCKETS))))

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return [row[0] for row in df.select(self._bucket()).distinct().collect()]

    def _stored(self, buckets: list[int]) -> DataFrame:
        return self.records.read(zip(buckets))


def upsert_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the prior and current releases, then delete records that have a removal notice."""
    store = CurrentRecordStore(spark, output or new_shared_path(spark, "current"))
    store.merge(read_prior_payments(spark, data_dir), precedence=0)
    store.merge(read_general_payments(spark, data_dir), precedence=1)
    store.delete(
        get_notice_record_ids(read_removal_notices(spark, data_dir), GENERAL.name)
    )
    return store.read().select(
        "record_id",
        SOURCE_FILE_COLUMN,
        "payer_id",
        "profile_id",
        "amount",
        "payment_date",
        "first_release",
    )
