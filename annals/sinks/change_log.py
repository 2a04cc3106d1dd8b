"""A keyed table for streaming jobs, where each micro-batch writes only its changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.operators.skew import Lookup
from annals.runtime import local_frame
from annals.sinks.table import Table

BATCH_ID = "batch_id"

_SLOT = "slot"
_BUCKET = "bucket"


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Mark rows with their micro-batch. A table partitioned by it takes a replay without doubling."""
    return df.withColumn(BATCH_ID, F.expr(f"{batch_id}L"))


class ChangeLog:
    """A merge-on-read table: each batch writes its own partition, and reads return the latest row per key.

    Every ``compact_every``-th batch writes a full snapshot, which reads start from. The partitions form a ring
    buffer of ``2 * compact_every`` slots, so a batch only overwrites data that no reader or replay still needs.
    The stream can stop at any point without data loss, and read, write and storage costs do not grow with its age.

    With ``rows_per_bucket``, rows are hashed by key into buckets of roughly that size, so key lookups read only
    the matching buckets. This counts each batch before writing it, so the input should be materialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
        rows_per_bucket: int | None = None,
    ):
        self._table = Table(
            spark, location, (_SLOT, _BUCKET) if rows_per_bucket else (_SLOT,)
        )
        self._schema = schema
        self._keys = list(keys)
        self._compact_every = compact_every
        self._rows_per_bucket = rows_per_bucket

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, which must have at most one row per key. Call this for every batch."""
        df = versions_df = with_batch_id(changes_df, batch_id)
        if batch_id % self._compact_every == 0 and (
            previous_batch_ids := self._batches(before=batch_id)
        ):
            versions_df = df.unionByName(self._rows(previous_batch_ids))
            df = with_batch_id(self._newest(versions_df), batch_id)
        slot = self._slot(batch_id)
        df = df.withColumn(_SLOT, F.lit(slot))
        if not self._rows_per_bucket:
            self._table.overwrite(df)
            return
        # A slot's bucket count never decreases, so each write replaces all buckets left by earlier writes.
        bucket_counts = self._bucket_counts()
        bucket_counts[slot] = max(
            bucket_counts[slot],
            1 << (versions_df.count() // self._rows_per_bucket).bit_length(),
        )
        df = df.withColumn(_BUCKET, self._bucket(bucket_counts[slot]))
        self._table.grow_schema(df.schema, buckets=bucket_counts)
        self._table.replace(
            df.hint("rebalance", _BUCKET),
            [(slot, bucket) for bucket in range(bucket_counts[slot])],
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally using only batches earlier than ``before``.

        ``among`` holds the keys to read. Other keys are filtered out before deduplication.
        """
        batch_ids = self._batches(before)
        if not batch_ids:
            return local_frame(self._table.spark, [], self._schema)
        if among is None:
            df = self._rows(batch_ids)
        else:
            key_lookup = Lookup(among.select(*self._keys).distinct(), self._keys)
            df = key_lookup.join(self._rows(batch_ids, key_lookup.frame), "semi")
        return (df if len(batch_ids) == 1 else self._newest(df)).drop(BATCH_ID)

    def _slot(self, batch_id: int) -> int:
        return batch_id % (2 * self._compact_every)

    def _batches(self, before: int | None) -> range:
        """Return the batch IDs from the last compaction up to, but excluding, ``before``."""
        if not self._table.exists():
            return range(0)
        if before is None:
            before = (
                self._table.read()
                .selectExpr(f"coalesce(max({BATCH_ID}) + 1, 0)")
                .first()[0]
            )
        return range(
            max(before - 1, 0) // self._compact_every * self._compact_every, before
        )

    def _bucket_counts(self) -> list[int]:
        """Return each slot's bucket count. Counts are powers of two, so finer buckets map to coarser ones by modulo."""
        return self._table.properties().get("buckets", [1] * (2 * self._compact_every))

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.hash(*(F.col(key).cast("string") for key in self._keys)),
            F.lit(num_buckets),
        )

    def _rows(self, batch_ids: range, keys: DataFrame | None = None) -> DataFrame:
        """Read the given batches, filtering by batch ID because an empty batch leaves stale rows in its slot."""
        partitions = list(zip(map(self._slot, batch_ids)))
        if self._rows_per_bucket:
            max_buckets = max(bucket_counts := self._bucket_counts())
            bucket_ids = (
                zip(range(max_buckets))
                if keys is None
                else keys.select(self._bucket(max_buckets)).distinct().collect()
            )
            partitions = [
                (slot, bucket % bucket_counts[slot])
                for (bucket,) in bucket_ids
                for (slot,) in partitions
            ]
        stored_df = self._table.read(partitions)
        return stored_df.filter(
            F.col(BATCH_ID).between(batch_ids[0], batch_ids[-1])
        ).drop(*self._table.partition_by)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY {BATCH_ID} DESC)"
        return (
            df.withColumn("_age", F.expr(row_number_sql))
            .filter("_age = 1")
            .drop("_age")
        )
