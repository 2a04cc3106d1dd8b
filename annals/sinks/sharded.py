"""A table loaded from many landing roots and overwritten by root and period."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import PERIOD_COLUMN, ROOT_GROUP_COLUMN, SOURCE_ROOT_COLUMN
from annals.functions.conversions import quoted
from annals.operators.frames import union_all
from annals.runtime import local_frame
from annals.sinks.table import Table

_GROUP_BITS = 8

# The (period, root ID) pair covered by one source file.
Shard = tuple[date, int]


def root_group_sql(root_id: str) -> str:
    """Build a SQL expression for the root group: 256 consecutive root IDs that share a partition."""
    return f"shiftright({root_id}, {_GROUP_BITS})"


class ShardedTable:
    """A table with a ``src_root_id`` column, partitioned by period and root group.

    Partitioning by root and period would create millions of small files and commit them one at a time.
    Instead, a write rewrites the partitions containing its roots and preserves the other roots' rows.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, location, (PERIOD_COLUMN, ROOT_GROUP_COLUMN))

    def read(self, shards: Collection[Shard] | None = None) -> DataFrame:
        """Read the whole table, or read the given shards by listing only their partitions."""
        return (
            self.table.read()
            if shards is None
            else self._in_partitions_of(shards, "semi")
        ).drop(ROOT_GROUP_COLUMN)

    @staticmethod
    def filed(rows: DataFrame) -> DataFrame:
        """Add the root group partition column."""
        return rows.withColumn(
            ROOT_GROUP_COLUMN, F.expr(root_group_sql(SOURCE_ROOT_COLUMN))
        )

    def replace(
        self, rows: DataFrame, shards: Collection[Shard], gather: bool = False
    ) -> None:
        """Replace the contents of the given shards with ``rows``.

        With ``gather``, rows are rebalanced into well-sized files. The shuffle is worthwhile for small sources.
        """
        rows = self.filed(rows)
        if shards and self.table.schema():
            other_shards_df = self._in_partitions_of(shards, "anti")
            # This check scans only one column and avoids reading the existing rows on a full reload.
            if not other_shards_df.isEmpty():
                rows = union_all([rows, other_shards_df])
        self.table.replace(
            (
                rows.hint("rebalance", PERIOD_COLUMN, ROOT_GROUP_COLUMN)
                if gather
                else rows
            ),
            _shards_to_partitions(shards),
        )

    def _in_partitions_of(self, shards: Collection[Shard], join_type: str) -> DataFrame:
        """Read the shards' partitions, keeping rows of those shards (semi join) or of the others (anti join)."""
        rows = self.table.read(_shards_to_partitions(shards))
        shards_df = local_frame(
            self.table.spark,
            shards,
            f"{PERIOD_COLUMN} date, {SOURCE_ROOT_COLUMN} bigint",
        )
        return rows.join(
            shards_df, [PERIOD_COLUMN, SOURCE_ROOT_COLUMN], join_type
        ).select(*map(quoted, rows.columns))


def _shards_to_partitions(shards: Collection[Shard]) -> set[tuple[date, int]]:
    return {(period, root_id >> _GROUP_BITS) for period, root_id in shards}
