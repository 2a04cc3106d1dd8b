"""Joins and repartitioning for skewed data, where a single key or row accounts for much of the work."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.runtime import checkpoint_with_metrics, task_count

MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_TASK = 500_000

_MAX_HOT_KEYS = 10_000
_SALTS_PER_TASK = 4


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that each account for at least half of an average task's rows.

    Uses a fixed-size sketch built in one pass over the key columns. False positives and false
    negatives only affect performance; they never change the result of a join.
    """
    top_k = min(2 * task_count(rows.sparkSession), _MAX_HOT_KEYS)
    sketch_sql = f"approx_top_k({_hash_sql(keys)}, {top_k}, {max(16 * top_k, 1024)})"
    key_counts, row_count = rows.selectExpr(sketch_sql, "count(*)").first()
    return sorted(key for key, count in key_counts if count * top_k >= row_count)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("*",),
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting the hot keys of ``rows`` to distribute them across tasks.

    Rows with a hot key are salted by a hash of ``spread_by``, and only the lookup rows for hot keys
    are replicated. The salt is deterministic, so a retried task partitions its rows identically.
    Nothing is broadcast unless Spark itself finds the lookup small enough.

    ``how`` must be inner, left, semi or anti. Pass ``hot`` to reuse a result of ``find_hot_keys``.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    join_keys = [*keys, "_salt"] if hot else list(keys)
    salted_df = _add_salt(rows, keys, hot, spread_by)
    replicated_df = _replicate_hot_keys(lookup, keys, hot)
    return salted_df.join(replicated_df, join_keys, how).drop("_salt")


class Lookup:
    """A lookup table that is materialized and measured up front to choose a join strategy.

    Spark cannot tell in advance that an aggregate of a huge table is small, and would shuffle the other
    side of the join before finding out. A lookup of at most ``MAX_BROADCAST_BYTES`` is broadcast unless
    broadcasts are disabled for the session. Otherwise, the join falls back to ``salted_join``.

    Set ``nulls_match`` for a null-safe join.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], nulls_match: bool = False):
        self._packed = F.struct(*keys) if nulls_match else None
        self._keys = ["_key"] if nulls_match else list(keys)
        if nulls_match:
            df = df.withColumn("_key", self._packed).drop(*keys)
        row_bytes = f"{8 * len(df.columns)} + octet_length(string(struct({', '.join(df.columns)})))"
        self.frame, metrics = checkpoint_with_metrics(df, size=f"sum({row_bytes})")
        self.is_empty = not metrics.get("size")
        broadcast_threshold = df.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        self._small = (
            metrics.get("size") or 0
        ) <= MAX_BROADCAST_BYTES and not broadcast_threshold.startswith("-")

    def join(
        self, rows: DataFrame, how: str = "inner", spread_by: Sequence[str] = ("*",)
    ) -> DataFrame:
        if self._packed is not None:
            rows = rows.withColumn("_key", self._packed)
        if self._small:
            return rows.join(F.broadcast(self.frame), self._keys, how).drop("_key")
        return salted_join(rows, self.frame, self._keys, how, spread_by=spread_by).drop(
            "_key"
        )


class CachedSaltedJoin:
    """A ``salted_join`` for iterative jobs that salts, shuffles and sorts the left side only once.

    Caching preserves lineage, so partitions lost with an executor can be recomputed.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], hot: Sequence[int]):
        self._keys, self._hot = keys, hot
        self._on = [*keys, "_salt"] if hot else list(keys)
        repartitioned_df = _add_salt(rows, keys, hot, ["*"]).repartition(*self._on)
        self._rows = repartitioned_df.sortWithinPartitions(*self._on).persist()

    def join(self, lookup: DataFrame) -> DataFrame:
        replicated_df = _replicate_hot_keys(lookup, self._keys, self._hot)
        return self._rows.join(replicated_df, self._on).drop("_salt")

    def release(self) -> None:
        self._rows.unpersist()


def repartition_by_key(
    rows: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions that none greatly exceeds ``ROWS_PER_TASK`` rows.

    This bounds the data each task sorts or groups, regardless of input size, input splits or shuffle partition
    settings. Rows with hot keys are first pre-aggregated by ``combine``, which must preserve the columns.
    """
    num_partitions = max(
        task_count(rows.sparkSession), rows.count() // ROWS_PER_TASK + 1
    )
    if hot := find_hot_keys(rows, keys):
        rows = rows.filter(f"NOT {_is_hot_key_sql(keys, hot)}").unionByName(
            combine(rows.filter(_is_hot_key_sql(keys, hot)))
        )
    return rows.repartition(num_partitions, *keys)


def repartition_by_size(
    rows: DataFrame, size: str, keys: Sequence[str], total: int, largest: int
) -> DataFrame:
    """Balance work items, such as files, across tasks by ``size``, given its sum and maximum.

    Hash partitioning alone could put two very large items in one task. Instead, any item larger than a quarter
    of the average task load gets a dedicated task, and these are scheduled first, largest to smallest. There are
    at most four times as many such items as regular tasks. The rest are hash-partitioned by ``keys``.
    """
    num_tasks = task_count(rows.sparkSession)
    limit = total // (_SALTS_PER_TASK * num_tasks)
    id_sql = f"pmod({_hash_sql(keys)}, {num_tasks})"
    if largest > limit:
        large_rows = sorted(
            rows.filter(f"{size} > {limit}")
            .selectExpr(size, _hash_sql(keys))
            .collect(),
            reverse=True,
        )
        hashes = ", ".join(f"{key}L" for _, key in large_rows)
        id_sql = f"IF({size} > {limit}, array_position(array({hashes}), {_hash_sql(keys)}) - 1, {len(large_rows)} + {id_sql})"
        num_tasks += len(large_rows)
    return rows.repartitionById(num_tasks, F.expr(f"int({id_sql})"))


def _add_salt(
    rows: DataFrame, keys: Sequence[str], hot: Sequence[int], spread_by: Sequence[str]
) -> DataFrame:
    if not hot:
        return rows
    salt_sql = f"pmod({_hash_sql(spread_by)}, {_num_salts(rows)})"
    return rows.selectExpr(
        "*", f"IF({_is_hot_key_sql(keys, hot)}, {salt_sql}, 0) AS _salt"
    )


def _replicate_hot_keys(
    lookup: DataFrame, keys: Sequence[str], hot: Sequence[int]
) -> DataFrame:
    if not hot:
        return lookup
    max_salt_sql = f"IF({_is_hot_key_sql(keys, hot)}, {_num_salts(lookup) - 1}L, 0L)"
    return lookup.selectExpr("*", f"explode(sequence(0L, {max_salt_sql})) AS _salt")


def _num_salts(df: DataFrame) -> int:
    return _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _is_hot_key_sql(keys: Sequence[str], hot: Sequence[int]) -> str:
    return f"{_hash_sql(keys)} IN ({', '.join(f'{key}L' for key in hot)})"


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
