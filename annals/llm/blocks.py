"""Count hashed keys across a corpus and look up the global counts of each document's keys.

A corpus has hundreds of keys per document, too many to shuffle as rows. Instead, documents are hash-partitioned
into blocks, each block sends its distinct keys to the slices of the key space as packed arrays, and each
slice replies with the keys that occur more than once.

Each sender emits at most ``FAN_OUT`` arrays. With more blocks than that, keys are routed over multiple hops.
Each hop resolves one digit of the slice ID and pre-aggregates counts by key, and replies follow the reverse
path. This keeps messages large, scales the message count with the number of blocks, and avoids hot-key skew.
"""

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.llm.vectors import flatten_binary_column
from annals.operators.skew import Lookup

BLOCK_BYTES = 8 << 20

# A block has about a million keys, so each message still holds over a hundred at this fan-out.
FAN_OUT = 8192

_MESSAGE_DDL = "receiver long, sender long, keys binary, counts binary"


class KeyCounts:
    """Lookup of corpus-wide counts for the keys in one block."""

    def __init__(self, replies: pa.Table):
        keys = flatten_binary_column(replies["keys"], np.uint64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._counts = np.append(
            flatten_binary_column(replies["counts"], np.int64)[order], 1
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._counts[indices], 1)


class Blocks:
    """Rows with a ``text`` column, hash-partitioned by content into blocks of about ``BLOCK_BYTES``.

    Duplicate rows collapse into one row with a ``copies`` count. Duplicates that would skew their block are
    pre-aggregated by Spark first. Every step receives a block's rows in a deterministic order, even
    on task retries, and all steps share one shuffle.
    """

    def __init__(self, rows: DataFrame):
        hashed_df = rows.withColumn("lot", F.xxhash64(*rows.columns))
        sizes_df = hashed_df.groupBy("lot").agg(
            F.count("*").alias("copies"),
            F.max(F.octet_length("text") + 64).alias("size"),
        )
        # Each skewed hash keeps its own row. All others are grouped under null to sum their sizes.
        is_skewed = (F.col("copies") - 1) * F.col("size") > BLOCK_BYTES // 8
        summary_df = sizes_df.groupBy(F.when(is_skewed, F.col("lot")).alias("lot")).agg(
            F.sum("size").alias("size")
        )
        hot_keys = Lookup(summary_df, ["lot"])
        total_bytes, num_hot_keys = hot_keys.frame.agg(
            F.sum("size"), F.count("lot")
        ).first()
        self.count = max(
            -(-(total_bytes or 0) // BLOCK_BYTES),
            rows.sparkSession.sparkContext.defaultParallelism,
        )

        counted_df = hashed_df.withColumn("copies", F.lit(1).cast("long"))
        if num_hot_keys:
            # Salt by input partition, the only thing that distinguishes duplicate rows.
            salt_exprs = ["spark_partition_id()"]
            aggregated_df = (
                hot_keys.join(hashed_df, "semi", salt_exprs)
                .groupBy(*hashed_df.columns)
                .agg(F.count("*").alias("copies"))
            )
            counted_df = hot_keys.join(counted_df, "anti", salt_exprs).unionByName(
                aggregated_df
            )
        self.rows = counted_df.select(
            *rows.columns, F.pmod("lot", F.lit(self.count)).alias("block"), "copies"
        )

    def with_messages(
        self, messages: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        """Cogroup rows and messages by ``block`` and apply ``func(rows, messages)`` to each group."""
        cogrouped = self.rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, received: func(_to_sorted_batch(rows), received), schema
        )

    def with_counts(
        self, key_fn: Callable, func: Callable, schema: StructType | str
    ) -> DataFrame:
        """Count the well-mixed 64-bit keys from ``key_fn(rows)`` across blocks, then apply ``func(rows, counts)``."""
        route = Route(self.count)

        def build_requests(rows: pa.Table) -> pa.Table:
            return route.send(
                rows["block"][0].as_py(),
                0,
                *np.unique(key_fn(_to_sorted_batch(rows)), return_counts=True)
            )

        replies = route.answers(
            self.rows.groupBy("block").applyInArrow(build_requests, _MESSAGE_DDL), 0
        )
        replies = replies.withColumnRenamed("receiver", "block")
        return self.with_messages(
            replies, lambda rows, received: func(rows, KeyCounts(received)), schema
        )


class Route:
    """Routing between blocks in the minimum number of ``hops``. Block IDs have ``hops`` digits in base ``fan_out``."""

    def __init__(self, blocks: int, max_fan_out: int | None = None):
        self.hops = next(
            hops
            for hops in itertools.count(1)
            if (max_fan_out or FAN_OUT) ** hops >= blocks
        )
        self.fan_out = next(
            n
            for n in itertools.count(math.floor(blocks ** (1 / self.hops)))
            if n**self.hops >= blocks
        )
        self.slices = self.fan_out**self.hops

    def towards(
        self, sender: int, hop: int, targets: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the next receiver for each target: the sender's ID with this hop's digit taken from the target."""
        stride = self.fan_out ** (self.hops - 1 - hop)
        return (
            sender
            + (targets // stride % self.fan_out - sender // stride % self.fan_out)
            * stride
        )

    def relayed(self, messages: DataFrame, forward_fn: Callable) -> DataFrame:
        """Relay first-hop messages over the remaining hops. Each receiver emits ``forward_fn(received, route, hop)``."""

        def make_relay(hop: int) -> Callable:
            return lambda received: forward_fn(received, self, hop)

        for hop in range(1, self.hops):
            messages = messages.groupBy("receiver").applyInArrow(
                make_relay(hop), messages.schema
            )
        return messages

    def send(
        self, sender: int, hop: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build messages that route keys one hop towards their slices. Keys must be in ascending order."""
        slice_ids = (((keys >> 32) * np.uint64(self.slices)) >> 32).astype(np.int64)
        return _packed(
            sender,
            self.towards(sender, hop, slice_ids),
            keys,
            counts.astype(_count_dtype(hop)),
        )

    def answers(self, requests: DataFrame, hop: int) -> DataFrame:
        """Reply to each sender in this hop with the global counts of its keys that occur more than once."""

        def forward_requests(received: pa.Table) -> pa.Table:
            keys, _, totals = _sum_counts_by_key(received, hop)
            return self.send(received["receiver"][0].as_py(), hop + 1, keys, totals)

        def reply_with_totals(received: pa.Table) -> pa.Table:
            _, inverse, totals = _sum_counts_by_key(received, hop)
            return _build_replies(received, totals[inverse])

        def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
            return _build_replies(
                received,
                KeyCounts(replies).of(
                    flatten_binary_column(received["keys"], np.uint64)
                ),
            )

        by_receiver = requests.groupBy("receiver")
        if hop == self.hops - 1:
            return by_receiver.applyInArrow(reply_with_totals, _MESSAGE_DDL)
        next_hop_replies = self.answers(
            by_receiver.applyInArrow(forward_requests, _MESSAGE_DDL), hop + 1
        )
        return by_receiver.cogroup(next_hop_replies.groupBy("receiver")).applyInArrow(
            relay_replies, _MESSAGE_DDL
        )


def _count_dtype(hop: int) -> type:
    """Return the count dtype for a hop. Per-block counts fit in 32 bits, but their sums may not."""
    return np.int64 if hop else np.uint32


def _sum_counts_by_key(
    received: pa.Table, hop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the messages' distinct keys, each entry's index into those keys, and the total count per key."""
    keys, inverse = np.unique(
        flatten_binary_column(received["keys"], np.uint64), return_inverse=True
    )
    return (
        keys,
        inverse,
        np.bincount(
            inverse, flatten_binary_column(received["counts"], _count_dtype(hop))
        ).astype(np.int64),
    )


def _build_replies(received: pa.Table, totals: np.ndarray) -> pa.Table:
    senders = np.repeat(
        received["sender"].to_numpy(),
        pc.binary_length(received["keys"]).to_numpy() // 8,
    )
    keys = flatten_binary_column(received["keys"], np.uint64)
    is_repeated = totals > 1
    return _packed(
        received["receiver"][0].as_py(),
        senders[is_repeated],
        keys[is_repeated],
        totals[is_repeated],
    )


def _packed(
    sender: int, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack keys and counts into one message per consecutive run of equal ``receivers``."""
    run_starts = np.flatnonzero(np.diff(receivers, prepend=-1))

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (np.append(run_starts, len(values)) * values.itemsize).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(run_starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    senders = np.full(len(run_starts), sender)
    return pa.table(
        {
            "receiver": receivers[run_starts],
            "sender": senders,
            "keys": to_binary_array(keys),
            "counts": to_binary_array(counts),
        }
    )


def _collapse_duplicates(rows: pa.Table) -> pa.Table:
    group_columns = rows.column_names[:-1]
    aggregated = rows.group_by(group_columns, use_threads=False).aggregate(
        [("copies", "sum")]
    )
    return aggregated.select([*group_columns, "copies_sum"]).rename_columns(
        rows.column_names
    )


def _to_sorted_batch(rows: pa.Table) -> pa.RecordBatch:
    sorted_rows = _collapse_duplicates(rows).sort_by(
        [(name, "ascending") for name in rows.column_names]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in sorted_rows.columns], rows.column_names
    )
