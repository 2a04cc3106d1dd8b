"""Exact substring deduplication using a distributed merge sort of suffixes.

A byte is removed if it is in a *window* of ``length`` bytes that also occurs at another position. Sorting
every suffix would shuffle each byte ``length`` times, so a sparse suffix array is used, with the same result:

1. Each window selects an *anchor* (a minimizer): the position, among its first ones, whose next eight bytes have
   the lowest hash. Equal windows select the same relative position, and adjacent windows usually share an anchor.
2. An anchor's *core* is the bytes after it that are common to all its windows. An anchor with a unique core hash
   has no repeated window. Hashes never establish a match, so a collision only affects performance.
3. Each block of documents sorts the suffixes at its remaining anchors and sends them as front-coded runs,
   with their left context, to the task that owns their core.
4. That task merges the runs with a loser tree. Two windows are equal if their suffixes have a long
   enough common prefix and their left contexts also match.

To avoid skew, a hot core is not sent to one task: its windows are partitioned individually by their full hash.

No task sends more than ``RUN_FAN_OUT`` runs. With more blocks than that, the sort is multi-level: runs are
merged and repartitioned on the way to their owner, and the spans are routed back in the same number of hops.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from annals.llm.blocks import Blocks, KeyCounts, Route
from annals.llm.corpus import read_table, texts
from annals.llm.string_merge import common_prefix_lengths, front_code, merge_front_coded
from annals.llm.vectors import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    to_utf8_buffers,
)

WINDOW_BYTES = 200

# A block has about a tenth as many anchors as words, so runs use a lower fan-out than counts.
RUN_FAN_OUT = 1024

_MIN_WINDOW_BYTES = 24
_WINDOW_BATCH_SIZE = 1 << 16
_NUMBERS = pa.list_(pa.int32())
_STRINGS = pa.list_(pa.binary())
_SPAN_SCHEMA = pa.schema(
    {"receiver": pa.int64(), "blocks": _NUMBERS, "starts": _NUMBERS, "ends": _NUMBERS}
)
_SUFFIX_FIELDS = {
    "shared": _NUMBERS,
    "tails": _STRINGS,
    "lefts": _STRINGS,
    "anchors": _NUMBERS,
    "slices": _NUMBERS,
}
_RUN_SCHEMA = pa.schema([*_SPAN_SCHEMA, *_SUFFIX_FIELDS.items()])
# Columns sent along with each suffix in a run.
_PAYLOAD_COLUMNS = ("lefts", "anchors", "blocks", "slices")
_RESULT_DDL = "doc_id long, copies long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, length: int = WINDOW_BYTES, skew_threshold: int = 100_000
) -> DataFrame:
    """Remove repeated passages, returning ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes per input row.

    Spans are sorted, maximal, end-exclusive ranges of UTF-8 bytes and may start or end mid-character.
    Every occurrence of a passage is removed, including overlapping ones within a text and those in
    duplicate rows. Null text is treated as empty, and other columns are ignored. ``skew_threshold`` is the
    count above which a core is split across tasks; it does not affect the result.
    """
    if length < _MIN_WINDOW_BYTES:
        raise ValueError(f"A window must have at least {_MIN_WINDOW_BYTES} bytes.")
    blocks = Blocks(texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")))
    route = Route(blocks.count, RUN_FAN_OUT)
    sorted_runs = blocks.with_counts(
        lambda rows: _select_anchors(*to_utf8_buffers(rows["text"]), length)[-1],
        lambda rows, counts: _sort_block(rows, counts, length, route, skew_threshold),
        from_arrow_schema(_RUN_SCHEMA),
    )
    slices = route.relayed(sorted_runs, _forward_runs).groupBy("receiver")
    slice_spans = slices.applyInArrow(
        lambda received: _merge_slice(received, length, route),
        from_arrow_schema(_SPAN_SCHEMA),
    )
    spans = route.relayed(slice_spans, _forward_spans).selectExpr(
        "receiver AS block", "starts", "ends"
    )
    cleaned = blocks.with_messages(
        spans,
        lambda rows, received: _remove_block_spans(rows, received, length),
        _RESULT_DDL,
    )
    return cleaned.select(F.explode(F.sequence(F.lit(1), "copies")), "*").select(
        "doc_id", "n_bytes", "spans", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans covered by repeated 200-byte substrings, and hash the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _anchor_search_width(length: int) -> int:
    """Return the number of anchor candidates per window: a power of two that leaves at least a third as the core."""
    return 1 << ((2 * length // 3).bit_length() - 1)


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return a sliding view of the eight bytes at each position as a uint64."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def _hash_at(data: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    uint64_view = _sliding_uint64(data)
    hashes = np.zeros(len(places), np.uint64)
    for offset in [*range(0, size - 8, 8), size - 8]:
        hashes = mix64(hashes + uint64_view[places + offset])
    return hashes


def _select_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's position, the starts of its first and last windows, and its core hash."""
    search_width = _anchor_search_width(length)
    uint64_view = _sliding_uint64(data)
    num_windows = len(data) - length + 1
    anchor_batches = [np.zeros((3, 0), np.int64)]
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        batch_size = min(_WINDOW_BATCH_SIZE, num_windows - start)
        hashes = (
            uint64_view[start : start + batch_size + search_width - 1] * HASH_MULTIPLIER
        )
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        for step in (1 << bit for bit in range(search_width.bit_length() - 1)):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        first_windows = np.concatenate(
            [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1]
        )
        positions = minimizers[first_windows].astype(np.uint32).astype(np.int64)
        anchor_batches.append(
            start
            + np.stack(
                [positions, first_windows, np.append(first_windows[1:], batch_size) - 1]
            )
        )
    anchors, first, last = np.hstack(anchor_batches)
    text_idx = np.searchsorted(offsets, anchors, "right")
    first = np.maximum(first, offsets[text_idx - 1])
    last = np.minimum(last, offsets[text_idx] - length)
    in_bounds = first <= last
    return (
        anchors[in_bounds],
        first[in_bounds],
        last[in_bounds],
        _hash_at(data, anchors[in_bounds], length - search_width + 1),
    )


def _deduplicate_anchors(
    raw: bytes, anchors: np.ndarray, first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: anchors that are the first with their context, and anchors duplicated within the block."""
    seen: dict[tuple[int, bytes], int] = {}
    items = enumerate(
        zip(memoryview(anchors), memoryview(first), memoryview(end), strict=True)
    )
    first_seen = np.fromiter(
        (seen.setdefault((a - f, raw[f:e]), i) for i, (a, f, e) in items), np.int64
    )
    return (
        first_seen == np.arange(len(first_seen)),
        np.bincount(first_seen, minlength=1)[first_seen] > 1,
    )


def _sort_block(
    rows: pa.RecordBatch,
    counts: KeyCounts,
    length: int,
    route: Route,
    skew_threshold: int,
) -> pa.Table:
    """Build a block's sorted run for each receiver, plus one row with the repeated spans detected locally."""
    data, offsets = to_utf8_buffers(rows["text"])
    raw = data.tobytes()
    block = rows["block"][0].as_py()
    anchors, first, last, keys = _select_anchors(data, offsets, length)
    key_counts = counts.of(keys)
    anchors, first, last, keys, key_counts = (
        values[key_counts > 1] for values in (anchors, first, last, keys, key_counts)
    )
    is_original, has_duplicate = _deduplicate_anchors(
        raw, anchors, first, last + length
    )
    starts, ends = _merge_spans(
        first[has_duplicate], last[has_duplicate] + length, offsets
    )

    is_regular = is_original & (key_counts <= skew_threshold)
    is_hot = is_original & (key_counts > skew_threshold)
    window_counts = last[is_hot] - first[is_hot] + 1
    hot_windows = concat_ranges(first[is_hot], window_counts)
    anchors = np.concatenate(
        [anchors[is_regular], np.repeat(anchors[is_hot], window_counts)]
    )
    first, last = np.concatenate([first[is_regular], hot_windows]), np.concatenate(
        [last[is_regular], hot_windows]
    )
    keys = np.concatenate([keys[is_regular], _hash_at(data, hot_windows, length)])
    is_original, has_duplicate = _deduplicate_anchors(
        raw, anchors, first, last + length
    )
    starts, ends = _merge_spans(
        np.append(starts, first[has_duplicate]),
        np.append(ends, last[has_duplicate] + length),
        offsets,
    )

    messages = [
        {
            "receiver": block,
            "blocks": [block] * len(starts),
            "starts": starts.tolist(),
            "ends": ends.tolist(),
        }
    ]
    owners = (keys % np.uint64(route.slices)).astype(np.int64)
    receivers = route.towards(block, 0, owners[is_original])
    order = np.argsort(receivers)
    items = np.stack([anchors, first, last + length, owners], axis=1)[is_original][
        order
    ]
    for receiver, group in runs(receivers[order]):
        messages.append(
            _encode_run(
                receiver,
                sorted(
                    (raw[a:e], raw[f:a], a, block, o)
                    for a, f, e, o in items[group].tolist()
                ),
            )
        )
    return pa.Table.from_pylist(messages, _RUN_SCHEMA)


def _encode_run(receiver: int, sorted_records: list[tuple]) -> dict:
    """Front-code sorted records into one message. Each record is a suffix followed by its ``_PAYLOAD_COLUMNS``."""
    suffixes, *payload = zip(*sorted_records, strict=True)
    prefix_lengths, tails = front_code(suffixes)
    return {
        "receiver": receiver,
        "shared": prefix_lengths,
        "tails": tails,
        **dict(zip(_PAYLOAD_COLUMNS, payload, strict=True)),
    }


def _decode_messages(
    received: pa.Table,
) -> tuple[pa.Table, dict[str, list], Iterator[tuple[int, int, bytes]]]:
    """Return the already resolved spans, the columns of the runs, and an iterator over the merged suffixes."""
    run_data = received.filter(received["anchors"].is_valid()).to_pydict()
    encoded = [
        zip(shared, tails, strict=True)
        for shared, tails in zip(run_data["shared"], run_data["tails"], strict=True)
    ]
    return (
        received.filter(received["starts"].is_valid()).cast(_RUN_SCHEMA),
        run_data,
        merge_front_coded(encoded),
    )


def _forward_runs(received: pa.Table, route: Route, hop: int) -> pa.Table:
    """Merge the runs received at an intermediate hop and split the result into one run per next receiver."""
    resolved_spans, run_data, merged_suffixes = _decode_messages(received)
    payloads = [
        zip(*run, strict=True)
        for run in zip(*(run_data[name] for name in _PAYLOAD_COLUMNS), strict=True)
    ]
    current_receiver = received["receiver"][0].as_py()
    outgoing = defaultdict(list)
    for run, _, suffix in merged_suffixes:
        record = (suffix, *next(payloads[run]))
        outgoing[route.towards(current_receiver, hop, record[-1])].append(record)
    return pa.concat_tables(
        [
            resolved_spans,
            pa.Table.from_pylist(
                [_encode_run(*run) for run in outgoing.items()], _RUN_SCHEMA
            ),
        ]
    )


def _merge_slice(received: pa.Table, length: int, route: Route) -> pa.Table:
    """Find the repeated spans around one slice's anchors and route them one hop back towards their blocks."""
    spans, run_data, merged_suffixes = _decode_messages(received)
    if run_data["anchors"]:
        merged = np.array(
            [
                (run, prefix_length, len(suffix))
                for run, prefix_length, suffix in merged_suffixes
            ]
        )
        # Merging preserves the order within each run, so this is each suffix's rank in the merged order.
        rank = np.argsort(merged[:, 0], kind="stable")
        left_contexts = [left[::-1] for run in run_data["lefts"] for left in run]
        min_offsets, max_offsets = _find_repeated_offsets(
            rank, merged[:, 1], merged[rank, 2], left_contexts, length
        )
        blocks = np.concatenate(run_data["blocks"])
        anchors = np.concatenate(run_data["anchors"])
        candidates = {
            "blocks": blocks,
            "starts": anchors - max_offsets,
            "ends": anchors - min_offsets + length,
        }
        repeated = {
            name: values[max_offsets >= 0].tolist()
            for name, values in candidates.items()
        }
        spans = pa.concat_tables(
            [
                spans,
                pa.Table.from_pylist(
                    [{"receiver": run_data["receiver"][0], **repeated}], _RUN_SCHEMA
                ),
            ]
        )
    return _forward_spans(spans, route, 0)


def _forward_spans(received: pa.Table, route: Route, hop: int) -> pa.Table:
    """Route spans one hop towards their blocks, with one message per next receiver."""
    blocks, starts, ends = (
        received[name].combine_chunks().flatten() for name in _SPAN_SCHEMA.names[1:]
    )
    next_hops = route.towards(
        received["receiver"][0].as_py(), hop, blocks.to_numpy().astype(np.int64)
    )
    order, (receivers, counts) = np.argsort(next_hops), np.unique(
        next_hops, return_counts=True
    )
    columns = (
        pa.ListArray.from_arrays(lengths_to_offsets(counts), values.take(order))
        for values in (blocks, starts, ends)
    )
    return pa.table([receivers, *columns], schema=_SPAN_SCHEMA)


def _find_repeated_offsets(
    rank: np.ndarray,
    shared: np.ndarray,
    suffix_lengths: np.ndarray,
    lefts: list[bytes],
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max offsets before each anchor at which a repeated window starts; the max is -1 if none does.

    ``shared`` holds the common prefix lengths of adjacent sorted suffixes, and ``lefts`` each anchor's reversed
    left context. At a given offset, two windows are equal if they fall in the same LCP interval in both sort orders.
    """
    left_order = sorted(range(len(lefts)), key=lefts.__getitem__)
    left_lcp = common_prefix_lengths([lefts[index] for index in left_order])
    left_rank = np.argsort(left_order)
    lower_bounds = length - suffix_lengths
    upper_bounds = np.array([len(left) for left in lefts])
    min_offsets = np.full(len(lefts), length)
    max_offsets = np.full(len(lefts), -1)
    for offset in range(_anchor_search_width(length)):
        active = np.flatnonzero((lower_bounds <= offset) & (offset <= upper_bounds))
        suffix_groups = np.cumsum(shared < length - offset)[rank[active]]
        left_groups = np.cumsum(left_lcp < offset)[left_rank[active]]
        _, window_ids, counts = np.unique(
            suffix_groups << 32 | left_groups, return_inverse=True, return_counts=True
        )
        repeated = active[counts[window_ids] > 1]
        min_offsets[repeated], max_offsets[repeated] = (
            np.minimum(min_offsets[repeated], offset),
            offset,
        )
    return min_offsets, max_offsets


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_idx = np.searchsorted(offsets, starts, "right")
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _remove_block_spans(
    rows: pa.RecordBatch, received: pa.Table, length: int
) -> pa.Table:
    data, offsets = to_utf8_buffers(rows["text"])
    duplicates = np.flatnonzero(
        (rows["copies"].to_numpy() > 1) & (np.diff(offsets) >= length)
    )

    def get_bounds(name: str, duplicate_bounds: np.ndarray) -> np.ndarray:
        return np.append(
            received[name].combine_chunks().flatten().to_numpy(), duplicate_bounds
        )

    starts, ends = _merge_spans(
        get_bounds("starts", offsets[duplicates]),
        get_bounds("ends", offsets[duplicates + 1]),
        offsets,
    )
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
    )
    clean_data = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    clean_offsets = (offsets - lengths_to_offsets(ends - starts)[span_offsets]).astype(
        np.int32
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "copies": rows["copies"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": pa.Array.from_buffers(
                pa.binary(),
                len(rows),
                [None, *map(pa.py_buffer, (clean_offsets, clean_data))],
            ),
        }
    )
