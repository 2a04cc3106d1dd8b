"""Pack documents into training sequences with best-fit decreasing (Ding et al., 2024).

Pieces of equal length are interchangeable, so the packing depends only on the histogram of piece
lengths. The plan is computed from that histogram, which has at most ``capacity`` entries, and Spark then
assigns each piece its planned position. This is equivalent to running best-fit decreasing over the whole
corpus: sharding costs no packing efficiency, and each task processes only its share of the data.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annals.llm.corpus import read_table, texts
from annals.llm.tokenizer import BroadcastTokenizer, tokenizer_path
from annals.llm.vectors import lengths_to_offsets, pieces, concat_ranges
from annals.operators.skew import Lookup
from annals.runtime import ScratchSpace, local_frame, materialize, task_count

SEQUENCE_LENGTH = 2048

_PIECE_DDL = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_DDL = "length long, first_rank long, first_sequence long, sequences long, each long, first_offset long"


class Placement(NamedTuple):
    """Consecutive sequences assigned ``each`` equal-length pieces per sequence, starting at ``first_offset``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


class OpenBins:
    """Runs of equally full sequences, indexed by remaining capacity in a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs = defaultdict(list)

    def add(self, free_space: int, first_sequence: int, num_sequences: int) -> None:
        if free_space and num_sequences:
            self._runs[free_space].append((first_sequence, num_sequences))
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Pop the run with the least free space that still fits ``length``, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        run = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, *run

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute best-fit decreasing placements from a histogram of piece lengths.

    The best-fit bin remains the best fit until no more pieces fit, so each step fills a whole run of bins.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    bins, plan, num_bins = OpenBins(capacity), [], 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_remaining := num_pieces - num_placed:
            run = bins.take_tightest(length)
            if run is None:
                run = capacity, num_bins, -(-num_remaining // (capacity // length))
                num_bins += run[2]
            free_space, first_sequence, num_sequences = run
            pieces_per_bin = min(free_space // length, num_remaining)
            num_filled = min(num_sequences, num_remaining // pieces_per_bin)
            plan.append(
                Placement(
                    length,
                    num_placed,
                    first_sequence,
                    num_filled,
                    pieces_per_bin,
                    capacity - free_space,
                )
            )
            bins.add(
                free_space, first_sequence + num_filled, num_sequences - num_filled
            )
            bins.add(free_space - pieces_per_bin * length, first_sequence, num_filled)
            num_placed += num_filled * pieces_per_bin
    return plan


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and return ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` are split; the first piece holds the remainder and the rest
    are full. ``ids`` is encoded as little-endian uint32. Null or empty text yields one piece containing
    only ``eos_token_id``. Duplicate rows are preserved, and other columns are ignored.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_start, chunk in pieces(batch["text"]):
                encoded = tokenizer.load().encode(chunk)
                offsets = encoded.offsets.to_numpy()
                token_ids = np.insert(
                    encoded.values.to_numpy(), offsets[1:], eos_token_id
                ).astype("<u4")
                doc_lengths = np.diff(offsets).astype(np.int64) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
                piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                stops = (
                    doc_lengths[doc_indices]
                    - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
                )
                starts = np.maximum(stops - capacity, 0)
                buffers = [
                    None,
                    pa.py_buffer(
                        (4 * lengths_to_offsets(stops - starts)).astype(np.int32)
                    ),
                    pa.py_buffer(token_ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(chunk_start + doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": starts,
                        "length": stops - starts,
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(piece_indices), buffers
                        ),
                    }
                )

    return (
        texts(docs)
        .withColumn("doc_id", F.col("doc_id").cast("long"))
        .mapInArrow(tokenize_batches, _PIECE_DDL)
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, overwriting those columns if present.

    Sequences are numbered from 0 and filled without gaps. The order of equal-length pieces depends
    only on the rows and the task count. The result is materialized.
    """
    spark = pieces_df.sparkSession
    rows_df = pieces_df.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("row")
    )
    salted_df = rows_df.withColumn(
        "salt", F.pmod(F.xxhash64("row"), F.lit(task_count(spark)))
    )
    with ScratchSpace(spark, "packing") as scratch:
        return materialize(
            _assign_placements(scratch.store(salted_df, "pieces"), capacity), "packed"
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences with ``sequence_id``, ``ids`` and piece offsets."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "transform(parts, part -> struct(part.offset, part.doc_id, part.piece)) AS pieces",
        )
    )


def build_packing_index(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each piece's placement, replacing its token ids with a checksum to avoid shuffling them."""
    pieces_df = tokenize_and_split(docs, tokenizer_file, capacity)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in sequences of 2048 byte-level BPE tokens."""
    return build_packing_index(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json")
    )


def _assign_placements(salted_df: DataFrame, capacity: int) -> DataFrame:
    """Assign a sequence and offset to each record of a materialized ``length, row, salt`` DataFrame."""
    bucket_sizes_df = salted_df.groupBy("length", "salt").count()
    plan = plan_best_fit(dict(salted_df.groupBy("length").count().collect()), capacity)

    # A piece's rank within its length is its rank in its salt bucket plus the sizes of the preceding buckets.
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    with_offsets_df = salted_df.join(
        bucket_sizes_df.select("length", "salt", bucket_offset.alias("before")),
        ["length", "salt"],
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy(F.xxhash64("row"))
        )
        - 1
    )
    ranked_df = with_offsets_df.select(
        "length", "row", (F.col("before") + rank_in_bucket).alias("rank")
    )

    placements = Lookup(
        local_frame(salted_df.sparkSession, plan, _PLACEMENT_DDL), ["length"]
    )
    candidates_df = placements.join(ranked_df, spread_by=["rank"]).withColumn(
        "turn", F.expr("rank - first_rank")
    )
    return candidates_df.filter("turn >= 0 AND turn < sequences * each").selectExpr(
        "row.*",
        "first_sequence + turn DIV each AS sequence_id",
        "first_offset + turn % each * length AS offset",
    )
