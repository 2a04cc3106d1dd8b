"""Exact token counts, including for documents too large to encode in a single call.

Large documents are split into overlapping chunks, which are encoded with offsets in separate tasks.
Adjacent chunks are spliced at a stable boundary: a position in their overlap where both have a token
boundary and the tokenizer provably never merges the characters on either side, so the encoding does
not depend on where a chunk starts. If an overlap has no stable boundary, the document is re-chunked
with a larger overlap until, in the worst case, it is a single chunk.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.corpus import read_table, text_digest, texts
from annals.llm.tokenizer import BroadcastTokenizer, tokenizer_path
from annals.llm.vectors import pieces
from annals.operators.frames import union_all
from annals.operators.skew import Lookup
from annals.runtime import ScratchSpace, task_count

CONTEXT_LIMIT = 4096

_OVERLAP_GROWTH_FACTOR = 16
_CHUNK_SCHEMA = "digest binary, chunk int, is_last boolean, start long, text string"
_BOUNDARY_MAP_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    {"tokens": pa.int64(), "head": _BOUNDARY_MAP_TYPE, "tail": _BOUNDARY_MAP_TYPE}
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_size: int = 65_536, overlap: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row, excluding special tokens.

    Texts larger than ``chunk_size`` bytes are encoded in chunks of that many characters, once per
    distinct text. Counts do not depend on ``chunk_size`` or ``overlap``. Null and empty texts have zero
    tokens. Duplicate rows are preserved, and other columns are ignored.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("long")
    def count_unchunked(column: pa.Array) -> pa.Array:
        counts = [
            pc.list_value_length(tokenizer.load().encode(batch))
            for _, batch in pieces(column)
        ]
        return pa.concat_arrays(counts).cast(pa.int64())

    sized_docs = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    small_docs = sized_docs.filter(F.col("n_bytes") <= chunk_size).withColumn(
        "n_tokens", count_unchunked("text")
    )
    large_docs = sized_docs.filter(F.col("n_bytes") > chunk_size).withColumn(
        "digest", text_digest()
    )
    with ScratchSpace(docs.sparkSession, "token-chunks") as scratch:
        counts = _count_in_chunks(
            large_docs.select("digest", "text"), tokenizer, chunk_size, overlap, scratch
        )
        large_doc_counts = Lookup(counts, ["digest"]).join(large_docs.drop("text"))
    return small_docs.drop("text").unionByName(large_doc_counts.drop("digest"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those over the 4096-token context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def _count_in_chunks(
    pending: DataFrame,
    tokenizer: BroadcastTokenizer,
    chunk_size: int,
    overlap: int,
    scratch: ScratchSpace,
) -> DataFrame:
    completed = []
    while True:
        chunk_size = max(chunk_size, 2 * overlap)
        counts = scratch.store(
            _merge_chunk_counts(
                scratch.store(
                    _encode_chunks(pending, tokenizer, chunk_size, overlap), "chunks"
                )
            ),
            "counts",
        )
        completed.append(counts.filter("n_tokens IS NOT NULL"))
        failed_digests = counts.filter("n_tokens IS NULL").select("digest")
        if failed_digests.isEmpty():
            return union_all(completed)
        pending = Lookup(failed_digests, ["digest"]).join(pending, "semi")
        overlap *= _OVERLAP_GROWTH_FACTOR


def _encode_chunks(
    docs: DataFrame, tokenizer: BroadcastTokenizer, chunk_size: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and, per overlap, a map of stable boundary to preceding token count."""

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text_scalar in zip(
                batch["digest"].to_pylist(), batch["text"], strict=True
            ):
                text = text_scalar.as_py()
                split_points = np.arange(0, len(text), chunk_size)
                starts = np.maximum(split_points - overlap, 0)
                yield pa.record_batch(
                    {
                        "digest": [digest] * len(split_points),
                        "chunk": np.arange(len(split_points), dtype=np.int32),
                        "is_last": split_points == split_points[-1],
                        "start": starts,
                        "text": [
                            text[a:b]
                            for a, b in zip(
                                starts, split_points + chunk_size + overlap, strict=True
                            )
                        ],
                    }
                )

    def encode_chunk(text: str, start: int, split_point: int) -> dict:
        model = tokenizer.load()
        starts, ends = np.array(model.offsets(text), np.int64).reshape(-1, 2).T

        def find_boundaries(center: int) -> dict[int, int]:
            positions = range(
                max(1, center - start - overlap + 1),
                min(len(text), center - start + overlap),
            )
            return {
                start + pos: tokens_before
                for pos, tokens_before in zip(
                    positions, np.searchsorted(starts, positions).tolist(), strict=True
                )
                if (tokens_before == 0 or ends[tokens_before - 1] <= pos)
                and model.never_joins(text[pos - 1 : pos + 1])
            }

        return {
            "tokens": len(starts),
            "head": find_boundaries(split_point),
            "tail": find_boundaries(split_point + chunk_size),
        }

    @F.arrow_udf("tokens long, head map<long, long>, tail map<long, long>")
    def encode_chunk_udf(
        column: pa.Array, starts: pa.Array, split_points: pa.Array
    ) -> pa.Array:
        rows = zip(column, starts.to_pylist(), split_points.to_pylist(), strict=True)
        return pa.array(
            [encode_chunk(text.as_py(), start, split) for text, start, split in rows],
            _ENCODED_CHUNK_TYPE,
        )

    chunks = docs.mapInArrow(split_into_chunks, _CHUNK_SCHEMA).distinct()
    partitioned = chunks.repartition(task_count(docs.sparkSession), "digest", "chunk")
    encoded = encode_chunk_udf(
        "text", "start", F.col("chunk").cast("long") * chunk_size
    )
    return (
        partitioned.select("digest", "chunk", "is_last", encoded.alias("found"))
        .select("*", "found.*")
        .drop("found")
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return ``n_tokens`` for each text, or null if any two adjacent chunks share no stable boundary."""
    next_chunks = chunks.selectExpr("digest", "chunk - 1 AS chunk", "head AS next_head")
    chunk_pairs = chunks.join(next_chunks, ["digest", "chunk"], "left").withColumn(
        "place",
        F.expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
    )
    # Count a chunk's tokens before the splice point, minus the next chunk's tokens before it, to avoid double counting.
    partial_counts = chunk_pairs.selectExpr(
        "digest", "IF(is_last, tokens, tail[place] - next_head[place]) AS share"
    )
    return partial_counts.groupBy("digest").agg(
        F.expr("IF(count(share) = count(*), sum(share), NULL) AS n_tokens")
    )
