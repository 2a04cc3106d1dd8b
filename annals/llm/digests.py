"""SHA-256 digests of texts that are stored in chunks because they may be too large for a single row."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema


def concat_sha256_by_key(
    chunks: DataFrame, keys: Sequence[str], separator: str
) -> DataFrame:
    """Compute the hex ``sha256`` of each key's ``text`` values, concatenated in ``part`` order.

    A row flagged ``is_whole`` is the only row for its key and is hashed without a shuffle. SHA-256 is
    sequential, so all chunks of any other key are streamed through a single task, one batch at a time.
    """
    single_chunk_digests = chunks.where("is_whole").select(
        *keys, F.sha2("text", 256).alias("sha256")
    )
    schema = single_chunk_digests.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(rows: Iterable[dict]) -> Iterator[dict]:
        for key, group in itertools.groupby(
            rows, lambda row: {name: row[name] for name in keys}
        ):
            digest = hashlib.sha256(next(group)["text"].encode())
            for row in group:
                digest.update((separator + row["text"]).encode())
            yield {**key, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digest_rows in itertools.batched(
            compute_digests(row for batch in batches for row in batch.to_pylist()), 4096
        ):
            yield pa.RecordBatch.from_pylist(list(digest_rows), arrow_schema)

    sorted_chunks = (
        chunks.where("NOT is_whole")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "part")
    )
    return single_chunk_digests.unionByName(
        sorted_chunks.select(*keys, "text").mapInArrow(hash_partition, schema)
    )
