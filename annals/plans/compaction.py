"""Compact the small files left by table appends into fewer, larger files."""

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs
from annals.runtime import limit_listing_parallelism, local_frame, suggested_settings
from annals.sinks.hadoop import escape_glob
from annals.sinks.partitions import (
    Partition,
    partition_key_sql,
    partition_of,
    partition_value_sql,
)
from annals.sinks.table import NotWritable, Table

TARGET_FILE_BYTES = 128 << 20

_PARTITIONS_PER_WRITE = 256

# Without concurrent output writers, Spark sorts each task's rows by partition before writing any of them.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    partitions: Iterable[Sequence] | None = None,
) -> DataFrame:
    """Compact the given partitions (default: all) into files of about ``target_bytes`` without changing the data.

    Partitions whose average file size is already between half and twice the target, allowing for one small
    trailing file, are skipped, so a second run is a no-op. Old files are replaced only after all new files
    are written. Returns one row per partition with ``files_before``, ``files_after`` and ``bytes_after``.
    A table owned by a streaming file sink is rejected without modification; see ``adopt``.
    """
    table.check_writable()
    initial_sizes = sizes = _file_sizes(table, partitions)
    attempted: set[tuple[Partition, int]] = set()
    # Larger files compress better, so the first rewrite can undershoot the target and require another pass.
    while target_file_counts := {
        partition: target_count
        for partition, (num_files, total_bytes) in sizes.items()
        if not total_bytes / (2 * target_bytes)
        <= num_files
        <= 1 + 2 * total_bytes / target_bytes
        and (partition, target_count := max(round(total_bytes / target_bytes), 1))
        not in attempted
    }:
        for batch in itertools.batched(
            target_file_counts.items(), _PARTITIONS_PER_WRITE
        ):
            _rewrite(table, dict(batch))
        attempted.update(target_file_counts.items())
        sizes = (
            sizes
            | dict.fromkeys(target_file_counts, (0, 0))
            | _file_sizes(table, target_file_counts)
        )
    report = local_frame(
        table.spark,
        [
            (list(partition), initial_sizes[partition][0], *stats)
            for partition, stats in sizes.items()
        ],
        "_values array<string>, files_before bigint, files_after bigint, bytes_after bigint",
    )
    fields = enumerate(table.partition_fields(table.schema()))
    return report.select(
        *(F.col("_values")[i].cast(f.dataType).alias(f.name) for i, f in fields),
        *report.columns[1:],
    )


def adopt(source: Table, location: str) -> Table:
    """Copy the data committed by a streaming file sink into a new table with rebalanced file sizes.

    The new table can be overwritten by period, compacted and published. Files missing from the sink's commit
    log are left over from failed batches and are not copied. The source directory is not modified.
    """
    table = Table(
        source.spark, location, source.partition_by, source.file_format, source.options
    )
    if table.partitions():
        raise NotWritable(f"{table.location} already holds a table")
    df = source.read()
    table.grow_schema(df.schema, **source.properties())
    table.overwrite(df.hint("rebalance", *table.partition_by))
    return table


def _file_sizes(
    table: Table, partitions: Iterable[Sequence] | None
) -> dict[Partition, tuple[int, int]]:
    """Return each partition's data file count and total bytes, without reading file contents."""
    paths = [table.location] if partitions is None else table.folders_of(partitions)
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    with limit_listing_parallelism(table.spark):
        files = reader.load(list(map(escape_glob, paths)))
    directory = F.regexp_extract(
        F.expr(f"substr(path, {len(table.location) + 2})"), "(?s)^(.*)/", 1
    )
    sizes = files.groupBy(directory).agg(*exprs("count(*)", "sum(length)")).collect()
    for name, _, _ in sizes:
        if (
            tuple(segment.partition("=")[0] for segment in name.split("/"))
            != table.partition_by
        ):
            raise NotWritable(
                f"{table.location}/{name} holds files, but is no partition by {table.partition_by}"
            )
    return {
        partition_of(name): (num_files, total_bytes)
        for name, num_files, total_bytes in sizes
    }


def _rewrite(table: Table, file_counts: dict[Partition, int]) -> None:
    """Rewrite partitions with one task per output file, distributing each partition's rows evenly.

    Each task's rows belong to a single table partition, so they can be streamed straight to the file.
    Buffering them for a sort would take many times the file's size in memory.
    """
    df = table.read(file_counts)
    fields = table.partition_fields(df.schema)
    offsets = itertools.accumulate(file_counts.values(), initial=0)
    task_ranges_sql = ", ".join(
        f"{partition_value_sql(fields, partition)}, array({offset}, {count})"
        for (partition, count), offset in zip(
            file_counts.items(), offsets, strict=False
        )
    )
    ranges_df = df.withColumn(
        "_task", F.expr(f"map({task_ranges_sql})[{partition_key_sql(fields)}]")
    )
    task_id = F.expr(
        "int(_task[0] + pmod(xxhash64(monotonically_increasing_id()), _task[1]))"
    )
    output_df = (
        ranges_df.withColumn("_task", task_id)
        .repartitionById(sum(file_counts.values()), "_task")
        .drop("_task")
    )
    with suggested_settings(table.spark, _CONCURRENT_WRITER_CONF):
        table.overwrite(output_df, file_counts)
