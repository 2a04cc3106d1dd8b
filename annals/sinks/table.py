"""A file-based partitioned table with partition-level overwrites and schema evolution.

Writes use Spark's dynamic partition overwrite: new files are staged and committed only after the
whole job succeeds, so a failed write leaves existing data intact. Operations on specific partitions
list only those partitions. Concurrent writers to the same table are not supported.

The table *definition* (schema, layout and custom properties) is stored next to the partitions. This
avoids merging file footers on read and preserves the columns of files that have no rows.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from annals.datasets import PERIOD_COLUMN
from annals.functions.conversions import identifier_sql, quoted
from annals.runtime import run_concurrently, limit_listing_parallelism
from annals.sinks.hadoop import Folder, escape_glob
from annals.sinks.journal import Journal
from annals.sinks.partitions import (
    Partition,
    to_partitions,
    partition_path,
    partition_filter_sql,
    collect_partitions_sql,
    partition_of,
)

# The property that lists a table's catalog names.
NAMES = "names"

_SINK_LOG = "_spark_metadata"
_DATA_FILE_GLOB = "[^._]*"
_OUT_OF_SCOPE_MESSAGE = "Rows lie outside the periods or partitions being replaced"


class SchemaConflict(ValueError):
    """Incoming data, settings or a catalog name conflict with the stored table."""


class NotWritable(RuntimeError):
    """A write would corrupt the table. Raised before anything is written."""


class Table:
    """A handle to the table at ``location``, which may not exist yet.

    A partition is identified by a tuple with one value per ``partition_by`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (PERIOD_COLUMN,),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self.options = dict(options or {})
        self._folder = Folder(spark, location)
        self.location = self._folder.uri
        self.journal = Journal(self._folder)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Table":
        """Open a table with its stored layout. If another tool wrote it, infer the layout from its directories."""
        table = cls(spark, location)
        if layout := table._definition().get("layout"):
            return cls(spark, location, **layout)
        columns = table._folder_columns()
        if not columns and not table.exists():
            raise FileNotFoundError(
                f"No partitioned table is stored at {table.location}"
            )
        return cls(spark, location, columns or table.partition_by)

    def schema(self) -> StructType | None:
        """Return the merged schema, with columns in order of first appearance, or None before the first write."""
        if definition := self._definition():
            return StructType.fromJson(definition)
        if self.file_format == "parquet" and self._folder.glob(
            f"{self._any_partition()}/{_DATA_FILE_GLOB}", limit=1
        ):
            return (
                self.spark.read.option("mergeSchema", "true")
                .parquet(escape_glob(self.location))
                .schema
            )
        return None

    def partition_fields(self, schema: StructType) -> list[StructField]:
        return [schema[name] for name in self.partition_by]

    def properties(self) -> dict:
        return self._definition().get("properties", {})

    def names(self) -> list[str]:
        """Return the table's published names that exist in this session's catalog."""
        published_names = self.properties().get(NAMES, ())
        return [
            name
            for name in published_names
            if self.spark.catalog.tableExists(identifier_sql(name))
        ]

    def exists(self) -> bool:
        return self.schema() is not None

    def is_defined(self) -> bool:
        """Return whether the table has a stored definition, meaning this library has written to it."""
        return self._newest_definition() is not None

    def has_sink_log(self) -> bool:
        """Return whether a streaming file sink wrote this directory. If so, readers see only the files in its log."""
        log_path = _SINK_LOG
        segments = self.location.split("/")
        while not (found := self._folder.exists(log_path)) and "=" in segments.pop():
            log_path = f"../{log_path}"
        return found

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Columns missing from a partition are null."""
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"No table is stored at {self.location}")
        reader = (
            self.spark.read.schema(schema)
            .options(**self.options)
            .format(self.file_format)
        )
        staged = self._definition().get("staged")
        with limit_listing_parallelism(self.spark):
            if partitions is None:
                return reader.load(
                    escape_glob(
                        f"{self.location}/{staged}" if staged else self.location
                    )
                )
            if staged or self.has_sink_log():
                return self.read().filter(
                    partition_filter_sql(
                        self.partition_fields(schema), to_partitions(partitions)
                    )
                )
            rows = reader.option("basePath", self.location).load(
                list(map(escape_glob, self.folders_of(partitions)))
            )
        data_columns = (name for name in schema.names if name not in self.partition_by)
        return rows.select(*map(quoted, [*data_columns, *self.partition_by]))

    def partitions(self) -> list[Partition]:
        """Return all written partitions, with values as strings. This lists every partition directory."""
        return list(map(partition_of, self._folder.glob(self._any_partition())))

    def filled(self, partitions: Iterable[Sequence]) -> list[Partition]:
        """Return the given partitions that contain at least one data file."""
        return [
            partition_of(path.rpartition("/")[0])
            for path in self._one_file_each(partitions)
        ]

    def folders_of(self, partitions: Iterable[Sequence]) -> list[str]:
        """Return the directories of the given partitions that contain data files."""
        return [
            f"{self.location}/{path.rpartition('/')[0]}"
            for path in self._one_file_each(partitions)
        ]

    def check_writable(self) -> None:
        """Raise if the table has a streaming sink log, an unfinished rewrite or different partition columns."""
        definition = self._definition()
        if self.has_sink_log():
            raise NotWritable(
                f"A stream's file sink owns {self.location}, and its log would name files that are gone. "
                "Adopt its rows into a table of their own."
            )
        if definition.get("staged"):
            raise NotWritable(
                f"A rewrite of {self.location} was stopped. Run it again to finish it."
            )
        stored_columns = (
            definition["layout"]["partition_by"]
            if "layout" in definition
            else self._folder_columns()
        )
        if stored_columns and stored_columns != list(self.partition_by):
            raise NotWritable(
                f"{self.location} is partitioned by {stored_columns}, not by {list(self.partition_by)}"
            )

    def overwrite(
        self, rows: DataFrame, allowed_partitions: Iterable[Sequence] | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged.

        Rows outside ``allowed_partitions`` raise a ValueError. The check runs as part of the write, so it
        needs no extra pass and fails before the commit.
        """
        self.grow_schema(rows.schema)
        if allowed_partitions is not None:
            allowed_partitions = to_partitions(allowed_partitions)
            first_column = self.partition_by[0]
            is_allowed = F.expr(
                partition_filter_sql(
                    self.partition_fields(rows.schema), allowed_partitions
                )
            )
            rows = rows.withColumn(
                first_column,
                F.when(is_allowed, F.col(first_column)).otherwise(
                    F.raise_error(_OUT_OF_SCOPE_MESSAGE)
                ),
            )
        try:
            self._write(rows, allowed_partitions)
        except PySparkException as error:
            if f"[USER_RAISED_EXCEPTION] {_OUT_OF_SCOPE_MESSAGE}" not in str(error):
                raise
            raise ValueError(f"{_OUT_OF_SCOPE_MESSAGE}: {allowed_partitions}") from None

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. Frequent appends create many small files; use ``compact`` to merge them."""
        self.grow_schema(rows.schema)
        self._write(rows, None, appending=True)

    def append_once(self, rows: DataFrame, stream: str, batch_id: int) -> None:
        """Idempotently append a micro-batch, which may be a replay of the stream's last batch.

        The batch is staged and marked complete, then its files are moved into the table. A replay moves only
        the remaining files. No sink log references the files, so they can be compacted or replaced later.
        """
        self.grow_schema(rows.schema)
        staging_dir = f"_appends/{stream}"
        if not self._folder.exists(
            success_marker := f"{staging_dir}/_batch-{batch_id}"
        ):
            self._writer(rows).save(f"{self.location}/{staging_dir}")
            self._folder.create_text(success_marker, "")
        staged_files = self._folder.glob(
            f"{escape_glob(staging_dir)}/{self._any_partition()}/{_DATA_FILE_GLOB}"
        )
        target_paths = [path.removeprefix(f"{staging_dir}/") for path in staged_files]
        self.journal.record(
            {partition_of(path.rpartition("/")[0]) for path in target_paths}
        )
        run_concurrently(
            self.spark,
            lambda path: self._folder.move(f"{staging_dir}/{path}", path),
            target_paths,
        )
        self._refresh_names()

    def replace(self, rows: DataFrame, partitions: Iterable[Sequence] | None) -> None:
        """Replace the given partitions (all if None) with ``rows``, truncating those that receive no rows."""
        allowed_partitions = None if partitions is None else to_partitions(partitions)
        target_partitions = (
            self.partitions() if allowed_partitions is None else allowed_partitions
        )
        old_files = self._one_file_each(target_partitions)
        self.overwrite(rows, allowed_partitions)
        if allowed_partitions is None:
            self.journal.record(target_partitions)
        self._empty_around(old_files)

    def replace_all(self, rows: DataFrame) -> None:
        """Replace the entire table contents with ``rows``."""
        self.replace(rows, None)

    def replace_periods(self, rows: DataFrame, periods: Iterable[date]) -> None:
        """Replace the given periods with ``rows``, raising if any row belongs to another period."""
        self.replace(rows, zip(periods))

    def clear(self, partitions: Iterable[Sequence]) -> None:
        """Truncate the given partitions."""
        self.check_writable()
        partitions = to_partitions(partitions)
        self.journal.record(partitions)
        self._empty_around(self._one_file_each(partitions))

    def rewrite(self, rows: DataFrame, **properties) -> None:
        """Replace the table's data and schema with those of ``rows``.

        The table itself may be the only source of the rows, so they are fully staged first. Reads then use
        the staged copy until the partitions have been replaced from it. A failure before staging completes
        leaves the table unchanged; a later failure can be recovered with ``finish_rewrite``.
        """
        self.check_writable()
        staging_dir = f"_rewrite-{uuid.uuid4().hex[:12]}"
        try:
            self._writer(rows).save(f"{self.location}/{staging_dir}/rows")
        except Exception:
            self._folder.remove(staging_dir)
            raise
        self._define(rows.schema, properties, staged=f"{staging_dir}/rows")
        self.finish_rewrite()
        self._folder.remove(staging_dir)

    def finish_rewrite(self) -> None:
        """Complete a pending ``rewrite``, if any. The staged copy is not deleted."""
        if self._definition().get("staged"):
            old_files = self._one_file_each(self.partitions())
            self.journal.record(None)
            self._writer(self.read(), "dynamic").save(self.location)
            self._empty_around(old_files)
            self._define(self.schema(), {})

    def grow_schema(self, incoming_schema: StructType, **properties) -> None:
        """Add new columns to the table schema, raising SchemaConflict if a column's type has changed."""
        self.check_writable()
        stored_schema = self.schema() or StructType()
        stored_types = {
            field.name: field.dataType.simpleString() for field in stored_schema
        }
        for field in incoming_schema:
            incoming_type = field.dataType.simpleString()
            if stored_types.get(field.name, incoming_type) != incoming_type:
                raise SchemaConflict(
                    f"Column {field.name} is {stored_types[field.name]} in {self.location}, "
                    f"but arrives as {incoming_type}"
                )
        self._define(
            StructType(
                [
                    *stored_schema,
                    *(
                        field
                        for field in incoming_schema
                        if field.name not in stored_types
                    ),
                ]
            ),
            properties,
        )

    def _layout(self) -> dict:
        return {
            "partition_by": list(self.partition_by),
            "file_format": self.file_format,
            "options": self.options,
        }

    def _folder_columns(self) -> list[str]:
        """Infer the partition columns from the first directory at each level."""
        directory, columns = "", []
        while matches := self._folder.glob(f"{escape_glob(directory)}[^.]*=*", limit=1):
            directory = f"{matches[0]}/"
            columns.append(unquote(matches[0].rpartition("/")[2].partition("=")[0]))
        return columns

    def _newest_definition(self) -> str | None:
        return max(self._folder.glob("_schema/*.json"), default=None)

    def _definition(self) -> dict:
        path = self._newest_definition()
        return json.loads(self._folder.read_text(path)) if path else {}

    def _define(
        self, schema: StructType, properties: Mapping, staged: str | None = None
    ) -> None:
        """Write a new version of the table definition if it has changed."""
        old_definition = self._definition()
        metadata = {
            "layout": self._layout(),
            "properties": {**old_definition.get("properties", {}), **properties},
            "staged": staged,
        }
        if (
            new_definition := schema.toNullable().jsonValue() | metadata
        ) != old_definition:
            version = int(
                (self._newest_definition() or "0")
                .removeprefix("_schema/")
                .removesuffix(".json")
            )
            self._folder.create_text(
                f"_schema/{version + 1:05d}.json", json.dumps(new_definition)
            )

    def _write(
        self,
        rows: DataFrame,
        partitions: list[Partition] | None,
        appending: bool = False,
    ) -> None:
        """Write rows and journal their partitions. If ``partitions`` is None, collect them with an Observation."""
        self.journal.record(partitions)
        observation = (
            Observation() if partitions is None and self.journal.length() else None
        )
        if observation:
            rows = rows.observe(
                observation,
                F.expr(
                    f"{collect_partitions_sql(self.partition_fields(rows.schema))} AS written"
                ),
            )
        writer = (
            self._writer(rows).mode("append")
            if appending
            else self._writer(rows, "dynamic")
        )
        writer.save(self.location)
        if (
            observation
            and (written_partitions := observation.get.get("written")) is not None
        ):
            self.journal.settle(to_partitions(written_partitions))
        self._refresh_names()

    def _refresh_names(self) -> None:
        """Refresh the table's catalog entries so that cached file listings do not reference deleted files."""
        for name in self.names():
            self.spark.catalog.refreshTable(identifier_sql(name))

    def _writer(
        self, rows: DataFrame, overwrite_mode: str = "static"
    ) -> DataFrameWriter:
        writer = (
            rows.write.format(self.file_format)
            .options(**self.options)
            .partitionBy(*self.partition_by)
        )
        return writer.option("partitionOverwriteMode", overwrite_mode).mode("overwrite")

    def _any_partition(self) -> str:
        return "/".join(f"{column}=*" for column in self.partition_by)

    def _one_file_each(self, partitions: Iterable[Sequence]) -> list[str]:
        """Return one data file per non-empty partition. If it survives a write, its partition was not overwritten."""

        def find_first_file(partition: Partition) -> list[str]:
            return self._folder.glob(
                f"{escape_glob(partition_path(self.partition_by, partition))}/{_DATA_FILE_GLOB}",
                limit=1,
            )

        return [
            path
            for paths in run_concurrently(
                self.spark, find_first_file, to_partitions(partitions)
            )
            for path in paths
        ]

    def _empty_around(self, data_files: Sequence[str]) -> None:
        """Truncate the partition of each file that still exists, using an empty overwrite that leaves no data files."""

        def truncate_partition(data_file: str) -> None:
            if self._folder.exists(data_file):
                empty_df = self.spark.range(0).selectExpr("id", "id AS unused")
                writer = empty_df.write.option("partitionOverwriteMode", "static").mode(
                    "overwrite"
                )
                writer.partitionBy("unused").parquet(
                    f"{self.location}/{data_file.rpartition('/')[0]}"
                )

        run_concurrently(self.spark, truncate_partition, data_files)
        if data_files:
            self._refresh_names()


class Snapshot:
    """A table that is always fully overwritten. A failed write leaves the existing data intact."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = Table(spark, location, ("snapshot",))

    def replace(self, rows: DataFrame) -> None:
        rows = rows.withColumn("snapshot", F.lit("current"))
        self._table.finish_rewrite()
        try:
            self._table.replace_all(rows)
        except SchemaConflict:
            self._table.rewrite(rows)

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read().drop("snapshot")
