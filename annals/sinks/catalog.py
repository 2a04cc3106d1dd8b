"""Register stored tables in the catalog.

Each catalog entry tracks its position in the table's journal. Republishing registers only the
partitions written since that position, so the cost is independent of the total partition count.
"""

import itertools
import json
from collections.abc import Collection, Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from annals.functions.conversions import identifier_sql, literal, quoted
from annals.sinks.hadoop import Folder
from annals.sinks.partitions import Partition, partition_spec_sql
from annals.sinks.table import NAMES, SchemaConflict, Table

SESSION_CATALOG = "spark_catalog"

_JOURNAL_POSITION_PROPERTY = "annals.journal_position"
_PARTITIONS_PER_STATEMENT = 1000


class UnsupportedCatalog(ValueError):
    """The target catalog does not support the table. Raised before anything is written."""


def check_catalog(spark: SparkSession, name: str) -> None:
    """Reject names outside the session catalog, the only catalog that can reference a directory of files."""
    name_parts = name.split(".")
    catalog = name_parts[0] if len(name_parts) > 2 else spark.catalog.currentCatalog()
    if catalog.lower() != SESSION_CATALOG:
        raise UnsupportedCatalog(
            f"Cannot publish {name}: publish it in {SESSION_CATALOG}, and promote it from there"
        )


def warehouse_folder(
    spark: SparkSession, name: str, warehouse: str | None = None
) -> str:
    """Return the storage path for a catalog name under ``warehouse``, defaulting to the session's warehouse."""
    return "/".join(
        [warehouse or spark.conf.get("spark.sql.warehouse.dir"), *name.split(".")]
    )


def publish(table: Table, name: str, rescan: bool = False) -> DataFrame:
    """Register a table as ``catalog.schema.table`` and return it as a DataFrame.

    Call this after each write. It creates the namespace and catalog entry if missing, syncs added, renamed
    and retyped columns, adds written partitions and drops empty ones. It never writes data, and dropping
    the entry deletes none. Full partition discovery runs only for a new entry, after a rewrite, after a
    failed write that did not declare its partitions, for a table written by another tool, or with
    ``rescan``, which picks up partitions that other tools added to a table managed by this library.
    """
    spark = table.spark
    identifier = identifier_sql(name)
    metadata = check_name(table, name)
    table.check_writable()
    if (schema := table.schema()) is None:
        raise FileNotFoundError(f"No table is stored at {table.location}")
    position = table.journal.start() if table.is_defined() else 0
    if position and name not in (names := table.properties().get(NAMES, [])):
        table.grow_schema(schema, **{NAMES: [*names, name]})
    new_fields = (
        added_columns(spark.table(identifier).schema, schema) if metadata else None
    )
    if new_fields is None:
        _create(table, name, schema, replacing=bool(metadata))
    elif new_fields:
        spark.sql(f"ALTER TABLE {identifier} ADD COLUMNS ({columns_sql(new_fields)})")
    synced_position = (
        0
        if new_fields is None
        else int(
            metadata.get("table_properties", {}).get(_JOURNAL_POSITION_PROPERTY, 0)
        )
    )
    changed_partitions = (
        None
        if rescan or not position
        else table.journal.between(synced_position, position)
    )
    if changed_partitions is None:
        spark.catalog.recoverPartitions(identifier)
    else:
        non_empty = table.filled(changed_partitions)
        _alter_partitions(table, f"{identifier} ADD IF NOT EXISTS", " ", non_empty)
        _alter_partitions(
            table,
            f"{identifier} DROP IF EXISTS",
            ", ",
            changed_partitions.difference(non_empty),
        )
    if synced_position != position:
        spark.sql(
            f"ALTER TABLE {identifier} SET TBLPROPERTIES ('{_JOURNAL_POSITION_PROPERTY}' = '{position}')"
        )
    spark.catalog.refreshTable(identifier)
    return spark.table(identifier)


def republish(table: Table) -> None:
    """Sync all of a table's catalog entries, skipping those that now point to other data."""
    for name in table.names():
        with suppress(SchemaConflict):
            publish(table, name)


def check_name(table: Table, name: str) -> dict | None:
    """Return the catalog metadata for ``name``, or None if unregistered. Raise if it points to other data."""
    spark = table.spark
    identifier = identifier_sql(name)
    check_catalog(spark, name)
    if not spark.catalog.tableExists(identifier):
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {identifier} AS JSON").first()[0]
    )
    if (
        metadata.get("type") != "EXTERNAL"
        or Folder(spark, metadata["location"]).uri != table.location
    ):
        raise SchemaConflict(
            f"{identifier} already names other data than {table.location}"
        )
    return metadata


def added_columns(
    old_schema: StructType, new_schema: StructType
) -> list[StructField] | None:
    """Return the added columns, or None if an existing column was dropped or changed type."""
    new_types = {field.name: field.dataType.simpleString() for field in new_schema}
    if all(
        new_types.get(field.name) == field.dataType.simpleString()
        for field in old_schema
    ):
        return [field for field in new_schema if field.name not in old_schema.names]
    return None


def columns_sql(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _create(table: Table, name: str, schema: StructType, replacing: bool) -> None:
    spark = table.spark
    namespace = name.rpartition(".")[0]
    if replacing:
        spark.sql(f"DROP TABLE {identifier_sql(name)}")
    elif namespace:
        namespace_location = (
            f"{table.location.rpartition('/')[0]}/{namespace.rpartition('.')[2]}.db"
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {identifier_sql(namespace)} LOCATION {literal(namespace_location)}"
        )
    options = ", ".join(
        f"{literal(key)} = {literal(value)}" for key, value in table.options.items()
    )
    spark.sql(
        f"CREATE TABLE {identifier_sql(name)} ({columns_sql(schema)}) USING {table.file_format} "
        f"{options and f'OPTIONS ({options})'} PARTITIONED BY ({', '.join(map(quoted, table.partition_by))}) "
        f"LOCATION {literal(table.location)}"
    )


def _alter_partitions(
    table: Table, alter_clause: str, separator: str, partitions: Collection[Partition]
) -> None:
    for batch in itertools.batched(partitions, _PARTITIONS_PER_STATEMENT):
        table.spark.sql(
            f"ALTER TABLE {alter_clause} {separator.join(partition_spec_sql(table.partition_by, p) for p in batch)}"
        )
