"""Hive-style partition naming that matches Spark's, so partition paths can be built without a listing."""

import re
from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql.types import StructField

from annals.functions.conversions import literal, quoted

# Partition values as strings, one per partition column.
Partition = tuple[str | None, ...]

# Spark's directory name for null or empty values, and the characters it percent-encodes.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def to_partitions(value_tuples: Iterable[Sequence]) -> list[Partition]:
    """Normalize value tuples to partitions and deduplicate them, preserving order."""

    def format_value(value) -> str | None:
        return (
            None
            if value in (None, "")
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    return list(
        dict.fromkeys(tuple(map(format_value, values)) for values in value_tuples)
    )


def partition_path(columns: Sequence[str], partition: Partition) -> str:
    def escape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)

    column_values = zip(columns, partition, strict=True)
    return "/".join(
        f"{escape(column)}={escape(value or _NULL_FOLDER)}"
        for column, value in column_values
    )


def partition_of(directory: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in directory.split("/"))
    return tuple(None if value == _NULL_FOLDER else value for value in values)


def partition_key_sql(columns: Sequence[StructField]) -> str:
    """Build a SQL struct expression for a row's partition key."""
    values = (
        (
            f"nullif({quoted(c.name)}, '')"
            if c.dataType.typeName() == "string"
            else quoted(c.name)
        )
        for c in columns
    )
    return _struct_sql(values)


def partition_value_sql(columns: Sequence[StructField], partition: Partition) -> str:
    """Build a SQL struct literal for a partition, for comparison with ``partition_key_sql``."""
    return _struct_sql(
        f"CAST({_nullable_literal_sql(value)} AS {column.dataType.simpleString()})"
        for column, value in zip(columns, partition, strict=True)
    )


def partition_filter_sql(
    columns: Sequence[StructField], partitions: Collection[Partition]
) -> str:
    values_sql = ", ".join(
        partition_value_sql(columns, partition) for partition in partitions
    )
    return f"{partition_key_sql(columns)} IN ({values_sql})" if partitions else "false"


def collect_partitions_sql(columns: Sequence[StructField]) -> str:
    """Build a SQL aggregate that collects the distinct partitions, each as an array of strings."""
    values_sql = ", ".join(f"string(key.v{index})" for index in range(len(columns)))
    return f"transform(collect_set({partition_key_sql(columns)}), key -> array({values_sql}))"


def partition_spec_sql(columns: Sequence[str], partition: Partition) -> str:
    """Build the partition spec for an ``ALTER TABLE`` statement."""
    assignments = (
        f"{quoted(column)} = {_nullable_literal_sql(value)}"
        for column, value in zip(columns, partition, strict=True)
    )
    return f"PARTITION ({', '.join(assignments)})"


def _nullable_literal_sql(value: str | None) -> str:
    return "NULL" if value is None else literal(value)


def _struct_sql(values: Iterable[str]) -> str:
    return f"struct({', '.join(f'{value} AS v{index}' for index, value in enumerate(values))})"
