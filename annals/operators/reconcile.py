"""Reconcile rows in source files against the rows stored in a table.

Rows are compared on all non-lineage columns. A column missing from one side is treated as null, and duplicate
counts must match. ``keys`` are the lineage columns that identify a row's source file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.datasets import PROVENANCE_COLUMNS
from annals.functions.aggregates import exprs
from annals.functions.conversions import quoted
from annals.operators.frames import union_all


def compare_checksums(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``file_rows``, ``table_rows`` and ``is_suspect`` (count or checksum mismatch) per key.

    Only partial aggregates are shuffled, not the rows themselves.
    """
    combined_df, data_columns = _union_sides(source_df, target_df)
    row_hash = (
        f"CAST(xxhash64(to_json(struct({', '.join(data_columns)}))) AS decimal(20, 0))"
    )
    return combined_df.groupBy(*keys).agg(
        *exprs(
            "count_if(_side > 0) AS file_rows",
            "count_if(_side < 0) AS table_rows",
            f"sum(_side) != 0 OR sum(_side * {row_hash}) != 0 AS is_suspect",
        )
    )


def find_unmatched_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct unmatched row with its number of ``_missing`` and ``_extra`` copies in the target."""
    combined_df, data_columns = _union_sides(source_df, target_df)
    diff_df = (
        combined_df.groupBy(*keys, *data_columns)
        .agg(F.sum("_side").alias("_side"))
        .filter("_side != 0")
    )
    return diff_df.selectExpr(
        *keys,
        "greatest(_side, 0) AS _missing",
        "greatest(-_side, 0) AS _extra",
        *data_columns,
    )


def _union_sides(
    source_df: DataFrame, target_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    df = union_all(
        [
            source_df.withColumn("_side", F.lit(1)),
            target_df.withColumn("_side", F.lit(-1)),
        ]
    )
    return df, [
        quoted(column)
        for column in df.columns
        if column not in (*PROVENANCE_COLUMNS, "_side")
    ]
