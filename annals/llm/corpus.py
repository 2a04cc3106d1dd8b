"""Helpers for reading a corpus and for keying and filtering its rows.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Throughout this package, null text is
treated as empty, IDs may be null or duplicated, and additional columns may have any name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.operators.skew import Lookup


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select("doc_id", text_or_empty().alias("text"))


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of the text."""
    return F.unhex(F.md5(text_or_empty()))


def row_key() -> Column:
    """Build a document key from its ID and text hash. Duplicate rows share a key."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64(text_or_empty()).cast("string")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, so its columns cannot collide with internal ones."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``excluded_keys.key``, preserving all columns."""
    return (
        Lookup(excluded_keys.select("key"), ["key"])
        .join(to_keyed_rows(docs), "anti", ["key"])
        .select("row.*")
    )
