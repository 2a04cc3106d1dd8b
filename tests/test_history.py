"""Tests for record versioning across releases, using synthetic records."""

from datetime import date

from annals.operators import skew
from annals.releases.history import union_releases, build_record_versions
from tests.compare import collect_sorted_rows

FIRST = date(2023, 6, 30)
SECOND = date(2024, 1, 18)


def release(spark, release_date: date, amount_expr: str):
    """Build a release with 2,000 single-row records and 2,000 rows sharing the record ID ``reused``."""
    return spark.range(4000).selectExpr(
        "id AS row_id",
        f"'OP_DTL_GNRL_PGYR2021_P{release_date:%m%d%Y}.csv' AS file_name",
        "IF(id < 2000, string(id), 'reused') AS record_id",
        f"{amount_expr} AS amount",
        "date(NULL) AS payment_date",
        "'Meals' AS nature_of_payment",
    )


def test_record_versioning_keeps_partition_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)
    releases_df = union_releases(
        release(spark, FIRST, "id"), release(spark, SECOND, "IF(id < 2000, id, -id)")
    )
    versions_df = build_record_versions(releases_df)
    assert max(versions_df.rdd.glom().map(len).collect()) <= 100
    columns = ("record_id", "version", "valid_from", "valid_to", "ended_by", "amount")
    assert collect_sorted_rows(versions_df, *columns) == [
        *sorted((str(i), 1, FIRST, None, None, i) for i in range(2000)),
        ("reused", 1, FIRST, SECOND, "changed", 3999),
        ("reused", 2, SECOND, None, None, -3999),
    ]


def test_hot_keys_are_pre_aggregated_before_repartitioning(spark):
    df = spark.range(4000).selectExpr("least(id, 2000) AS key", "id AS value")
    repartitioned_df = skew.repartition_by_key(
        df,
        ["key"],
        lambda hot_df: hot_df.groupBy("key").max("value").toDF("key", "value"),
    )
    assert collect_sorted_rows(repartitioned_df) == [
        *((i, i) for i in range(2000)),
        (2000, 3999),
    ]
