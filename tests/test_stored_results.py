"""Tests for the data that jobs persist to their tables, beyond the rows they return."""

from pyspark.sql import functions as F

from annals.plans.extracts import (
    export_state_extracts,
    get_extracts_table,
    write_extracts,
)
from annals.releases.current import CurrentRecordStore
from annals.releases.removals import apply_deletions
from annals.sinks.table import Snapshot
from annals.sources.records import (
    read_all_payments,
    read_general_payments,
    read_prior_payments,
    read_table,
)
from tests.compare import collect_sorted_rows


def test_extracts_round_trip_and_are_overwritten_on_rerun(spark, odd_dir, tmp_path):
    records_df = read_table(spark, odd_dir, "general_records")
    export_state_extracts(spark, odd_dir, str(tmp_path))
    extracts_table = get_extracts_table(spark, str(tmp_path))
    assert collect_sorted_rows(
        extracts_table.read(), *records_df.columns
    ) == collect_sorted_rows(records_df.replace("", None))

    write_extracts(records_df.filter("recipient_state = 'NY'"), extracts_table)
    assert collect_sorted_rows(extracts_table.read().select("state").distinct()) == [
        ("NY",)
    ]


def test_deleted_rows_are_retained_for_audit_with_all_columns(spark, odd_dir, tmp_path):
    apply_deletions(spark, odd_dir, str(tmp_path))
    all_deleted_df = Snapshot(spark, str(tmp_path / "removed")).read()
    for dataset, payments_df in read_all_payments(spark, odd_dir).items():
        remaining_df = Snapshot(spark, str(tmp_path / dataset)).read()
        deleted_df = all_deleted_df.filter(F.col("dataset") == dataset).select(
            *payments_df.columns
        )
        assert collect_sorted_rows(
            remaining_df.union(deleted_df)
        ) == collect_sorted_rows(payments_df)


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    prior_df = read_prior_payments(spark, odd_dir)
    current_df = read_general_payments(spark, odd_dir)
    results = []
    for index, merge_order in enumerate([[0, 1], [1, 0, 1]]):
        store = CurrentRecordStore(
            spark, str(tmp_path / str(index)), rows_per_bucket=300
        )
        for precedence in merge_order:
            store.merge([prior_df, current_df][precedence], precedence)
        results.append(
            (
                collect_sorted_rows(store.read()),
                collect_sorted_rows(store.without_id.read(), "row_id"),
            )
        )
    assert results[0] == results[1]
    assert results[0][1] == collect_sorted_rows(
        prior_df.union(current_df).filter("record_id IS NULL"), "row_id"
    )

    store.delete(store.read().select("record_id"))
    assert collect_sorted_rows(store.read()) == []


def test_merge_rewrites_only_affected_buckets(spark, odd_dir, tmp_path):
    def list_data_files() -> set:
        return set(tmp_path.glob("records/*/*.parquet"))

    payments_df = read_general_payments(spark, odd_dir)
    store = CurrentRecordStore(spark, str(tmp_path), rows_per_bucket=100)
    store.merge(payments_df)
    files_before = list_data_files()
    target_row_id = store.read().select("row_id").orderBy("row_id").first()[0]
    store.merge(payments_df)
    store.delete(spark.sql("SELECT 'no such id' AS record_id"))
    assert len(files_before) > 10 and list_data_files() == files_before
    store.merge(payments_df.filter(F.col("row_id") == target_row_id), precedence=1)
    assert len(list_data_files() - files_before) == 1 and collect_sorted_rows(
        store.read().filter("precedence = 1"), "row_id"
    ) == [(target_row_id,)]
