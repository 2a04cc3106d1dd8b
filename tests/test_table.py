from datetime import date

import pytest
from pyspark.errors import PySparkException

from annals.runtime import local_frame, new_shared_path, shared_folder
from annals.sinks.catalog import publish
from annals.sinks.change_log import ChangeLog
from annals.sinks.sharded import ShardedTable
from annals.sinks.table import SchemaConflict, Snapshot, Table
from tests.compare import collect_sorted_rows

Y19, Y20, Y21 = (date(year, 12, 31) for year in (2019, 2020, 2021))


def frame(spark, *rows, columns="value string"):
    return local_frame(spark, rows, f"src_file_date date, {columns}")


def content(table):
    return collect_sorted_rows(table.read(), "src_file_date", "value")


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "a table [1]"))
    seeded_table.replace_periods(
        frame(spark, (Y19, "a"), (Y20, "b"), (Y20, "b")), [Y19, Y20]
    )
    return seeded_table


def test_listed_periods_are_replaced_added_or_cleared(spark, table):
    for _ in range(2):
        table.replace_periods(frame(spark, (Y21, "c")), [Y20, Y21])
        assert content(table) == [(Y19, "a"), (Y21, "c")]


def test_replace_all_with_empty_dataframe_leaves_table_readable(spark, table):
    table.replace_all(frame(spark))
    assert content(table) == []


@pytest.mark.parametrize("gather", [False, True])
def test_sharded_replace_preserves_other_roots_and_periods(spark, tmp_path, gather):
    sharded_table = ShardedTable(spark, str(tmp_path))
    columns = "src_root_id bigint, value string"
    old_rows = [
        (period, root_id, "old")
        for period in (Y19, Y20)
        for root_id in (-1, 1, 2, 1000)
    ]
    sharded_table.replace(
        frame(spark, *old_rows, columns=columns), [row[:2] for row in old_rows], gather
    )

    new_rows = [(Y20, 1, "new"), (Y21, 3, "new")]
    replaced_keys = [(Y20, 1), (Y21, 3), (Y19, 2), (Y19, -1)]
    for _ in range(2):
        sharded_table.replace(
            frame(spark, *new_rows, columns=columns), replaced_keys, gather
        )
        stored_rows = collect_sorted_rows(
            sharded_table.read(), "src_file_date", "src_root_id", "value"
        )
        assert stored_rows == sorted(
            [*new_rows, *(row for row in old_rows if row[:2] not in replaced_keys)]
        )


@pytest.mark.parametrize("stray", [Y21, None])
def test_rows_outside_target_periods_are_rejected(spark, table, stray):
    rows_before = content(table)
    with pytest.raises(ValueError, match="outside the periods"):
        table.replace_periods(
            frame(spark, (Y20, "c"), (stray, "d")).repartition(2), [Y19, Y20]
        )
    assert content(table) == rows_before


def test_failed_write_preserves_existing_rows(spark, table, tmp_path):
    rows_before = content(table)
    failing_df = spark.range(8).selectExpr(
        f"DATE '{Y20}' AS src_file_date",
        "IF(id = 7, raise_error('lost'), 'new') AS value",
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace_periods(failing_df, [Y19, Y20])
    assert content(table) == rows_before

    snapshot = Snapshot(spark, str(tmp_path / "snapshot"))
    snapshot.replace(table.read())
    with pytest.raises(PySparkException, match="lost"):
        snapshot.replace(failing_df)
    assert content(snapshot) == rows_before


def test_schema_evolution_adds_columns_but_rejects_type_changes(spark, table):
    table.overwrite(frame(spark, (Y21, 5), columns="extra int"))
    assert collect_sorted_rows(table.read(), "value", "extra") == [
        (None, 5),
        ("a", None),
        *[("b", None)] * 2,
    ]
    with pytest.raises(SchemaConflict, match="extra"):
        table.overwrite(frame(spark, (Y19, "five"), columns="extra string"))
    assert table.read().count() == 4


def test_table_includes_externally_written_parquet_data(spark, tmp_path):
    frame(spark, (Y19, "a")).write.partitionBy("src_file_date").parquet(
        str(tmp_path / "t")
    )
    table = Table(spark, str(tmp_path / "t"))
    table.overwrite(frame(spark, (Y20, 1), columns="extra int"))
    assert collect_sorted_rows(table.read(), "value", "extra") == [
        (None, 1),
        ("a", None),
    ]


def test_partition_values_support_nulls_and_special_characters(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), ("name",))
    table.overwrite(
        local_frame(spark, [(None, 1), ("a/b=[c]%", 2), ("d", 3)], "name string, n int")
    )
    assert set(table.partitions()) == {(None,), ("a/b=[c]%",), ("d",)}
    table.clear([(None,), ("a/b=[c]%",)])
    assert collect_sorted_rows(table.read(), "n") == [(3,)]


def test_period_filter_prunes_partitions(table, capsys):
    table.read().filter(f"src_file_date = '{Y19}'").explain("formatted")
    assert "PartitionFilters: [isnotnull(src_file_date" in capsys.readouterr().out


def test_publish_keeps_catalog_entry_in_sync_with_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"))
    table_name = "spark_catalog.publishing.payments"
    table.overwrite(frame(spark, (Y19, "a")))
    assert collect_sorted_rows(publish(table, table_name), "value") == [("a",)]

    table.overwrite(frame(spark, (Y20, "b", 1), columns="value string, extra int"))
    expected = [("a", None), ("b", 1)]
    assert collect_sorted_rows(publish(table, table_name), "value", "extra") == expected

    files_before = table.read().inputFiles()
    spark.sql("DROP SCHEMA publishing CASCADE")
    assert collect_sorted_rows(publish(table, table_name), "value", "extra") == expected
    assert table.read().inputFiles() == files_before

    other_table = Table(spark, str(tmp_path / "other"))
    other_table.overwrite(frame(spark, (Y19, "z")))
    with pytest.raises(SchemaConflict, match="other data"):
        publish(other_table, table_name)


def test_change_log_returns_latest_row_per_key_across_compactions_and_replays(
    spark, tmp_path
):
    schema = "key string, value int"
    log = ChangeLog(spark, str(tmp_path / "log"), schema, ["key"], compact_every=2)
    assert collect_sorted_rows(log.read()) == []
    batches = [[("a", 0), (None, 0)], [("b", 1)], [("a", 2)], [], [], [(None, 5)]]
    for batch_id, changes in enumerate(batches):
        log.write(local_frame(spark, changes, schema), batch_id)
    log.write(local_frame(spark, batches[5], schema), 5)
    assert collect_sorted_rows(log.read()) == [(None, 5), ("a", 2), ("b", 1)]
    assert collect_sorted_rows(log.read(before=5)) == [(None, 0), ("a", 2), ("b", 1)]
    assert collect_sorted_rows(
        log.read(among=local_frame(spark, [("b",)], "key string"))
    ) == [("b", 1)]


def test_change_log_partition_count_is_bounded(spark, tmp_path):
    schema = "key int, value int"
    log = ChangeLog(spark, str(tmp_path / "log"), schema, ["key"], compact_every=3)
    for batch_id in range(40):
        log.write(
            local_frame(spark, [(batch_id % 7, batch_id)] * (batch_id % 5 > 0), schema),
            batch_id,
        )
    assert collect_sorted_rows(log.read()) == sorted(
        {batch % 7: batch for batch in range(40) if batch % 5}.items()
    )
    assert len(list((tmp_path / "log").glob("slot=*"))) == 6


def test_bucketed_change_log_reads_only_buckets_for_requested_keys(spark, tmp_path):
    schema, expected = "key int, value int", {}
    log = ChangeLog(
        spark,
        str(tmp_path / "log"),
        schema,
        ["key"],
        compact_every=2,
        rows_per_bucket=20,
    )
    for batch_id, keys in enumerate([range(30), range(20, 300), [], [7], [8], [7, 9]]):
        expected |= dict.fromkeys(keys, batch_id)
        log.write(
            local_frame(spark, [(key, batch_id) for key in keys], schema), batch_id
        )
    assert (
        collect_sorted_rows(log.read()) == sorted(expected.items())
        and len(log.read().inputFiles()) == 16 + 2
    )
    for key, file_count in ((7, 2), (8, 1)):
        lookup_df = log.read(among=local_frame(spark, [(key,)], "key bigint"))
        assert (
            collect_sorted_rows(lookup_df) == [(key, expected[key])]
            and len(lookup_df.inputFiles()) == file_count
        )


def test_shared_folder_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert shared_folder(spark).startswith(f"file:{checkpoint_dir}/")
    assert new_shared_path(spark, "x") != new_shared_path(spark, "x")
