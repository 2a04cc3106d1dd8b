"""Tests for partition isolation and write protection of streaming file sink tables, using synthetic rows."""

import pytest
from pyspark.errors import PySparkException

from annals.plans.compaction import adopt, compact
from annals.runtime import local_frame
from annals.sinks.catalog import publish
from annals.sinks.hadoop import Folder
from annals.sinks.partitions import to_partitions
from annals.sinks.sharded import ShardedTable
from annals.sinks.table import NotWritable, Table
from tests.compare import collect_sorted_rows
from tests.landings import Y18, Y19, Y20, Y21, list_table_files


def frame(spark, *rows, columns="value string"):
    return local_frame(spark, rows, f"src_file_date date, {columns}")


@pytest.fixture
def listed(spark, monkeypatch):
    """Return a function that counts (entries listed by the library, files listed by Spark) since its last call."""
    metric = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    listing_stats = {"own": [], "spark": metric.getCount()}
    original_glob = Folder.glob

    def glob_spy(folder, pattern, limit=None):
        matches = original_glob(folder, pattern)
        listing_stats["own"].append(0 if pattern.startswith("_") else len(matches))
        return matches[:limit]

    def get_and_reset_counts() -> tuple[int, int]:
        counts = sum(listing_stats["own"]), metric.getCount() - listing_stats["spark"]
        listing_stats.update(own=[], spark=metric.getCount())
        return counts

    monkeypatch.setattr(Folder, "glob", glob_spy)
    return get_and_reset_counts


@pytest.fixture
def streamed(spark, tmp_path) -> Table:
    """Return a file sink table with two committed batches and an uncommitted file simulating a failed batch."""
    for value in "ab":
        df = frame(spark, (Y19, value), (Y20, value))
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        writer = (
            spark.readStream.schema(df.schema)
            .parquet(str(tmp_path / "inbox"))
            .writeStream
        )
        writer = writer.partitionBy("src_file_date").option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        writer.trigger(availableNow=True).start(
            str(tmp_path / "streamed")
        ).awaitTermination()
    committed_file = next((tmp_path / "streamed").glob("*/*.parquet"))
    committed_file.with_name("part-failed.parquet").write_bytes(
        committed_file.read_bytes()
    )
    return Table.open(spark, str(tmp_path / "streamed"))


def test_replace_read_and_publish_list_only_target_partitions(
    spark, tmp_path, listed, monkeypatch
):
    table = Table(spark, str(tmp_path / "t"), ("day", "shard"))
    table_name = "spark_catalog.wide.t"
    df = local_frame(spark, [(7, 7, "old")], "day int, shard int, value string")
    table.overwrite(df)
    publish(table, table_name)
    [data_file] = (tmp_path / "t").glob("*/*/*.parquet")
    for partition_dir in (
        tmp_path / "t" / f"day={n // 100}" / f"shard={n % 100}"
        for n in range(10_000)
        if n != 707
    ):
        partition_dir.mkdir(parents=True)
        (partition_dir / data_file.name).hardlink_to(data_file)
    listed()

    table.replace(df.replace("old", "new"), [(7, 7)])
    assert listed() == (1, 0)
    assert collect_sorted_rows(
        table.read([(7, 7), (8, 8), (500, 0)]), "value", "day"
    ) == [("new", 7), ("old", 8)]
    assert listed() == (2, 2)

    table.replace(df.replace(7, 100), [(100, 100)])
    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", None)
    published_df = publish(table, table_name)
    assert listed() == (2, 0)
    assert collect_sorted_rows(published_df, "value", "day") == [
        ("new", 7),
        ("old", 100),
    ]


def test_replacing_root_does_not_list_other_groups(spark, tmp_path, listed):
    sharded = ShardedTable(spark, str(tmp_path))
    columns = "src_root_id bigint, value string"
    old_rows = [(Y20, root_id, "old") for root_id in range(0, 5120, 128)]
    sharded.replace(
        frame(spark, *old_rows, columns=columns),
        [row[:2] for row in old_rows],
        gather=True,
    )
    listed()
    sharded.replace(frame(spark, (Y20, 0, "new"), columns=columns), [(Y20, 0)])
    assert max(listed()) <= 2
    assert collect_sorted_rows(sharded.read(), "src_root_id", "value") == [
        (0, "new"),
        *(row[1:] for row in old_rows[1:]),
    ]


def test_partition_directory_names_match_spark(spark, tmp_path):
    values = [
        None,
        "".join(map(chr, range(1, 50))),
        "".join(map(chr, range(50, 128))),
        "é 😀+%41",
        "null",
    ]
    rows = [(value, index % 2 == 0, index) for index, value in enumerate(values)]
    table = Table(spark, str(tmp_path / "a table [1]"), ("name", "flag"))
    table.replace(
        local_frame(spark, rows, "name string, flag boolean, n int"),
        [row[:2] for row in rows],
    )
    assert table.filled(
        [*(row[:2] for row in rows), ("absent", True)]
    ) == to_partitions(row[:2] for row in rows)
    assert collect_sorted_rows(table.read([("", True), rows[2][:2]]), "n") == [
        (0,),
        (2,),
    ]
    assert (
        table.read([]).collect() == [] and table.read([]).dtypes == table.read().dtypes
    )
    with pytest.raises(ValueError, match="outside"):
        table.replace(table.read(), [row[:2] for row in rows[1:]])


def test_publish_syncs_all_writes_since_last_publish(spark, tmp_path, monkeypatch):
    location = str(tmp_path / "t 1%")
    table_name = "spark_catalog.catching_up.t"
    Table(spark, location).overwrite(frame(spark, (Y18, "a"), (Y19, "b")))
    publish(Table(spark, location), table_name)

    table = Table(spark, location)
    table.replace_periods(frame(spark, (Y20, "c"), (None, "d")), [Y18, Y20, None])
    table.append_once(frame(spark, (Y21, "e")), "stream", 0)
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            frame(spark, (Y19, "x"))
            .repartition(1)
            .filter("raise_error(value || ' lost') IS NULL"),
            [(Y19,)],
        )
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.catalog), "recoverPartitions", None)
        for _ in range(2):
            assert collect_sorted_rows(
                publish(Table(spark, location), table_name), "value"
            ) == [("b",), ("c",), ("d",), ("e",)]
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 4

    frame(spark, (Y18, "foreign")).write.mode("append").partitionBy(
        "src_file_date"
    ).parquet(location)
    assert (
        publish(table, table_name).count(),
        publish(table, table_name, rescan=True).count(),
    ) == (4, 5)


def test_published_table_stays_readable_when_files_are_replaced(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"))
    table_name = "spark_catalog.readable.t"
    table.append(frame(spark, (Y19, "a"), *[(Y20, "b")] * 4).repartition(4))
    assert len(collect_sorted_rows(publish(table, table_name))) == 5
    compact(Table.open(spark, table.location))
    assert collect_sorted_rows(spark.table(table_name), "value") == [
        ("a",),
        *[("b",)] * 4,
    ]
    table.replace_periods(
        frame(spark, (Y20, "c"), (Y21, "unpublished")), [Y19, Y20, Y21]
    )
    assert collect_sorted_rows(spark.table(table_name), "value") == [("c",)]
    spark.sql(f"DROP TABLE {table_name}")
    table.clear([(Y20,)])
    assert table.names() == []


def test_writes_without_explicit_partitions_are_published_without_rescan(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "t"))
    table_name = "spark_catalog.unnamed.t"
    table.overwrite(frame(spark, (Y18, "a"), (Y19, "b")))
    publish(table, table_name)
    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", None)

    def write_and_publish(write_fn, df) -> tuple[set, str]:
        start_offset = table.journal.length()
        write_fn(df)
        published_values = "".join(
            value
            for (value,) in collect_sorted_rows(publish(table, table_name), "value")
        )
        return {
            day and int(day[:4])
            for (day,) in table.journal.between(start_offset, table.journal.length())
        }, published_values

    assert write_and_publish(
        table.append, frame(spark, (Y19, "c"), (Y20, "d"), (None, "e"))
    ) == ({2019, 2020, None}, "abcde")
    assert write_and_publish(
        table.overwrite, frame(spark, (Y19, "f"), (Y21, "g")).repartition(3)
    ) == ({2019, 2021}, "adefg")
    assert write_and_publish(table.append, frame(spark)) == (set(), "adefg")
    assert write_and_publish(
        table.overwrite, frame(spark, (Y18, "x")).distinct().filter("rand() > 2")
    ) == (set(), "adefg")
    assert write_and_publish(table.replace_all, frame(spark, (Y20, "h"))) == (
        {2018, 2019, 2020, 2021, None},
        "h",
    )
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 1


def test_observed_partitions_match_partition_directories(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), ("key", "flag", "n"))
    rows = [
        (key, key == "null", -len(key or ""), "v")
        for key in (None, "", "a/b=c", "é +%41", "null")
    ]
    start_offset = table.journal.start()
    table.append(
        local_frame(spark, rows, "key string, flag boolean, n int, written string")
    )
    assert table.journal.between(start_offset, table.journal.length()) == set(
        table.partitions()
    )
    assert len(table.partitions()) == 4


def test_rescan_recovers_append_interrupted_before_journal_commit(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "t"))
    table_name = "spark_catalog.unsettled.t"
    table.overwrite(frame(spark, (Y18, "a")))
    publish(table, table_name)
    with monkeypatch.context() as patch:
        patch.setattr(table.journal, "settle", lambda partitions: None)
        table.append(frame(spark, (Y19, "b")))
    table.append(frame(spark, (Y20, "c")))
    assert collect_sorted_rows(publish(table, table_name), "value") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_stream_can_append_to_published_table(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path / "t"))
    table_name = "spark_catalog.fed.t"
    df = frame(spark, (Y19, "b"))
    table.overwrite(frame(spark, (Y18, "a")))
    publish(table, table_name)
    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", None)
    df.write.parquet(str(tmp_path / "inbox"))
    writer = (
        spark.readStream.schema(df.schema).parquet(str(tmp_path / "inbox")).writeStream
    )
    writer = writer.foreachBatch(lambda batch_df, _: table.append(batch_df)).option(
        "checkpointLocation", f"{tmp_path}/c"
    )
    assert writer.trigger(availableNow=True).start().awaitTermination(60)
    assert collect_sorted_rows(publish(table, table_name), "value") == [("a",), ("b",)]


def test_append_once_is_idempotent_after_interrupted_file_move(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    df = frame(spark, (Y19, "a"), (Y20, "b"))
    original_move = Folder.move

    def failing_move(folder, name, new_name):
        if str(Y20) in name:
            raise OSError("stopped")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", failing_move)
        table.append_once(df, "stream", 0)
    assert collect_sorted_rows(table.read(), "value") == [("a",)]
    for stream_id, batch_id in [
        ("stream", 0),
        ("stream", 0),
        ("other", 0),
        ("stream", 1),
        ("stream", 1),
    ]:
        table.append_once(df, stream_id, batch_id)
    assert collect_sorted_rows(table.read(), "value") == [("a",)] * 3 + [("b",)] * 3


def test_file_sink_table_rejects_all_writes(spark, streamed):
    files_before = list_table_files(streamed)
    df = frame(spark, (Y20, "new"))
    write_fns = [
        lambda: streamed.overwrite(df),
        lambda: streamed.append(df),
        lambda: streamed.append_once(df, "stream", 0),
        lambda: streamed.replace_periods(df, [Y19, Y20]),
        lambda: streamed.clear([(Y19,)]),
        lambda: streamed.rewrite(df),
        lambda: compact(streamed),
        lambda: publish(streamed, "spark_catalog.default.streamed"),
        lambda: Table(
            spark, f"{streamed.location}/src_file_date={Y19}", ("value",)
        ).overwrite(df),
    ]
    for write_fn in write_fns:
        with pytest.raises(NotWritable, match="file sink"):
            write_fn()
    assert list_table_files(streamed) == files_before
    assert (
        streamed.read().count() == 4
        and streamed.read([(Y19,)]).count() == streamed.read([(Y20,)]).count() == 2
    )


def test_adopt_copies_committed_file_sink_rows_to_writable_table(
    spark, streamed, tmp_path
):
    table = adopt(streamed, str(tmp_path / "adopted"))
    assert (
        collect_sorted_rows(table.read()) == collect_sorted_rows(streamed.read())
        and len(table.read().inputFiles()) == 2
    )
    table.replace_periods(frame(spark, (Y20, "new")), [Y20])
    assert collect_sorted_rows(table.read(), "value") == [("a",), ("b",), ("new",)]
    with pytest.raises(NotWritable, match="already holds"):
        adopt(streamed, table.location)


def test_compaction_uses_stored_partition_columns(spark, tmp_path):
    stored_table = Table(
        spark,
        str(tmp_path / "t [1] 5%"),
        ("src_file_date", "name"),
        "csv",
        {"header": "true"},
    )
    df = frame(
        spark,
        (Y19, "a/b", 1),
        (Y19, None, 2),
        (Y20, "a/b", 3),
        columns="name string, n int",
    )
    for _ in range(3):
        stored_table.append(df)
    with pytest.raises(NotWritable, match="partitioned by"):
        compact(Table(spark, stored_table.location))

    table = Table.open(spark, stored_table.location)
    rows_before = collect_sorted_rows(stored_table.read())
    assert [
        row[:4] for row in collect_sorted_rows(compact(table, partitions=[(Y19, None)]))
    ] == [(Y19, None, 3, 1)]
    assert [row[:4] for row in collect_sorted_rows(compact(table))] == [
        (Y19, None, 1, 1),
        (Y19, "a/b", 3, 1),
        (Y20, "a/b", 3, 1),
    ]
    assert (
        collect_sorted_rows(table.read()) == rows_before
        and len(table.read().inputFiles()) == 3
    )


def test_open_infers_partition_columns_of_externally_written_table(spark, tmp_path):
    frame(spark, (Y19, "a", 1), columns="name string, n int").write.partitionBy(
        "name", "n"
    ).parquet(f"{tmp_path}/t")
    assert Table.open(spark, f"{tmp_path}/t").partition_by == ("name", "n")
    with pytest.raises(FileNotFoundError):
        Table.open(spark, f"{tmp_path}/absent")


def test_publish_always_rescans_and_never_modifies_externally_written_table(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        publish(table, "spark_catalog.foreign.t")
    for expected_count, period in enumerate((Y19, Y20), 1):
        frame(spark, (period, "a")).write.mode("append").partitionBy(
            "src_file_date"
        ).parquet(table.location)
        files_before = list_table_files(table)
        assert (
            publish(table, "spark_catalog.foreign.t").count() == expected_count
            and list_table_files(table) == files_before
        )


def test_journal_records_entries_only_after_start(spark, tmp_path):
    journal = Table(spark, str(tmp_path)).journal
    journal.record([("unrecorded",)])
    assert (journal.length(), journal.start(), journal.start()) == (0, 1, 1)
    for offset in range(1, 18):
        journal.record([(str(offset),)])
        assert journal.length() == offset + 1
    assert journal.between(16, 18) == {("16",), ("17",)}
    assert journal.between(0, 18) is None and journal.between(19, 18) is None
