"""Tests for loading and auditing a multi-root table, using synthetic files and deliberately corrupted rows."""

import pytest

from annals.cli import main
from annals.datasets import GENERAL
from annals.plans import roots, waves
from annals.plans.roots import audit_roots, load_changed_roots
from annals.sinks.sharded import ShardedTable
from annals.sinks.table import Snapshot
from annals.sources.csv_files import UnloadableFile
from tests.archives import GENERAL_2020, OLDER_2020, write_files
from tests.compare import collect_sorted_rows
from tests.landings import (
    EARLIER,
    TODAY,
    Y19,
    Y20,
    Y21,
    list_table_files,
    write_landing_files,
)
from tests.odd_tables import zip_bytes


@pytest.fixture
def sharded(spark, tmp_path) -> ShardedTable:
    return ShardedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def scanned(monkeypatch) -> list[tuple]:
    """Record the root ID and period of every scanned file."""
    scanned_shards = []
    original_scan = waves.scan_typed

    def scan_spy(spark, dataset, files, load_date):
        scanned_shards.extend((file.root_id, file.period) for file in files)
        return original_scan(spark, dataset, files, load_date)

    for module in (roots, waves):
        monkeypatch.setattr(module, "scan_typed", scan_spy)
    return scanned_shards


def test_load_reads_only_changed_files_and_rerun_is_noop(sharded, tmp_path, scanned):
    file_names_by_root = {
        1: OLDER_2020,
        2: GENERAL_2020,
        3: OLDER_2020,
        300: GENERAL_2020,
    }
    initial_files = {
        f"{root_id}/main/{name}": b"Period,Root ID\r\nold,x\r\n"
        for root_id, name in file_names_by_root.items()
    }
    load_changed_roots(
        sharded, GENERAL, write_files(tmp_path / "first", initial_files), EARLIER
    )
    unaffected_files = {
        path
        for path in list_table_files(sharded.table)
        if path.parent.name == "src_root_group=1"
    }
    incoming_files = {
        f"1/main/{GENERAL_2020}": b"Action,Period\n,new\n,new\n",
        f"2/main/{OLDER_2020}": b"Period\nstale\n",
        f"3/main/{GENERAL_2020}": b"Period\r\n \r\n",
        f"-4/main/{GENERAL.prefix}2021.csv": b"Period\nnew",
    }
    landing_dir = write_files(tmp_path / "second", incoming_files)
    scanned.clear()
    assert collect_sorted_rows(
        load_changed_roots(sharded, None, landing_dir, TODAY, files_per_wave=2)
    ) == [
        (-4, Y21, "added", f"{GENERAL.prefix}2021.csv", 0, 1),
        (1, Y20, "replaced", GENERAL_2020, 1, 2),
        (2, Y20, "skipped", GENERAL_2020, 1, 1),
        (3, Y20, "replaced", GENERAL_2020, 1, 0),
        (300, Y20, "kept", GENERAL_2020, 1, 1),
    ]
    assert collect_sorted_rows(
        sharded.read(), "src_root_id", "period", "load_date"
    ) == [
        (-4, "new", TODAY),
        (1, "new", TODAY),
        (1, "new", TODAY),
        (2, "old", EARLIER),
        (300, "old", EARLIER),
    ]
    files_after_load = list_table_files(sharded.table)
    assert {
        row.action
        for row in load_changed_roots(sharded, None, landing_dir, TODAY).collect()
    } == {"skipped", "kept"}
    assert sorted(scanned) == [(-4, Y21), (1, Y20), (3, Y20)]
    assert unaffected_files and unaffected_files < files_after_load == list_table_files(
        sharded.table
    )


def test_invalid_header_in_any_batch_fails_load_before_first_write(sharded, tmp_path):
    files = {
        f"{300 * n}/main/{GENERAL_2020}": b"A,A\n1,2\n" if n == 3 else b"A\n1\n"
        for n in range(6)
    }
    with pytest.raises(UnloadableFile, match="clashing"):
        load_changed_roots(
            sharded,
            GENERAL,
            write_files(tmp_path / "landing", files),
            TODAY,
            files_per_wave=1,
        )
    assert not sharded.table.exists()


def test_audit_reloads_only_corrupted_shard(
    spark, no_broadcast, sharded, tmp_path, scanned
):
    landing_dir = tmp_path / "landing"
    diff_snapshot = Snapshot(spark, str(tmp_path / "differences"))
    for root_id in (1, 2, 300):
        write_landing_files(
            landing_dir / f"{root_id}/main",
            y2020=f"Period,Root ID\n{root_id},\n{root_id},\n",
        )
    write_landing_files(landing_dir / "2/main", y2019="Period\n")
    load_changed_roots(sharded, GENERAL, str(landing_dir), EARLIER)
    # Move one row to a root with no source files, so the year as a whole still matches its source files.
    single_row_df = sharded.read([(Y20, 1)]).limit(1)
    sharded.replace(
        single_row_df.union(single_row_df.replace(1, 9, "src_root_id")),
        [(Y20, 1), (Y20, 9)],
    )
    scanned.clear()
    assert collect_sorted_rows(
        audit_roots(
            sharded, None, str(landing_dir), diff_snapshot, TODAY, files_per_wave=3
        )
    ) == [
        (1, Y20, 2, 1, 1, 0, "reloaded", 2),
        (2, Y19, 0, 0, 0, 0, "sound", 0),
        (2, Y20, 2, 2, 0, 0, "sound", 2),
        (9, Y20, 0, 1, 0, 1, "orphaned", 1),
        (300, Y20, 2, 2, 0, 0, "sound", 2),
    ]
    unmatched_rows = collect_sorted_rows(
        diff_snapshot.read(), "src_root_id", "period", "_missing", "_extra"
    )
    assert unmatched_rows == [(1, "1", 1, 0), (9, "1", 0, 1)]
    assert dict(collect_sorted_rows(sharded.read(), "src_root_id", "load_date")) == {
        1: TODAY,
        2: EARLIER,
        9: EARLIER,
        300: EARLIER,
    }
    assert [scanned.count((root_id, Y20)) for root_id in (1, 2, 300)] == [3, 1, 1]


def test_cli_commands_reuse_archive_load_settings(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("annals.cli.DATASETS", [GENERAL])
    multiline_csv = b'Physician_Profile_ID,Note\n007,"two\nlines"\n'
    landing_dir = write_files(
        tmp_path / "landing",
        {"1/archives/PGYR20_P011824.ZIP": zip_bytes([(GENERAL_2020, multiline_csv)])},
    )
    common_args = [landing_dir, "rooted", "--warehouse", str(tmp_path / "warehouse")]
    main(["publish-archives", *common_args, "--rename", "--multiline"])
    write_files(tmp_path / "landing", {f"300/main/{GENERAL_2020}": multiline_csv})
    main(["load-roots", *common_args])
    main(["audit-roots", *common_args])
    stdout = capsys.readouterr().out
    assert [
        stdout.count(action) for action in ("skipped", "added", "sound", "reloaded")
    ] == [1, 1, 2, 0]
    rows = collect_sorted_rows(
        spark.table("rooted.general"), "src_root_id", "profile_id", "note"
    )
    assert rows == [(1, "007", "two\nlines"), (300, "007", "two\nlines")]
