"""Tests for persisting a table's load settings and migrating them without the source files, using synthetic data."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from annals.cli import main
from annals.datasets import DATASETS, GENERAL, RESEARCH, ColumnTypes
from annals.plans.audit import audit_table
from annals.plans.ingest import load_table
from annals.plans.migration import Migration, migrate_table
from annals.plans.settings import apply_stored_settings
from annals.plans.shards import load_archives
from annals.sinks.catalog import publish
from annals.sinks.table import NotWritable, SchemaConflict, Snapshot, Table
from tests.archives import GENERAL_2020, write_files
from tests.compare import collect_sorted_rows
from tests.landings import EARLIER, TODAY, list_table_files, write_landing_files
from tests.odd_tables import zip_bytes

MULTILINE_NOTE_CSV = 'Record_ID,Physician_Profile_ID,Note\n1,007,"two\nlines"\n'
EXPECTED_LOADED_ROW = ("1", "007", "two\nlines")

RESEARCH_WITHOUT_DATES = replace(RESEARCH, types=replace(RESEARCH.types, dates=()))
TYPES_WITH_DATE = ColumnTypes(dates=["date_of_payment"])
OLD_FILES = {
    "y2018": "Record_ID,Amount,Physician_Profile_ID,Date_of_Payment,Note\n1,0.105,007,01/02/2018, a \n2,$5,,1/2/18,\n",
    "y2019": f"Record_ID,{RESEARCH.amount},Profile_ID,Date_of_Payment\n3,7,008,12/31/2019\n3,7,008,12/31/2019\n",
}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def old_table(table, tmp_path) -> Table:
    load_table(
        table,
        write_landing_files(tmp_path / "old", RESEARCH, **OLD_FILES),
        EARLIER,
        RESEARCH_WITHOUT_DATES,
    )
    return table


def get_audit_actions(table: Table, landing_dir: str) -> set[str]:
    diff_snapshot = Snapshot(table.spark, f"{table.location}_differences")
    return {
        row.action
        for row in audit_table(table, None, landing_dir, diff_snapshot, TODAY).collect()
    }


def test_archive_loads_persist_settings(spark, tmp_path):
    datasets_with_renames = [GENERAL.with_renames(GENERAL.former_columns)]
    for root_id, settings in enumerate(
        [
            {"datasets": datasets_with_renames, "multiline": True},
            {"datasets": [GENERAL]},
        ]
    ):
        archive = {
            f"{root_id}/archives/PGYR20_P011824.ZIP": zip_bytes(
                [(GENERAL_2020, MULTILINE_NOTE_CSV.encode())]
            )
        }
        load_result = load_archives(
            spark,
            write_files(tmp_path / "landing", archive),
            str(tmp_path / "w"),
            TODAY,
            **settings,
        )
    rows = collect_sorted_rows(
        load_result.tables["general"].read(),
        "src_root_id",
        "record_id",
        "profile_id",
        "note",
    )
    assert rows == [(0, *EXPECTED_LOADED_ROW), (1, *EXPECTED_LOADED_ROW)]


def test_dataset_settings_apply_only_to_new_columns(old_table):
    extended_dataset = replace(
        RESEARCH,
        types=ColumnTypes(ints=["sites", "note"], dates=["date_of_payment"]),
        renames={"a": "b"},
    )
    resolved_dataset = apply_stored_settings(old_table, extended_dataset)
    assert resolved_dataset.types.named() == {
        "sites": "int",
        "program_year": "int",
        RESEARCH.amount: "double",
    }
    assert resolved_dataset.renames == {"a": "b"}
    with pytest.raises(SchemaConflict, match="Migrate"):
        apply_stored_settings(old_table, RESEARCH.with_renames(RESEARCH.former_columns))


def test_migrated_table_matches_fresh_load_with_new_settings(
    spark, old_table, tmp_path
):
    table_name = "spark_catalog.migrating.research"
    fresh_table = Table(spark, str(tmp_path / "fresh"))
    load_table(
        fresh_table,
        str(tmp_path / "old"),
        EARLIER,
        RESEARCH.with_renames(RESEARCH.former_columns),
    )
    publish(old_table, table_name)
    assert get_audit_actions(old_table, str(tmp_path / "old")) == {"sound"}
    assert collect_sorted_rows(
        migrate_table(old_table, RESEARCH.former_columns, TYPES_WITH_DATE)
    ) == [
        ("amount", RESEARCH.amount, "string", "double", 2, 1, 0),
        ("date_of_payment", "date_of_payment", "string", "date", 4, 1, 0),
        ("physician_profile_id", "profile_id", "string", "string", 1, 0, 0),
    ]
    published_df = publish(old_table, table_name)
    expected_df = fresh_table.read()
    assert dict(published_df.dtypes) == dict(expected_df.dtypes)
    assert collect_sorted_rows(
        published_df, *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        published_df.filter("record_id = '1'"), "_exact_amount", "note"
    ) == [(Decimal("0.11"), " a ")]

    migrated_files = list_table_files(old_table)
    assert not any("_rewrite" in path.parts[-4] for path in migrated_files)
    assert (
        migrate_table(old_table, RESEARCH.former_columns, TYPES_WITH_DATE).collect()
        == []
    )
    assert (
        get_audit_actions(old_table, str(tmp_path / "old")) == {"sound"}
        and list_table_files(old_table) == migrated_files
    )

    load_table(
        Table.open(spark, old_table.location),
        write_landing_files(tmp_path / "new", RESEARCH, y2021=OLD_FILES["y2018"]),
        TODAY,
    )
    added_df = publish(old_table, table_name).filter(
        f"load_date = '{TODAY}' AND record_id = '1'"
    )
    assert collect_sorted_rows(
        added_df, RESEARCH.amount, "profile_id", "date_of_payment"
    ) == [(0.105, "007", date(2018, 1, 2))]


def test_migration_refreshes_only_catalog_entries_still_pointing_to_table(
    spark, old_table
):
    retained_name = "spark_catalog.renaming.kept"
    reassigned_name = "spark_catalog.renaming.given_away"
    for table_name in (retained_name, reassigned_name):
        publish(old_table, table_name).collect()
    spark.sql(f"DROP TABLE {reassigned_name}")
    spark.sql(f"CREATE VIEW {reassigned_name} AS SELECT 1 AS other")
    migrate_table(old_table, RESEARCH.former_columns, TYPES_WITH_DATE)
    assert collect_sorted_rows(
        spark.table(retained_name), *old_table.read().columns
    ) == collect_sorted_rows(old_table.read())
    assert "amount" not in spark.table(retained_name).columns and spark.table(
        reassigned_name
    ).columns == ["other"]


def test_renamed_column_only_fills_nulls_and_renames_accumulate(table, tmp_path):
    load_table(
        table,
        write_landing_files(tmp_path / "main", y2020="A,B,X,Y\n1,,x,y\n2,3\n4,4\n"),
        TODAY,
        GENERAL,
    )
    renames = {"a": "b", "x": "y", "y": "z"}
    assert ("a", "b", "string", "int", 3, 0, 1) in collect_sorted_rows(
        migrate_table(table, renames, ColumnTypes(ints=["b"]))
    )
    migrate_table(table, renames, ColumnTypes(ints=["b"]))
    assert collect_sorted_rows(table.read(), "b", "y", "z") == [
        (1, "x", "y"),
        (3, None, None),
        (4, None, None),
    ]

    migrate_table(
        table, {"b": "c", GENERAL.amount: "total"}, ColumnTypes(doubles=["c"])
    )
    load_table(
        table,
        write_landing_files(
            tmp_path / "later", y2021=f"A,{GENERAL.amount}\n5.5,2.25\n"
        ),
        TODAY,
    )
    assert collect_sorted_rows(table.read(), "c", "total", "_exact_amount")[-2:] == [
        (4, None, None),
        (5.5, 2.25, Decimal("2.25")),
    ]


def test_migration_rejects_changes_that_need_raw_values_or_alter_lineage(old_table):
    files_before = list_table_files(old_table)
    for renames, types in [
        ({}, ColumnTypes(ints=[RESEARCH.amount])),
        ({RESEARCH.amount: "note"}, ColumnTypes()),
        ({"note": "load_date"}, ColumnTypes()),
        ({"src_file_name": "name"}, ColumnTypes()),
    ]:
        with pytest.raises(SchemaConflict):
            migrate_table(old_table, renames, types)
    assert list_table_files(old_table) == files_before


def test_task_failure_during_migration_leaves_table_unchanged(old_table, monkeypatch):
    files_before = list_table_files(old_table)
    original_rows_fn = Migration.rows
    failing_predicate = "IF(record_id = 2, raise_error('lost'), true)"
    monkeypatch.setattr(
        Migration, "rows", lambda self: original_rows_fn(self).filter(failing_predicate)
    )
    with pytest.raises(PySparkException, match="lost"):
        migrate_table(old_table, RESEARCH.former_columns, TYPES_WITH_DATE)
    assert (
        list_table_files(old_table) == files_before
        and apply_stored_settings(old_table).renames == {}
    )


def test_migration_interrupted_during_swap_resumes_without_data_loss(
    old_table, tmp_path, monkeypatch
):
    expected_ids = collect_sorted_rows(
        Migration(old_table, RESEARCH.former_columns, TYPES_WITH_DATE).rows(),
        "record_id",
    )
    original_writer = Table._writer

    def failing_writer(table, df, overwrite_mode="static"):
        if overwrite_mode == "dynamic":
            # Simulate a partial swap: a partition's old files are deleted before the new ones are moved in.
            table._empty_around(table._one_file_each(table.partitions())[:1])
            raise OSError("stopped")
        return original_writer(table, df, overwrite_mode)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_writer", failing_writer)
        migrate_table(old_table, RESEARCH.former_columns, TYPES_WITH_DATE)
    rows_after_failure = collect_sorted_rows(old_table.read())
    with pytest.raises(NotWritable, match="stopped"):
        load_table(old_table, str(tmp_path / "old"), TODAY)

    migrate_table(old_table, RESEARCH.former_columns, TYPES_WITH_DATE)
    assert (
        collect_sorted_rows(old_table.read()) == rows_after_failure
        and collect_sorted_rows(old_table.read(), "record_id") == expected_ids
    )
    assert not any("_rewrite" in path for path in old_table.read().inputFiles())


def test_cli_commands_share_stored_table_settings(spark, tmp_path, capsys):
    for dataset in DATASETS:
        landing_dir = write_landing_files(
            tmp_path / "main", dataset, y2020=MULTILINE_NOTE_CSV
        )
    target_args = ["kept", "--warehouse", str(tmp_path / "w")]
    table_location = f"{tmp_path}/w/spark_catalog/kept/general"
    main(["load", landing_dir, *target_args, "--multiline"])
    migration_args = [
        "--renames",
        "physician_profile_id=profile_id",
        "--ints",
        "record_id",
    ]
    main(
        [
            "migrate",
            table_location,
            *migration_args,
            "--name",
            "spark_catalog.kept.general",
        ]
    )
    main(["settings", table_location])
    assert "physician_profile_id" in capsys.readouterr().out
    main(["audit", landing_dir, *target_args])
    assert capsys.readouterr().out.count("sound") == len(DATASETS)
    main(["promote", "kept", "spark_catalog", "shown", *target_args[1:]])
    assert collect_sorted_rows(
        spark.table("shown.general"), "record_id", "profile_id", "note"
    ) == [(1, *EXPECTED_LOADED_ROW[1:])]
