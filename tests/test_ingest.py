"""Tests for ingestion from a landing folder, using synthetic files."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from annals.datasets import DATASETS, DELETED, GENERAL, RESEARCH
from annals.operators.projection import to_typed_rows
from annals.plans.gate import load_plausible
from annals.plans.incremental import load_changed
from annals.plans.ingest import (
    ingest,
    ingest_all,
    select_known_columns,
    load_folder,
    plan_load,
)
from annals.plans.load_reports import (
    build_period_report,
    build_schema_report,
    totals_by_program_year,
)
from annals.plans.quarantine import load_valid_lines
from annals.reports.payers import aggregate_by_payer_year
from annals.runtime import local_frame
from annals.sinks.table import Table
from annals.sources.csv_files import UnloadableFile, scan_csv
from annals.sources.records import SCHEMAS, add_payment_facts_to_loaded
from tests.compare import collect_sorted_rows

TODAY = date(2024, 2, 1)
Y19, Y20, Y21 = (date(year, 12, 31) for year in (2019, 2020, 2021))
HEADER = "Record_ID,Payer ID,Total_Amount_of_Payment_US_Dollars,Program_Year"


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "main").mkdir()
    return tmp_path / "main"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "general"))


def write_landing_file(folder, suffix: str, *lines: str, dataset=GENERAL) -> str:
    file_name = dataset.prefix + suffix
    (folder / file_name).write_text("".join(f"{line}\n" for line in lines))
    return file_name


def load(spark, landing, table, dataset=GENERAL, load_date=TODAY):
    return load_folder(spark, str(landing), {dataset.name: table}, load_date, [dataset])


def test_latest_files_are_published_as_one_typed_table(spark, landing, tmp_path):
    write_landing_file(landing, "2020_P06302023.csv", HEADER, "old,x,1,2020")
    latest_file_2020 = write_landing_file(
        landing,
        "2020_P01182024 rev+1.csv",
        HEADER,
        "1,007,0.1,2019",
        "",
        "1,007,0.1,2019",
    )
    file_2021 = write_landing_file(
        landing, "2021.csv", "Program.Year,New Column,Record_ID", "FY21,kept,2"
    )
    write_landing_file(landing, "2021.csv", "A B,A-B", "never,read", dataset=RESEARCH)

    for _ in range(2):
        df = ingest(spark, GENERAL, str(landing), "loads.general", TODAY, str(tmp_path))
        columns = (
            "record_id",
            "payer_id",
            GENERAL.amount,
            "program_year",
            "new_column",
        )
        assert collect_sorted_rows(
            df, *columns, "src_file_date", "src_file_name", "load_date"
        ) == [
            *[("1", "007", 0.1, 2019, None, Y20, latest_file_2020, TODAY)] * 2,
            ("2", None, None, None, "kept", Y21, file_2021, TODAY),
        ]
    published_df = spark.table("spark_catalog.loads.general")
    assert (
        dict(select_known_columns(published_df, GENERAL).dtypes)["date_of_payment"]
        == "date"
    )
    assert collect_sorted_rows(totals_by_program_year(published_df)) == [
        (None, 1, 0, Decimal(0), 0, 1),
        (2019, 2, 2, Decimal("0.20"), 0, 1),
    ]
    yearly_df = aggregate_by_payer_year(add_payment_facts_to_loaded(published_df))
    assert collect_sorted_rows(yearly_df) == [
        (None, 2021, 1, 0, 0),
        ("007", 2020, 2, Decimal("0.20"), 0),
    ]


def test_load_plan_has_no_shuffle_or_python_udfs(spark, landing, capsys):
    write_landing_file(landing, "2020.csv", HEADER, "1,a,1,2020")
    write_landing_file(landing, "2021.csv", "Record_ID", "2")
    df = scan_csv(spark, plan_load(spark, str(landing), [GENERAL]))
    to_typed_rows(df, GENERAL, TODAY).explain()
    plan = capsys.readouterr().out
    assert "FileScan csv" in plan
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize(
    "ending, header",
    [
        ("XXXX.csv", HEADER),
        ("2020.csv", "A B,A-B"),
        ("2020.csv", "Id,###"),
        ("2020.csv", "Id,"),
        ("2020.csv", "Id,Load Date"),
        ("2020.csv", "Physician_Profile_ID,Profile_ID"),
    ],
)
def test_unloadable_file_aborts_run_before_any_write(
    spark, landing, tmp_path, ending, header
):
    write_landing_file(landing, "2019.csv", HEADER, "1,a,1,2019")
    write_landing_file(landing, ending, header, "1,2", dataset=RESEARCH)
    datasets = [GENERAL, RESEARCH.with_renames(RESEARCH.former_columns)]
    with pytest.raises(UnloadableFile):
        ingest_all(
            spark,
            str(landing),
            "spark_catalog",
            "never",
            TODAY,
            str(tmp_path / "w"),
            datasets,
        )
    assert not (tmp_path / "w").exists()


def test_renames_apply_once_before_casting(spark, landing, table):
    write_landing_file(landing, "2020.csv", "A,B,Amount", "1,2,3.5", dataset=RESEARCH)
    load(
        spark,
        landing,
        table,
        RESEARCH.with_renames({"a": "b", "b": "c", "amount": RESEARCH.amount}),
    )
    assert collect_sorted_rows(table.read(), "b", "c", RESEARCH.amount) == [
        ("1", "2", 3.5)
    ]
    assert not {"a", "amount"} & set(table.read().columns)


def test_new_release_overwrites_only_its_own_partitions(
    spark, landing, table, tmp_path
):
    unchanged_file = write_landing_file(landing, "2019.csv", HEADER, "1,a,1,2019")
    write_landing_file(landing, "2020.csv", HEADER, "2,a,1,2020")
    write_landing_file(landing, "2021.csv", HEADER, "3,a,1,2021")
    write_landing_file(landing, "2022.csv", HEADER, "4,a,1,2022")
    load(spark, landing, table, load_date=date(2023, 7, 1))

    release_dir = tmp_path / "release"
    release_dir.mkdir()
    replacement_file = write_landing_file(
        release_dir, "2020_P01182024.csv", "Record_ID,Note", "5,n", "5,n"
    )
    write_landing_file(release_dir, "2021_P01182024.csv", "Record_ID,Only_A_Heading")
    write_landing_file(release_dir, "2022_P01182024.csv")
    files = load(spark, release_dir, table)

    tables = {"general": table.read()}
    assert collect_sorted_rows(build_period_report(tables)) == [
        ("general", Y19, unchanged_file, date(2023, 7, 1), 1, 1),
        ("general", Y20, replacement_file, TODAY, 2, 1),
    ]
    columns = collect_sorted_rows(
        build_schema_report(files, tables), "position", "column_name", "filled_rows"
    )
    assert columns[-2:] == [(5, "only_a_heading", 0), (6, "note", 2)]


def test_all_datasets_are_published_and_reported(spark, landing, tmp_path):
    write_landing_file(landing, "2020.csv", HEADER, "0,a,1,2020")
    general_file = write_landing_file(
        landing, "2020_P01182024.csv", HEADER, "1,a,1,2020", "2,a,1,x"
    )
    deletions_file = write_landing_file(
        landing, "2021.csv", "Record_ID,Payment_Publication_Date", dataset=DELETED
    )
    report_df = ingest_all(
        spark, str(landing), "spark_catalog", "whole", TODAY, str(tmp_path)
    )
    assert collect_sorted_rows(report_df) == [
        ("deleted", Y21, deletions_file, 1, 2, 0, 0),
        ("general", Y20, general_file, 2, 4, 2, 1),
    ]
    assert [spark.table(f"whole.{dataset.name}").count() for dataset in DATASETS] == [
        2,
        0,
        0,
        0,
    ]
    assert (
        dict(spark.table("whole.deleted").dtypes)["payment_publication_date"]
        == "string"
    )


def test_only_changed_years_are_loaded(spark, landing, table, tmp_path):
    for suffix in ("2018.csv", "2019_P01182024.csv", "2020_P06302023.csv"):
        write_landing_file(landing, suffix, HEADER, "1,a,1,0")
    load(spark, landing, table)

    release_dir = tmp_path / "release"
    release_dir.mkdir()
    for suffix in ("2019_P06302023.csv", "2020_P01182024.csv", "2021.csv"):
        write_landing_file(release_dir, suffix, HEADER, "1,a,2,0", "2,a,5d,0")
    columns = ("src_file_date", "action", "rows_before", "rows_after", "total_amount")
    assert collect_sorted_rows(
        load_changed(spark, GENERAL, str(release_dir), table, TODAY), *columns
    ) == [
        (date(2018, 12, 31), "kept", 1, 1, 1),
        (Y19, "skipped", 1, 1, 1),
        (Y20, "replaced", 1, 2, 2),
        (Y21, "added", 0, 2, 2),
    ]
    files = table.read().inputFiles()
    load_changed(spark, GENERAL, str(release_dir), table, TODAY)
    assert table.read().inputFiles() == files


def test_failed_load_resumes_from_table_state(spark, landing, table):
    for year in (2019, 2020, 2021):
        write_landing_file(landing, f"{year}.csv", HEADER, "1,a,1,0", "2,a,1,0")

    class FailingTable(Table):
        def overwrite(self, df, within=None):
            failure_expr = f"IF(src_file_date = '{Y20}' AND record_id = '2', raise_error('stop'), true)"
            super().overwrite(df.filter(failure_expr), within)

    with pytest.raises(PySparkException, match="stop"):
        load_changed(
            spark,
            GENERAL,
            str(landing),
            FailingTable(spark, table.location),
            TODAY,
            True,
        )
    report_df = load_changed(
        spark, GENERAL, str(landing), table, TODAY, period_by_period=True
    )
    assert collect_sorted_rows(
        report_df, "src_file_date", "rows_before", "rows_after"
    ) == [
        (Y19, 0, 2),
        (Y20, 0, 2),
        (Y21, 2, 2),
    ]


def test_years_failing_quality_checks_are_not_overwritten(spark, landing, table):
    valid_lines = [f"{i},a,1,0" for i in range(10)]
    for year in range(2016, 2021):
        write_landing_file(landing, f"{year}_P06302023.csv", HEADER, *valid_lines)
    load_plausible(spark, GENERAL, str(landing), table, date(2023, 7, 1))

    write_landing_file(landing, "2016_P01182024.csv", HEADER)
    write_landing_file(landing, "2017_P01182024.csv", HEADER, *valid_lines[:8])
    write_landing_file(
        landing,
        "2018_P01182024.csv",
        HEADER.replace("Record_ID", "Record"),
        *valid_lines,
    )
    write_landing_file(
        landing,
        "2019_P01182024.csv",
        HEADER,
        *(line.replace(",1,", ",$1,") for line in valid_lines),
    )
    write_landing_file(landing, "2020_P01182024.csv", HEADER, *valid_lines[:9])
    write_landing_file(landing, "2021_P01182024.csv", HEADER, *valid_lines[:1])
    report_df = load_plausible(spark, GENERAL, str(landing), table, TODAY)
    assert [
        (period.year, *rest) for period, *rest in collect_sorted_rows(report_df)
    ] == [
        (2016, "held", "rows", 10, 0, 10),
        (2017, "held", "rows", 10, 8, 10),
        (2018, "held", "ids", 10, 10, 10),
        (2019, "held", "amounts", 10, 10, 10),
        (2020, "replaced", None, 10, 9, 9),
        (2021, "added", None, 0, 1, 1),
    ]
    updated_periods_df = (
        table.read().filter(f"load_date = '{TODAY}'").select("src_file_date").distinct()
    )
    assert collect_sorted_rows(updated_periods_df) == [(Y20,), (Y21,)]


def test_every_line_is_loaded_or_quarantined_once(spark, table, tmp_path):
    file_name = f"{GENERAL.prefix}2020.csv"
    files_df = local_frame(spark, [(file_name, HEADER)], SCHEMAS["csv_files"])
    quarantine = Table(spark, str(tmp_path / "quarantine"))

    def load_and_collect_quarantined(*lines):
        numbered_lines = [
            (line_id, file_name, line) for line_id, line in enumerate(lines)
        ]
        lines_df = local_frame(spark, numbered_lines, SCHEMAS["csv_lines"])
        load_valid_lines(files_df, lines_df, GENERAL, table, quarantine, TODAY)
        return collect_sorted_rows(
            quarantine.read(), "src_line_id", "reason", "bad_columns"
        )

    assert load_and_collect_quarantined(
        "1,a,1,2020", "", '2,"a,1,2020', "3,a,1", ",a,1,2020", "5,a,$1,FY"
    ) == [
        (2, "quotes", None),
        (3, "field_count", None),
        (4, "no_record_id", None),
        (5, "bad_value", f"program_year,{GENERAL.amount}"),
    ]
    assert collect_sorted_rows(table.read(), "record_id", GENERAL.amount) == [
        ("1", 1.0)
    ]
    assert load_and_collect_quarantined("1,a,1,2020", "3,a,1,") == []
    assert table.read().count() == 2


def test_strict_load_raises_on_row_count_mismatch(spark, table, tmp_path, monkeypatch):
    file_name = f"{GENERAL.prefix}2020.csv"
    files_df = local_frame(spark, [(file_name, HEADER)], SCHEMAS["csv_files"])
    lines_df = local_frame(
        spark,
        [(0, file_name, "1,a,1,2020"), (1, file_name, " "), (2, file_name, "3,a,1")],
        SCHEMAS["csv_lines"],
    )
    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda self, df, periods: original_replace(self, df.union(df), periods),
    )
    with pytest.raises(RuntimeError, match="2 lines were read, but 4 rows are stored"):
        load_valid_lines(
            files_df,
            lines_df,
            GENERAL,
            table,
            Table(spark, str(tmp_path / "quarantine")),
            TODAY,
        )
