"""Test table audits, compaction, and building record tables from files. All input files are synthetic."""

from annals.datasets import GENERAL
from annals.plans.audit import audit_table
from annals.plans.compaction import compact
from annals.plans.ingest import load_folder
from annals.plans.record_tables import write_record_tables
from annals.quality.column_types import suggest_types
from annals.sinks.table import Snapshot, Table
from annals.sources.records import read_table
from tests.compare import collect_sorted_rows
from tests.landings import TODAY, write_landing_files


def list_data_files(table_dir) -> set:
    return set(table_dir.glob("*/*.parquet"))


def test_audit_counts_duplicates_and_reloads_only_mismatched_partitions(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "table"))
    differences = Snapshot(spark, str(tmp_path / "differences"))
    old_landing = write_landing_files(
        tmp_path / "old",
        y2018="A\n1\n",
        y2019="A,B\n1,\n,2\n",
        y2020="A,B\n1,\n1,\n3,\n",
    )
    load_folder(spark, old_landing, {"general": table}, TODAY, [GENERAL])
    files_before = list_data_files(tmp_path / "table")
    landing = write_landing_files(
        tmp_path / "new", y2019="B,A,C\n2,\n,1\n", y2020="A,B\n1,\n,3\n", y2021="A\n"
    )
    assert [
        (row[0].year, *row[1:])
        for row in collect_sorted_rows(
            audit_table(table, GENERAL, landing, differences, TODAY)
        )
    ] == [
        (2018, 0, 1, 0, 1, "orphaned", 1),
        (2019, 2, 2, 0, 0, "sound", 2),
        (2020, 2, 3, 1, 2, "reloaded", 2),
        (2021, 0, 0, 0, 0, "sound", 0),
    ]
    diff_df = differences.read().filter("year(src_file_date) = 2020")
    assert collect_sorted_rows(diff_df, "a", "b", "_missing", "_extra") == [
        (None, "3", 1, 0),
        ("1", None, 0, 1),
        ("3", None, 0, 1),
    ]
    assert {
        path.parent.name[-10:-6]
        for path in files_before & list_data_files(tmp_path / "table")
    } == {"2018", "2019"}


def test_audit_reads_only_requested_years(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    differences = Snapshot(spark, str(tmp_path / "differences"))
    load_folder(
        spark,
        write_landing_files(tmp_path / "old", y2019="A\n1\n", y2020="A\n1\n"),
        {"general": table},
        TODAY,
        [GENERAL],
    )
    for path in (tmp_path / "table").glob("*2019*/*.parquet"):
        path.write_bytes(b"damaged on purpose")
    landing = write_landing_files(tmp_path / "new", y2019="A\n2\n", y2020="A\n2\n")
    report_df = audit_table(
        table, None, landing, differences, TODAY, years=[2020, 2030]
    )
    assert [(row[0].year, *row[1:]) for row in collect_sorted_rows(report_df)] == [
        (2020, 1, 1, 1, 1, "reloaded", 1)
    ]


def test_compaction_preserves_rows_and_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    target_bytes = 100_000
    df = spark.range(0, 12_000, numPartitions=20).selectExpr(
        "IF(id = 0, DATE '2019-12-31', DATE '2020-12-31') AS src_file_date",
        "IF(id % 9 = 0, NULL, md5(string(id))) AS value",
    )
    table.append(df)
    files_before = list_data_files(tmp_path / "table")
    rows_before = collect_sorted_rows(table.read())
    small_stats, large_stats = collect_sorted_rows(
        compact(table, target_bytes), "files_before", "files_after", "bytes_after"
    )
    assert (
        small_stats[:2] == (1, 1)
        and large_stats[0] == 20
        and large_stats[2] / (2 * target_bytes)
        <= large_stats[1]
        <= 1 + 2 * large_stats[2] / target_bytes
    )
    files_after = list_data_files(tmp_path / "table")
    assert (
        collect_sorted_rows(table.read()) == rows_before
        and len(files_before & files_after) == 1
        and len(files_after) == 1 + large_stats[1]
    )
    compact(table, target_bytes)
    assert list_data_files(tmp_path / "table") == files_after


def test_compaction_write_plan_avoids_in_memory_sort(
    spark, configure, monkeypatch, tmp_path
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    table = Table(spark, str(tmp_path / "table"))
    plans = []
    configure({conf_key: "0"})
    spark.conf.unset(conf_key)
    ids_df = spark.range(0, 100, numPartitions=4)
    table.append(
        ids_df.selectExpr("id", "make_date(2019 + id % 2, 12, 31) AS src_file_date")
    )
    original_overwrite = table.overwrite

    def explain_and_overwrite(df, within):
        plans.append(
            spark.sql(
                "EXPLAIN INSERT INTO same_layout SELECT * FROM {rows}", rows=df
            ).first()[0]
        )
        original_overwrite(df, within)

    monkeypatch.setattr(table, "overwrite", explain_and_overwrite)
    spark.sql(
        "CREATE TABLE same_layout (id bigint, src_file_date date) USING parquet PARTITIONED BY (src_file_date)"
    )
    try:
        assert collect_sorted_rows(compact(table), "files_before", "files_after") == [
            (4, 1),
            (4, 1),
        ]
    finally:
        spark.sql("DROP TABLE same_layout")
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort [" not in plans[0]
    assert (
        collect_sorted_rows(table.read(), "id") == list(zip(range(100)))
        and spark.conf.get(conf_key, None) is None
    )


def test_column_types_are_inferred_from_values(spark, tmp_path):
    csv_text = "Zip,Count,Day,Sum,,Sum,Payer ID,Src File Name\n01234,1,01/02/2020,1.5,x,y,7,\n55555,2,12/31/2020,2,x,y,8,\n"
    suggestions_df = suggest_types(
        spark, write_landing_files(tmp_path, y2020=csv_text, y2021="Unused\n")
    )
    assert dict(
        collect_sorted_rows(suggestions_df, "column_name", "suggested_type")
    ) == {
        "count": "int",
        "day": "date",
        "sum": "double",
        **dict.fromkeys(["zip", "payer_id", "src_file_name", "unused"], "string"),
    }


def test_row_with_multiline_field_is_parsed_as_one_record(spark, tmp_path):
    landing = write_landing_files(
        tmp_path / "main",
        y2020='Record_ID,Contextual_Information,Payer_ID\n1,"two\r\nlines",7\n2,"\n",8\n3,,9\n',
    )
    report_df = write_record_tables(spark, landing, str(tmp_path / "records"))
    records = (
        read_table(spark, str(tmp_path / "records"), "general_records")
        .orderBy("row_id")
        .collect()
    )
    assert [(r.record_id, r.contextual_information, r.payer_id) for r in records] == [
        ("1", "two\nlines", "7"),
        ("2", "\n", "8"),
        ("3", None, "9"),
    ]
    assert collect_sorted_rows(report_df, "table_name", "row_count") == [
        ("general_records", 3)
    ]
