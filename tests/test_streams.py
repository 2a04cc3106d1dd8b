"""Test that streaming jobs produce correct results across restarts and batch replays after a crash.

All test data is synthetic.
"""

import itertools
import zlib
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from annals.datasets import GENERAL
from annals.plans.compaction import compact
from annals.runtime import local_frame
from annals.sinks.table import Table
from annals.sources.records import SCHEMAS
from annals.streaming.job import read_table_stream
from annals.streaming.loads import ArchiveUnpacker, LineIngest, LatestReleaseIngest
from annals.streaming.records import RecordDeduplicator, MonthlyTotals, RemovalMatcher
from annals.streaming.thresholds import ThresholdAlerts
from tests.archives import (
    DENYLIST,
    EXPECTED_UNPACKED_FILES,
    write_files,
    make_sample_archives,
    read_unpacked_files,
)
from tests.compare import collect_sorted_rows
from tests.odd_tables import write_table

TODAY = date(2024, 2, 1)
OLD, NEW = (f"{GENERAL.prefix}2020_P{stamp}.csv" for stamp in ("06302023", "01182024"))


def payment(row_id, amount="1", file_name=NEW, **fields) -> dict:
    return {"row_id": row_id, "file_name": file_name, GENERAL.amount: amount, **fields}


def delete_last_commit(job_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and its commit."""
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a runner that starts a new job per input batch, replays the last batch, and returns the last job."""
    file_ids = itertools.count()

    def run(make_job, *batches: dict[str, list[dict]]):
        job_dir = str(tmp_path / "job")
        tables = list(dict.fromkeys(table for batch in batches for table in batch))
        for table in tables:
            (tmp_path / table).mkdir()
        for batch in [*batches, None]:
            if batch is None:
                delete_last_commit(job_dir)
            for table, rows in (batch or {}).items():
                write_table(tmp_path, table, rows)
                (tmp_path / f"{table}.parquet").rename(
                    tmp_path / table / f"{next(file_ids)}.parquet"
                )
            job = make_job(job_dir)
            job.catch_up(
                *(
                    read_table_stream(spark, str(tmp_path / table), table)
                    for table in tables
                )
            )
        return job

    return run


def general(*batches: list[dict]) -> list[dict]:
    return [{"general_records": rows} for rows in batches]


def test_lines_are_parsed_with_their_file_header_and_appended_exactly_once(spark, feed):
    other_file = f"{GENERAL.prefix}2021.csv"
    headers = [
        (OLD, "X"),
        (NEW, "Record_ID,Program Year"),
        (other_file, "Program_Year,Record_ID"),
    ]
    files_df = local_frame(spark, headers, SCHEMAS["csv_files"])
    raw_lines = [
        (NEW, "a,2020"),
        (OLD, "dropped"),
        (other_file, "FY,b"),
        (NEW, ""),
        (NEW, "a,2020"),
    ]
    lines = [
        {"line_id": n, "file_name": f, "line": line}
        for n, (f, line) in enumerate(raw_lines)
    ]
    job = feed(
        lambda job_dir: LineIngest(spark, job_dir, files_df, GENERAL, TODAY),
        {"csv_lines": lines[:2]},
        {"csv_lines": lines[2:]},
    )
    rows = collect_sorted_rows(job.read(), "src_line_id", "record_id", "program_year")
    assert rows == [(0, "a", 2020), (2, "b", None), (4, "a", 2020)]


def test_streaming_sink_supports_compaction_and_partition_deletes_between_runs(
    spark, feed
):
    other_file = f"{GENERAL.prefix}2021.csv"
    files_df = local_frame(
        spark, [(NEW, "Record_ID"), (other_file, "Record_ID")], SCHEMAS["csv_files"]
    )
    lines = [
        {"line_id": n, "file_name": (NEW, other_file)[n % 2], "line": str(n)}
        for n in range(6)
    ]

    def make_job_with_maintenance(job_dir: str) -> LineIngest:
        job = LineIngest(spark, job_dir, files_df, GENERAL, TODAY)
        if job.table.exists():
            job.table.clear([(date(2021, 12, 31),)])
            compact(job.table)
        return job

    job = feed(
        make_job_with_maintenance,
        *({"csv_lines": lines[start : start + 2]} for start in (0, 2, 4)),
    )
    assert collect_sorted_rows(job.read(), "record_id") == [("0",), ("2",), ("4",)]
    assert len(job.read().inputFiles()) == 1


def test_newer_release_overwrites_its_period_and_late_stale_rows_are_dropped(
    spark, feed
):
    other_file = f"{GENERAL.prefix}2021 [a].csv"
    undated_file = f"{GENERAL.prefix}X.csv"
    job = feed(
        lambda job_dir: LatestReleaseIngest(spark, job_dir, GENERAL, TODAY),
        *general(
            [
                payment(1, "100", OLD),
                payment(2, "7", other_file),
                payment(3, "9", undated_file),
            ],
            [payment(4, "1", record_id="a"), payment(5, "100", OLD)],
            [payment(6, "2", record_id="a"), payment(7, "100", OLD)],
        ),
    )
    assert collect_sorted_rows(job.periods()) == [
        (date(2020, 12, 31), NEW, 2, 1, 3),
        (date(2021, 12, 31), other_file, 1, 0, 7),
    ]


def test_monthly_totals_include_late_and_undated_rows(spark, feed):
    job = feed(
        lambda job_dir: MonthlyTotals(spark, job_dir),
        *general(
            [
                payment(1, "5", date_of_payment="01/31/2020"),
                payment(2, date_of_payment="12/31/2122"),
            ],
            [payment(3, "-1.5", date_of_payment="01/01/2020"), payment(4, "N/A")],
        ),
    )
    assert collect_sorted_rows(job.read()) == [
        (None, None, 1, 0, None),
        (date(2020, 1, 1), None, 2, Decimal("3.50"), 5),
        (date(2122, 12, 1), None, 1, 1, 1),
    ]


def test_deduplication_keeps_lowest_row_id_even_if_it_arrives_late(spark, feed):
    job = feed(
        lambda job_dir: RecordDeduplicator(spark, job_dir),
        *general(
            [payment(5, "5", record_id="a"), payment(6, record_id="b"), payment(7)],
            [payment(1, "2", record_id="a"), payment(9, record_id="a"), payment(8)],
        ),
    )
    assert collect_sorted_rows(
        job.read(), "row_id", "record_id", "amount", "copies"
    ) == [
        (1, "a", 2, 3),
        (6, "b", 1, 1),
        (7, None, 1, 1),
        (8, None, 1, 1),
    ]


def test_payments_and_removal_notices_match_in_either_arrival_order(spark, feed):
    def make_notices(*entries):
        return [
            {"file_name": "f", "record_id": i, "payment_type": payment_type}
            for i, payment_type in entries
        ]

    job = feed(
        lambda job_dir: RemovalMatcher(spark, job_dir),
        {
            "general_records": [
                payment(1, record_id="early"),
                payment(2, record_id="kept"),
                payment(3),
            ],
            "removed_records": make_notices(
                ("late", "General"), ("kept", "Research"), (None, "General")
            ),
        },
        {
            "general_records": [
                payment(4, record_id="late"),
                payment(5, record_id="late"),
            ],
            "removed_records": make_notices(
                ("early", " GENERAL "), ("late", "General")
            ),
        },
    )
    assert collect_sorted_rows(job.read(), "row_id", "notices") == [
        (1, 1),
        (4, 2),
        (5, 2),
    ]


def test_late_removal_notice_reads_only_one_payment_bucket(spark, feed, monkeypatch):
    scanned_dirs, original_read = [], Table.read

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        scanned_dirs.extend(
            path.rpartition("/")[0]
            for path in df.inputFiles()
            if "event=payment" in path
        )
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    job = feed(
        lambda job_dir: RemovalMatcher(spark, job_dir),
        {
            "general_records": [payment(n, record_id=str(n)) for n in range(100)],
            "removed_records": [],
        },
        {
            "removed_records": [
                {"file_name": "f", "record_id": "42", "payment_type": "General"}
            ]
        },
    )
    assert collect_sorted_rows(job.read(), "row_id", "notices") == [(42, 1)]
    assert len(set(scanned_dirs)) == 1 and len(job.arrivals.partitions()) > 8


def test_each_threshold_raises_one_alert(spark, feed):
    def make_payments(first_row_id, *amounts):
        indexed_amounts = enumerate(amounts)
        return [
            payment(first_row_id + 50_000 * n, amount, profile_id="p")
            for n, amount in indexed_amounts
        ]

    job = feed(
        lambda job_dir: ThresholdAlerts(spark, job_dir),
        *general(
            make_payments(0, "600", "N/A", "400", "-900"),
            [payment(500_000, "999.99", profile_id="q"), payment(500_001, "5000")],
            make_payments(1_000_000, "2000", "200000", "1"),
        ),
    )
    assert collect_sorted_rows(job.read()) == [
        ("p", 2020, 1000, 100_000, 1000, 2),
        ("p", 2020, 10_000, 1_050_000, 202_100, 5),
        ("p", 2020, 100_000, 1_050_000, 202_100, 5),
    ]


def test_first_archive_by_name_takes_precedence_even_if_it_arrives_last(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    archives = make_sample_archives()
    first_batch = {
        name: archives.pop(name) for name in list(archives) if "P063023" in name
    }
    for batch in (first_batch, archives, None):
        write_files(landing, batch) if batch else delete_last_commit(job_dir)
        job = ArchiveUnpacker(spark, job_dir, DENYLIST)
        job.take_in(str(landing))
    assert read_unpacked_files(landing) == EXPECTED_UNPACKED_FILES
    manifest_rows = collect_sorted_rows(
        job.read(), "root_id", "folder", "member", "size_bytes", "checksum"
    )
    assert {"/".join(map(str, row[:3])): row[3:] for row in manifest_rows} == {
        name: (len(content), zlib.crc32(content))
        for name, content in EXPECTED_UNPACKED_FILES.items()
    }
    problem_counts = collect_sorted_rows(job.problems().groupBy("problem").count())
    assert problem_counts == [("unreadable", 5), ("unsafe", 2)]
