import zipfile
import zlib
from datetime import date
from decimal import Decimal

import pytest

from annals.plans import unpack
from annals.plans.inventory import expected_archives
from annals.plans.shards import load_archives, load_profiles, publish_archives
from annals.plans.unpack import finish_unpacking, pending_members, unpack_archives
from annals.runtime import local_frame
from annals.sinks.catalog import UnsupportedCatalog
from annals.sources.archives import archive_contents
from annals.sources.csv_files import UnloadableFile
from annals.sources.file_tasks import run_task
from annals.sources.landing import list_landing_roots
from tests.archives import (
    DENYLIST,
    GENERAL_2020,
    OLDER_2020,
    EXPECTED_UNPACKED_FILES,
    write_files,
    make_sample_archives,
    read_unpacked_files,
)
from tests.compare import collect_sorted_rows
from tests.odd_tables import zip_bytes

TODAY = date(2024, 2, 1)


@pytest.fixture
def landing(tmp_path):
    write_files(tmp_path / "landing", make_sample_archives())
    return tmp_path / "landing"


def collect_statuses(report_df) -> dict:
    rows = collect_sorted_rows(report_df, "root_id", "archive_name", "member", "status")
    return {
        (root_id, archive[4:10], member): status
        for root_id, archive, member, status in rows
    }


def test_members_are_listed_from_zip_central_directory_only(spark, landing):
    members_df = archive_contents(list_landing_roots(spark, str(landing)))
    assert collect_sorted_rows(
        members_df.filter("root_id = 2 AND member = 'a.txt'")
    ) == [(2, "PGYR19_P011824.ZIP", "a.txt", True, 8, 8, 0, zlib.crc32(b"the last"))]
    assert collect_sorted_rows(
        members_df.filter("NOT opened"), "archive_name", "member"
    ) == [
        ("PGYR17_P011824.ZIP", None),
        ("PGYR18_P011824.ZIP", None),
    ]
    assert collect_sorted_rows(members_df.filter("method = 9"), "member") == [
        (GENERAL_2020,)
    ]
    assert members_df.filter("archive_name = 'stray.zip'").count() == 1


def test_unpacking_extracts_only_valid_members_and_is_idempotent(spark, landing):
    statuses = collect_statuses(unpack_archives(spark, str(landing), DENYLIST))
    assert read_unpacked_files(landing) == EXPECTED_UNPACKED_FILES
    assert sum(status == "extracted" for status in statuses.values()) == len(
        EXPECTED_UNPACKED_FILES
    )
    assert {key for key, status in statuses.items() if status == "rejected"} == {
        (1, "19_P01", "../up.txt"),
        (1, "19_P01", "/top.txt"),
    }
    for key in [
        (1, "17_P01", None),
        (1, "19_P01", "README.txt"),
        (2, "20_P01", GENERAL_2020),
    ]:
        assert statuses[key] == "unreadable"

    rerun_report_df = unpack_archives(spark, str(landing), DENYLIST)
    assert (
        rerun_report_df.filter(
            "status = 'extracted' OR bytes_written IS NOT NULL"
        ).count()
        == 0
    )


def test_unpacking_skips_existing_files_and_recovery_rewrites_truncated_ones(
    spark, landing
):
    existing_files = {
        "1/main/README.txt": b"",
        "2/main/a.txt": b"same len",
        "1/main/foreign": b"x",
    }
    write_files(landing, existing_files)

    pending = collect_sorted_rows(
        pending_members(spark, str(landing), DENYLIST), "root_id", "member", "offers"
    )
    assert (2, GENERAL_2020, 1) in pending
    assert not {member for _, member, _ in pending} & {
        "README.txt",
        "a.txt",
        "../up.txt",
    }
    assert read_unpacked_files(landing) == existing_files

    unpack_archives(spark, str(landing), DENYLIST)
    assert read_unpacked_files(landing) == EXPECTED_UNPACKED_FILES | existing_files

    report_df = finish_unpacking(spark, str(landing), DENYLIST)
    assert collect_sorted_rows(report_df.filter("action != 'kept'")) == [
        (1, "main", "README.txt", "PGYR20_P011824.ZIP", "rewritten", 0, 6)
    ]
    assert read_unpacked_files(landing) == EXPECTED_UNPACKED_FILES | existing_files | {
        "1/main/README.txt": b"twenty"
    }


def test_archives_load_into_tables_with_fallback_to_older_release(
    spark, landing, tmp_path
):
    warehouse = str(tmp_path / "warehouse")
    for files_per_wave in (1, 1000):
        result = load_archives(
            spark,
            str(landing),
            warehouse,
            TODAY,
            DENYLIST,
            files_per_wave=files_per_wave,
        )
        period = date(2020, 12, 31)
        assert collect_sorted_rows(result.report) == [
            (
                1,
                "general",
                period,
                GENERAL_2020,
                "PGYR20_P011824.ZIP",
                2,
                Decimal("3.30"),
            ),
            (
                2,
                "general",
                period,
                OLDER_2020,
                "PGYR20_P063023.ZIP",
                1,
                Decimal("8.00"),
            ),
        ]
    general_df = result.tables["general"].read()
    assert collect_sorted_rows(general_df, "src_root_id", "record_id") == [
        (1, "1"),
        (1, "2"),
        (2, "8"),
    ]
    assert collect_sorted_rows(result.problems.groupBy("problem").count()) == [
        ("unreadable", 5),
        ("unsafe", 2),
    ]


def test_each_load_replaces_the_profile_table(spark, landing, tmp_path):
    for _ in range(2):
        profiles_df = load_profiles(
            spark, str(landing), str(tmp_path / "profiles"), TODAY
        )
        assert (
            collect_sorted_rows(profiles_df) == [("007", "lists/p.CSV", 1, TODAY)] * 2
        )
    assert set(read_unpacked_files(landing)) == {"1/supplement/lists/p.CSV"}


def make_yearly_archive(
    root_id: int, year: int, content: bytes = b"Record_ID\n1\n"
) -> dict[str, bytes]:
    return {
        f"{root_id}/archives/PGYR{year % 100}_P011824.ZIP": zip_bytes(
            [(GENERAL_2020.replace("2020", str(year)), content)]
        )
    }


def test_invalid_header_in_any_batch_leaves_all_tables_untouched(spark, tmp_path):
    write_files(
        tmp_path / "landing",
        make_yearly_archive(1, 2018)
        | make_yearly_archive(1, 2019)
        | make_yearly_archive(900, 2020, b"A,a\n1,2\n"),
    )
    with pytest.raises(UnloadableFile):
        load_archives(
            spark,
            str(tmp_path / "landing"),
            str(tmp_path / "warehouse"),
            TODAY,
            files_per_wave=1,
        )
    assert [path.name for path in (tmp_path / "warehouse").iterdir()] == [
        "unpack_problems"
    ]


def test_publish_archives_preserves_other_partitions_and_refreshes_catalog(
    spark, tmp_path
):
    def write_and_publish(
        dir_name: str, archives: dict, catalog: str = "spark_catalog"
    ) -> set:
        write_files(tmp_path / dir_name, archives)
        publish_archives(
            spark,
            str(tmp_path / dir_name),
            (),
            catalog,
            "from_archives",
            TODAY,
            str(tmp_path / "warehouse"),
        )
        return set((tmp_path / "warehouse").glob("*/*/general/*/*/*.parquet"))

    with pytest.raises(UnsupportedCatalog):
        write_and_publish("first", make_yearly_archive(1, 2018), "elsewhere")
    assert not (tmp_path / "warehouse").exists() and not read_unpacked_files(
        tmp_path / "first"
    )
    initial_files = write_and_publish("first", make_yearly_archive(900, 2019))
    assert len(initial_files) == 2 and initial_files < write_and_publish(
        "second",
        make_yearly_archive(1, 2019, b"Record_ID,Note\n2,new\n")
        | make_yearly_archive(900, 2018),
    )
    published_df = spark.table("spark_catalog.from_archives.general")
    assert collect_sorted_rows(published_df, "src_root_id", "record_id", "note") == [
        (1, "1", None),
        (1, "2", "new"),
        (900, "1", None),
        (900, "1", None),
    ]


@pytest.mark.parametrize("files_per_wave", [1, 1000])
def test_load_profiles_handles_irregular_file_names_and_headers(
    spark, tmp_path, files_per_wave
):
    members = [
        ("_more.csv", b"Profile_ID\n001\n"),
        ("a.csv", b"Profile_ID,,profile id,\n002,x,y,\n"),
        ("__MACOSX/._a.csv", b"\0\5\xff"),
    ]
    write_files(
        tmp_path / "landing", {"1/archives/PHPRFL_P011824.ZIP": zip_bytes(members)}
    )
    profiles_df = load_profiles(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "profiles"),
        TODAY,
        files_per_wave,
    )
    assert collect_sorted_rows(
        profiles_df, "profile_id", "src_file_name", "src_root_id"
    ) == [("001", "_more.csv", 1), ("002", "a.csv", 1)]


def test_expected_archives_handles_century_boundary():
    expected = expected_archives(date(2003, 6, 30), "011824")
    assert list(expected)[:3] == [
        "PGYR01_P011824.ZIP",
        "PGYR00_P011824.ZIP",
        "PGYR99_P011824.ZIP",
    ]
    assert expected["PGYR95_P011824.ZIP"] == date(1995, 12, 31)
    assert len(expected) == 8


def test_large_members_get_dedicated_partitions_in_descending_size_order(
    spark, tmp_path, monkeypatch
):
    large_members = [(f"huge{i:02d}", bytes((40 - i) << 18)) for i in range(12)]
    members = [*large_members, *((f"tiny{i}", b"x") for i in range(60))]
    write_files(
        tmp_path,
        {"1/archives/PGYR20_P011824.ZIP": zip_bytes(members, zipfile.ZIP_DEFLATED)},
    )
    partition_by_member = {}

    def spy_run_task(df, *args):
        partition_by_member.update(
            df.selectExpr("member", "spark_partition_id()").collect()
        )
        return run_task(df, *args)

    monkeypatch.setattr(unpack, "run_task", spy_run_task)
    unpack_archives(spark, str(tmp_path))
    assert read_unpacked_files(tmp_path) == {
        f"1/main/{name}": content for name, content in members
    }
    assert [partition_by_member.pop(name) for name, _ in large_members] == list(
        range(12)
    )
    assert (
        min(partition_by_member.values()) >= 12
        and len(set(partition_by_member.values())) > 4
    )


def test_roots_are_listed_by_executors(spark, tmp_path, monkeypatch):
    for name in [*map(str, range(-3, 200)), "notes", "1e3", "9" * 30]:
        (tmp_path / name).mkdir()
    (tmp_path / "777").write_text("a file, and no root")
    driver_rows = []

    def spy_local_frame(session, rows, schema):
        driver_rows.extend(rows)
        return local_frame(session, rows, schema)

    monkeypatch.setattr("annals.sources.landing.local_frame", spy_local_frame)
    roots_df = list_landing_roots(spark, str(tmp_path))
    (tmp_path / "200").mkdir()
    root_rows = collect_sorted_rows(
        roots_df.selectExpr("root_id", "root", "spark_partition_id()")
    )
    assert [row[:2] for row in root_rows] == [
        (root_id, f"file:{tmp_path}/{root_id}") for root_id in range(-3, 201)
    ]
    assert len(driver_rows) == 1 and len({row[2] for row in root_rows}) > 4
