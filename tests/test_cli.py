from annals.cli import main
from annals.datasets import GENERAL
from annals.jobs import discover_jobs
from tests.archives import (
    DENYLIST,
    EXPECTED_UNPACKED_FILES,
    write_files,
    make_sample_archives,
    read_unpacked_files,
)
from tests.compare import collect_sorted_rows


def test_end_to_end_from_archives_to_published_tables(spark, tmp_path, capsys):
    landing_dir = write_files(tmp_path / "landing", make_sample_archives())
    main(["missing", landing_dir, "011824", "--date", "2024-02-01"])
    assert "PGYR16_P011824.ZIP" in capsys.readouterr().out

    main(["unpack", landing_dir, "--dry-run"])
    assert read_unpacked_files(tmp_path / "landing") == {}
    main(["unpack", landing_dir, "--deny", *DENYLIST])
    assert read_unpacked_files(tmp_path / "landing") == EXPECTED_UNPACKED_FILES

    target_args = ["commands", "--warehouse", str(tmp_path / "warehouse")]
    main(["load", f"{landing_dir}/2/main", *target_args])
    assert spark.table("commands.general").count() == 1
    main(["load-changed", f"{landing_dir}/1/main", *target_args])
    assert "replaced" in capsys.readouterr().out
    assert spark.table("commands.general").count() == 2
    main(["load-plausible", f"{landing_dir}/2/main", *target_args])
    assert "held" in capsys.readouterr().out
    assert spark.table("commands.general").count() == 2


def test_job_command_saves_report(spark, odd_dir, tmp_path):
    main(["job", "product_spend", odd_dir, "--save", str(tmp_path / "report")])
    assert "allocated_total" in spark.read.parquet(str(tmp_path / "report")).columns


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_manifest_compact_adopt_and_publish_commands(spark, tmp_path, capsys):
    # These files are synthetic.
    names = [
        f"7/main/{GENERAL.prefix}2020_P{release_date}.csv"
        for release_date in ("06302023", "01182024")
    ]
    main(
        [
            "manifest",
            write_files(tmp_path / "landing", dict.fromkeys(names, b"")),
            "--save",
            f"{tmp_path}/manifest",
        ]
    )
    latest_files_df = spark.read.parquet(f"{tmp_path}/manifest").filter("is_winner")
    assert collect_sorted_rows(latest_files_df, "root_id", "file_name") == [
        (7, names[1].removeprefix("7/main/"))
    ]

    source_df = spark.range(0, 12, numPartitions=3).selectExpr("id", "id % 2 AS shard")
    source_df.write.partitionBy("shard").parquet(f"{tmp_path}/foreign")
    main(["compact", f"{tmp_path}/foreign", "--save", f"{tmp_path}/report"])
    assert [
        row[:3] for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report"))
    ] == [(0, 3, 1), (1, 3, 1)]
    main(["adopt", f"{tmp_path}/foreign", f"{tmp_path}/adopted"])
    main(["publish", f"{tmp_path}/adopted", "spark_catalog.adopted.rows"])
    assert "shard=1" in capsys.readouterr().out and collect_sorted_rows(
        spark.table("adopted.rows")
    ) == collect_sorted_rows(source_df)
