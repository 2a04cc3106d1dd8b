"""Tests for promotion to each catalog type, using synthetic files and a database embedded in Spark's JVM."""

import shutil
import subprocess
import uuid
from pathlib import Path

import pyspark
import pytest
from pyspark.errors import PySparkException

from annals.datasets import GENERAL, ColumnTypes
from annals.plans.ingest import load_table, resolve_table
from annals.plans.migration import migrate_table
from annals.plans.promotion import promote
from annals.plans.shards import publish_archives
from annals.sinks.catalog import UnsupportedCatalog
from annals.sinks.table import SchemaConflict, Table
from annals.sinks.targets import resolve_target
from tests.archives import GENERAL_2020, write_files
from tests.compare import collect_sorted_rows
from tests.landings import EARLIER, TODAY, Y18, Y19, write_landing_files
from tests.odd_tables import zip_bytes

HEADER = f"Profile_ID,Note,{GENERAL.amount},Program_Year\n"
EDGE_CASE_CSV = f'{HEADER}007, a ,0.1,2018\n007, a ,0.1,2018\n007 ,,,\n,"é😀 {"long " * 9000}",-1e300,x\n'


@pytest.fixture(scope="session")
def database(spark, tmp_path_factory) -> str:
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    spark.conf.set(
        "spark.sql.catalog.database",
        "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
    )
    spark.conf.set(
        "spark.sql.catalog.database.url", "jdbc:derby:memory:promoted;create=true"
    )
    return "database"


@pytest.fixture(scope="session")
def lake(spark, tmp_path_factory) -> str:
    if not shutil.which("javac"):
        pytest.skip("The stand-in for a table format's catalog needs a Java compiler.")
    classes_dir = tmp_path_factory.mktemp("catalog")
    java_source = Path(__file__).with_name("MemoryCatalog.java")
    classpath = Path(pyspark.__file__).parent / "jars" / "*"
    subprocess.run(
        [
            "javac",
            "-proc:none",
            "-nowarn",
            "-cp",
            classpath,
            "-d",
            classes_dir,
            java_source,
        ],
        check=True,
    )
    spark.sql(f"ADD JAR '{shutil.make_archive(str(classes_dir), 'zip', classes_dir)}'")
    spark.conf.set("spark.sql.catalog.lake", "MemoryCatalog")
    return "lake"


@pytest.fixture(params=["spark_catalog", "database", "lake"])
def catalog(request) -> str:
    return (
        request.param
        if request.param == "spark_catalog"
        else request.getfixturevalue(request.param)
    )


@pytest.fixture
def schema() -> str:
    return f"promoted_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def source(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "general"))
    landing_dir = write_landing_files(
        tmp_path / "first",
        y2018=EDGE_CASE_CSV,
        y2019=f"{HEADER}1\n",
        y2020=f"{HEADER}2\n",
    )
    load_table(table, landing_dir, EARLIER, GENERAL)
    return table


def test_promotion_incrementally_syncs_target_with_source(
    spark, catalog, schema, source, tmp_path
):
    table_name = f"{catalog}.{schema}.general"

    def run_promotion(**options) -> list[tuple]:
        report_df = promote(
            spark,
            {"general": source},
            catalog,
            schema,
            str(tmp_path / "warehouse"),
            **options,
        )
        return [
            (period.year, *rest[:3], *rest[4:])
            for _, period, *rest in collect_sorted_rows(report_df)
        ]

    def assert_target_matches_source() -> None:
        source_df = source.read()
        assert dict(spark.table(table_name).dtypes) == dict(source_df.dtypes)
        assert collect_sorted_rows(
            spark.table(table_name), *source_df.columns
        ) == collect_sorted_rows(source_df)

    assert run_promotion()[0] == (2018, "added", 0, 4, EARLIER, 2)
    rows_before = collect_sorted_rows(spark.table(table_name))
    release_dir = write_landing_files(
        tmp_path / "second",
        y2019="Added,Profile_ID\nx,3\ny,4\n",
        y2020="A\n",
        y2021="A\n5\n",
    )
    load_table(source, release_dir, TODAY)
    assert collect_sorted_rows(spark.table(table_name)) == rows_before
    assert run_promotion() == [
        (2018, "kept", 4, 4, EARLIER, 2),
        (2019, "replaced", 1, 2, TODAY, 2),
        (2020, "cleared", 1, 0, None, 0),
        (2021, "added", 0, 1, TODAY, 0),
    ]
    assert_target_matches_source()

    # A change not reflected in the lineage is not promoted, which proves that "kept" periods are not copied.
    source.replace_periods(source.read([(Y18,)]).filter("note IS NULL"), [Y18])
    assert [row[:4] for row in run_promotion()] == [
        (2018, "kept", 4, 4),
        (2019, "kept", 2, 2),
        (2021, "kept", 1, 1),
    ]
    assert run_promotion(again=[Y18])[0][:4] == (2018, "replaced", 4, 1)

    failing_df = source.read([(Y19,)]).filter(
        "IF(added = 'y', raise_error('lost'), true)"
    )
    with pytest.raises(PySparkException, match="lost"):
        resolve_target(spark, table_name, str(tmp_path / "warehouse")).replace(
            failing_df, [Y18, Y19]
        )
    assert_target_matches_source()

    migrate_table(source, {"added": "renamed"}, ColumnTypes(ints=["a"]))
    assert {row[1] for row in run_promotion()} == {"replaced"}
    assert_target_matches_source()
    assert {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {catalog}.{schema}").collect()
    } == {"general"}


def test_invalid_targets_are_rejected_before_any_write(
    spark, database, schema, source, tmp_path
):
    with pytest.raises(UnsupportedCatalog):
        promote(spark, {"general": source}, "elsewhere", schema)
    target_table = resolve_table(
        spark, f"spark_catalog.{schema}.general", str(tmp_path)
    )
    with pytest.raises(ValueError, match="onto a source"):
        promote(
            spark, {"general": target_table}, "spark_catalog", schema, str(tmp_path)
        )
    for catalog, provider in (("spark_catalog", "USING parquet"), (database, "")):
        spark.sql(f"CREATE SCHEMA {catalog}.{schema}")
        spark.sql(f"CREATE TABLE {catalog}.{schema}.taken (unrelated int) {provider}")
        with pytest.raises(SchemaConflict):
            promote(
                spark,
                {"general": source, "taken": source},
                catalog,
                schema,
                str(tmp_path),
            )
        assert spark.sql(f"SHOW TABLES IN {catalog}.{schema}").count() == 1


def test_archives_can_be_published_to_named_catalog(spark, database, schema, tmp_path):
    for root_id in (1, 2):
        archive = {
            f"{root_id}/archives/PGYR20_P011824.ZIP": zip_bytes(
                [(GENERAL_2020, b"Record_ID\n7\n")]
            )
        }
        landing_dir = write_files(tmp_path / "landing", archive)
        publish_archives(
            spark,
            landing_dir,
            (),
            database,
            schema,
            TODAY,
            str(tmp_path / "warehouse"),
            [GENERAL],
        )
    assert collect_sorted_rows(
        spark.table(f"{database}.{schema}.general"), "src_root_id", "record_id"
    ) == [(1, "7"), (2, "7")]
