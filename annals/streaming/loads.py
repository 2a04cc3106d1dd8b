"""Streaming ingestion jobs for CSV lines, full releases and archives."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from annals.datasets import (
    EXACT_AMOUNT_COLUMN,
    LINEAGE_COLUMNS,
    PERIOD_COLUMN,
    SOURCE_FILE_COLUMN,
    SOURCE_LINE_COLUMN,
    Dataset,
)
from annals.functions.aggregates import exprs, total
from annals.operators.frames import union_all
from annals.operators.manifest import filter_by_files, get_latest_file_names
from annals.operators.projection import to_typed_records, to_typed_rows
from annals.plans.ingest import plan_load_from_listing
from annals.plans.settings import apply_stored_settings, save_settings
from annals.plans.unpack import (
    TARGET_KEYS,
    list_candidate_members,
    problems,
    extract_members,
)
from annals.runtime import limit_listing_parallelism, local_frame
from annals.sinks.change_log import BATCH_ID, ChangeLog, with_batch_id
from annals.sinks.hadoop import escape_glob
from annals.sinks.table import Snapshot, Table
from annals.sources.archives import find_archives, route_archives
from annals.sources.csv_lines import get_all_columns, parse_numbered_csv_lines
from annals.sources.landing import ARCHIVES_DIR, list_landing_roots
from annals.streaming.job import StreamJob, create_file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LineIngest(StreamJob):
    """Parses incoming lines of a dataset's latest files into typed rows and appends each exactly once.

    ``listing_df`` provides the ``file_name`` and ``header`` of every file up front. The stream is stateless
    and needs no shuffle. ``table`` is a regular table, stored in the job's directory by default: between
    runs it can be compacted, audited, migrated, published or have periods replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listing_df: DataFrame,
        dataset: Dataset,
        load_date: date,
        table: Table | None = None,
    ):
        super().__init__(spark, folder)
        self.table = table or Table(spark, f"{folder}/{dataset.name}")
        self._dataset = apply_stored_settings(self.table, dataset)
        self._load_date = load_date
        self._files = plan_load_from_listing(
            listing_df, self._dataset, reserved=(*LINEAGE_COLUMNS, SOURCE_LINE_COLUMN)
        )

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_numbered_csv_lines(lines_df, self._files)
        raw_df = parsed_df.select(
            SOURCE_LINE_COLUMN, SOURCE_FILE_COLUMN, *get_all_columns(self._files)
        )
        typed_df = to_typed_rows(raw_df, self._dataset, self._load_date)
        save_settings(self.table, self._dataset, typed_df.schema)
        return typed_df.writeStream.foreachBatch(
            lambda df, batch_id: self.table.append_once(df, self.id(), batch_id)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LatestReleaseIngest(StreamJob):
    """Loads each period from the latest file seen so far, regardless of row arrival order.

    The table is partitioned by source file, so no other state is needed. A newer file first clears
    its period, so a period never mixes files; late-arriving rows from older files are dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dataset: Dataset, load_date: date
    ):
        super().__init__(spark, folder)
        self.table = Table(
            spark,
            f"{folder}/{dataset.name}",
            (PERIOD_COLUMN, SOURCE_FILE_COLUMN, BATCH_ID),
        )
        self._dataset = dataset
        self._load_date = load_date

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        return records_df.writeStream.foreachBatch(self._load)

    def read(self) -> DataFrame:
        return self.table.read().drop(BATCH_ID)

    def periods(self) -> DataFrame:
        """Return the source file, row count, distinct record id count and total amount for each period."""
        return (
            self.read()
            .groupBy(PERIOD_COLUMN, SOURCE_FILE_COLUMN)
            .agg(
                *exprs(
                    "count(*) AS row_count",
                    "count(DISTINCT record_id) AS distinct_record_ids",
                ),
                total("total_amount", EXACT_AMOUNT_COLUMN),
            )
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.table.partitions()
        loaded_files_df = local_frame(
            batch_df.sparkSession,
            {(name,) for _, name, _ in partitions},
            "file_name string",
        )
        latest_files = get_latest_file_names(
            batch_df.select("file_name").union(loaded_files_df), [self._dataset]
        ).values()
        self.table.clear(
            partition for partition in partitions if partition[1] not in latest_files
        )
        typed_df = to_typed_records(
            filter_by_files(batch_df, latest_files), self._dataset, self._load_date
        )
        self.table.overwrite(with_batch_id(typed_df, batch_id))


def read_archive_stream(
    spark: SparkSession, landing_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the paths of archives arriving in any landing root, without reading their contents.

    Spark's file source skips empty files, so ``ArchiveUnpacker.take_in`` lists those separately.
    """
    reader = (
        create_file_stream_reader(spark, max_files)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    with limit_listing_parallelism(spark):
        files_df = reader.load(f"{escape_glob(landing_dir)}/*/{ARCHIVES_DIR}")
    archives_df = files_df.selectExpr(
        "try_cast(split_part(path, '/', -3) AS bigint) AS root_id",
        f"regexp_replace(path, r'/{ARCHIVES_DIR}/[^/]*\\z', '') AS root",
        "split_part(path, '/', -1) AS archive_name",
        "path AS archive_path",
    )
    return archives_df.filter("root_id IS NOT NULL")


class ArchiveUnpacker(StreamJob):
    """Extracts archives as they arrive and records extraction failures in ``problems``.

    The job tracks each file's source archive. An archive whose name sorts first overwrites the file
    even if it arrives last, so the output directories match those of a batch run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, denylist: Collection[str] = ()
    ):
        super().__init__(spark, folder)
        self._unpack_problems = Table(spark, f"{folder}/problems", (BATCH_ID,))
        self._empty_archives = Snapshot(spark, f"{folder}/empty_archives")
        self._denied = denylist
        self._files = ChangeLog(
            spark,
            f"{folder}/files",
            "root_id bigint, folder string, member string, archive_name string, size_bytes bigint, "
            "checksum bigint",
            TARGET_KEYS,
        )

    def writer(self, archives_df: DataFrame) -> DataStreamWriter:
        return route_archives(archives_df, self._denied).writeStream.foreachBatch(
            self._unpack
        )

    def read(self) -> DataFrame:
        """Return every extracted file with its source archive, size and verified CRC-32 checksum."""
        return self._files.read()

    def take_in(self, landing_dir: str) -> None:
        """Extract archives that arrived since the last call and refresh the snapshot of empty archives."""
        self.catch_up(read_archive_stream(self.spark, landing_dir))
        archives_df = route_archives(
            find_archives(list_landing_roots(self.spark, landing_dir)), self._denied
        )
        self._empty_archives.replace(
            archives_df.filter("archive_bytes = 0").selectExpr(
                "root_id",
                "archive_name",
                "string(NULL) AS member",
                "'unreadable' AS problem",
            )
        )

    def problems(self) -> DataFrame:
        """Return unreadable archives (including empty ones) and unreadable or unsafe members."""
        problem_dfs = [
            local_frame(
                self.spark,
                [],
                "root_id bigint, archive_name string, member string, problem string",
            )
        ]
        problem_dfs += [
            table.read()
            for table in (self._unpack_problems, self._empty_archives)
            if table.exists()
        ]
        return union_all(problem_dfs).drop(BATCH_ID)

    def _unpack(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._files.read(before=batch_id).selectExpr(
            *TARGET_KEYS, "archive_name AS supplier"
        )
        has_precedence = "supplier IS NULL OR archive_name < supplier"
        candidates_df = list_candidate_members(batch_df).join(
            existing_df, list(TARGET_KEYS), "left"
        )
        members_df = extract_members(
            candidates_df, examine="true", wanted=has_precedence
        )
        extracted_df = members_df.filter(F.col("supplies") & F.expr(has_precedence))
        files_df = extracted_df.selectExpr(
            *TARGET_KEYS, "archive_name", "unpacked_bytes AS size_bytes", "checksum"
        )
        self._files.write(files_df, batch_id)
        self._unpack_problems.overwrite(with_batch_id(problems(members_df), batch_id))
