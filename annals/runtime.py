"""Spark session setup, shared scratch storage and common job utilities."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from annals.sinks.hadoop import Folder

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A task's rows rarely span more than a year or two, so concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. Jobs also accept a user-provided session."""
    builder = SparkSession.builder.appName("annals")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def suggested_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing to one task per core. By default, Spark starts one task per path."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return suggested_settings(
        spark, {config_key: str(spark.sparkContext.defaultParallelism)}
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, shared by all executors.

    It is located under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and configured_dir.removeprefix("file://").rstrip("/") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="annals-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    return _write_and_read(df, new_shared_path(df.sparkSession, prefix))


class ScratchSpace(AbstractContextManager):
    """A temporary shared directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._parent = Folder(spark, shared_folder(spark))
        self._name = f"{prefix}-{uuid.uuid4().hex[:12]}"

    def path(self, prefix: str) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._parent.uri}/{self._name}/{prefix}-{uuid.uuid4().hex[:12]}"

    def store(self, df: DataFrame, prefix: str) -> DataFrame:
        return _write_and_read(df, self.path(prefix))

    def __exit__(self, *exc_info) -> None:
        self._parent.remove(self._name)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Upstream shuffle files are not needed after the write, so clean them up to free executor disk space.
    with suggested_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute SQL aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    return checkpoint(observed_df), observation.get


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of local parameters or file metadata whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Run independent Spark jobs concurrently so that small jobs use the capacity large ones leave idle."""
    with ThreadPoolExecutor(max_workers=_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
