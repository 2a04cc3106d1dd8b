"""Shared Structured Streaming utilities: file sources, checkpointing and query lifecycle."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from annals.runtime import limit_listing_parallelism, suggested_settings
from annals.sinks.hadoop import Folder
from annals.sources.records import SCHEMAS

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Keep state on disk with changelog checkpointing. Disabling row tracking avoids a read before each write.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that accepts files of any age, since copied files keep their timestamps."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream an input table from a directory of Parquet files, using its declared schema."""
    return (
        create_file_stream_reader(spark, max_files)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    A new job on the same directory resumes from the checkpoint with exactly-once semantics.
    Jobs that set ``large_state`` track every record id and use the RocksDB state store, unless
    the session configures its own state store provider.
    """

    large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes the input streams."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored output of all micro-batches processed so far."""

    def id(self) -> str:
        """Return the unique query id of a started job, which is stable for the lifetime of its checkpoint."""
        return json.loads(
            Folder(self.spark, self.folder).read_text("checkpoint/metadata")
        )["id"]

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session config at startup, so the overrides only need to be temporary.
        use_rocksdb = (
            self.large_state
            and self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        )
        state_conf = _ROCKSDB_STATE_CONF if use_rocksdb else {}
        with suggested_settings(self.spark, state_conf), limit_listing_parallelism(
            self.spark
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()
