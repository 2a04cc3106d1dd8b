"""Executor-side file operations: list directories, read headers, and inspect and extract ZIP archives.

Each task takes rows containing paths and yields them with result columns added. Only metadata
passes through Spark; file contents are streamed in chunks. This module imports nothing else from
the package and is pickled by value, so executors do not need the package installed.
"""

import errno
import io
import itertools
import re
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import nullcontext

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Rows = Iterable[dict]

_CHUNK_BYTES = 4 << 20
_SMALL_READ_BYTES = 1 << 10
_TEMP_FILE_PREFIX = ".unpacking-"
_WHITESPACE = "".join(map(chr, range(0x21)))
_SUPPORTED_COMPRESSION_METHODS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)

# Errors raised by corrupt archives. Storage errors are excluded so that they fail the task and Spark retries it.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    NotImplementedError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Error codes for a member path that is too long or is used as both a file and a directory.
_INVALID_PATH_ERRNOS = (
    errno.ENAMETOOLONG,
    errno.EISDIR,
    errno.ENOTDIR,
    errno.EEXIST,
    errno.EBUSY,
)


def run_task(
    df: DataFrame, task: Callable[[Rows], Rows], added_columns_ddl: str
) -> DataFrame:
    """Apply ``task`` to every partition. ``added_columns_ddl`` declares the columns that the task adds."""
    schema = StructType(
        [*df.schema, *StructType.fromDDL(added_columns_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for output_rows in itertools.batched(task(rows), 4096):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(process_partition, schema)


class Storage:
    """Resolves Spark-style paths to Arrow file systems: local or mounted, hdfs://, s3a://, gs:// or abfs://."""

    def __init__(self):
        self._connections = {}

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = re.fullmatch(
            r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?)?(.*)", uri, re.DOTALL
        ).groups()
        if scheme in (None, "file"):
            return fs.LocalFileSystem(), path
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
        if root_uri not in self._connections:
            self._connections[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = self._connections[root_uri]
        return filesystem, base_path.rstrip("/") + path

    def entries(
        self, directory: str, recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """List a directory as (relative path, file info) pairs. A missing directory is treated as empty."""
        filesystem, path = self.locate(directory.rstrip("/"))
        selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        return (
            (entry.path[len(path) + 1 :], entry)
            for entry in filesystem.get_file_info(selector)
        )


def list_directories(rows: Rows, recursive: bool) -> Rows:
    """List the files in each ``directory``, including empty and hidden files but not temporary extraction files."""
    storage = Storage()
    for row in rows:
        for name, entry in storage.entries(row["directory"], recursive):
            if entry.is_file and not entry.base_name.startswith(_TEMP_FILE_PREFIX):
                yield {**row, "file_name": name, "size_bytes": entry.size}


def list_subfolders(rows: Rows) -> Rows:
    """Yield one row per subfolder of each ``directory``, with the subfolder's ``name``."""
    storage = Storage()
    for row in rows:
        yield from (
            {**row, "name": name}
            for name, entry in storage.entries(row["directory"])
            if not entry.is_file
        )


def read_first_lines(rows: Rows) -> Rows:
    """Read the first non-blank line of each ``path`` as ``header``, and set ``has_rows`` if data follows it."""
    storage = Storage()
    for row in rows:
        filesystem, path = storage.locate(row["path"])
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8-sig", "replace", newline="\n"
        ) as lines:
            non_blank_lines = (line for line in lines if line.strip(_WHITESPACE))
            header, has_rows = next(non_blank_lines, ""), any(non_blank_lines)
        yield {
            **row,
            "header": header.removesuffix("\n").removesuffix("\r"),
            "has_rows": has_rows,
        }


def read_zip_directories(rows: Rows) -> Rows:
    """Yield one row per member of each ``archive_path``, or one row with ``opened`` false if it cannot be opened."""
    for archive, archive_rows in _iter_open_archives(rows):
        for row in archive_rows:
            if archive is None:
                yield {**row, "opened": False}
                continue
            last_entry_by_name = {entry.filename: entry for entry in archive.infolist()}
            for name, entry in last_entry_by_name.items():
                if not name.endswith("/"):
                    yield {
                        **row,
                        "member": name,
                        "opened": True,
                        "size_bytes": entry.file_size,
                        "packed_bytes": entry.compress_size,
                        "method": entry.compress_type,
                        "checksum": entry.CRC,
                    }


def unpack_members(rows: Rows) -> Rows:
    """Decompress each member flagged ``examine`` and add its ``unpacked_bytes``, or null if it is unreadable.

    Members also flagged ``write`` are written to ``directory``/``member``. Writes are
    idempotent, so the task can be retried or run speculatively.
    """
    storage = Storage()
    for should_examine, group in itertools.groupby(rows, lambda row: row["examine"]):
        if not should_examine:
            yield from group
            continue
        for archive, members in _iter_open_archives(group):
            for row in members:
                yield {
                    **row,
                    "unpacked_bytes": archive and _unpack(storage, archive, row),
                }


def _iter_open_archives(rows: Rows) -> Iterator[tuple[zipfile.ZipFile | None, Rows]]:
    """Group consecutive rows by ``archive_path`` and yield the open archive (None if corrupt) with its rows."""
    storage = Storage()
    for uri, archive_rows in itertools.groupby(rows, lambda row: row["archive_path"]):
        filesystem, path = storage.locate(uri)
        with filesystem.open_input_file(path) as stream:
            # Buffer very small archives in memory: zipfile seeks before the start of the file, which Arrow rejects.
            is_small = stream.size() < _SMALL_READ_BYTES
            try:
                archive = zipfile.ZipFile(
                    io.BytesIO(stream.read()) if is_small else stream
                )
            except _CORRUPT_ARCHIVE_ERRORS:
                archive = None
            yield archive, archive_rows


def _unpack(storage: Storage, archive: zipfile.ZipFile, row: dict) -> int | None:
    entry = archive.getinfo(row["member"])
    if entry.compress_type not in _SUPPORTED_COMPRESSION_METHODS:
        return None
    if not row["write"]:
        return _extract_member(archive, entry, nullcontext())
    filesystem, directory = storage.locate(row["directory"])
    target_path = f"{directory}/{row['member']}"
    temp_path = f"{directory}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
    filesystem.create_dir(directory)
    try:
        size = _extract_member(
            archive, entry, filesystem.open_output_stream(temp_path, compression=None)
        )
        if size is not None:
            filesystem.create_dir(target_path.rpartition("/")[0])
            filesystem.move(temp_path, target_path)
        return size
    except OSError as error:
        if error.errno in _INVALID_PATH_ERRNOS:
            return None
        raise
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


def _extract_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, destination
) -> int | None:
    """Stream a member in full, which verifies its CRC, and return its size, or None if it is corrupt."""
    size = 0
    with destination as sink:
        try:
            with archive.open(entry) as source:
                while chunk := source.read(_CHUNK_BYTES):
                    size += len(chunk)
                    if sink is not None:
                        sink.write(chunk)
        except _CORRUPT_ARCHIVE_ERRORS:
            return None
    return size
