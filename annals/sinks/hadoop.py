"""Hadoop FileSystem helpers for table storage on any file system that Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the paths qualified with their file system scheme."""
    return [
        path if re.match("[a-z][a-z0-9+.-]*:/", path) else Folder(spark, path).uri
        for path in paths
    ]


class Folder:
    """A directory on a Hadoop file system. Methods take and return paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._to_path(location)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(path).toString()

    def glob(self, pattern: str, limit: int | None = None) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = (
            self._files.globStatus(self._to_path(f"{escape_glob(self.uri)}/{pattern}"))
            or ()
        )
        paths = (
            statuses[index].getPath().toString()
            for index in range(len(statuses))[:limit]
        )
        return [path[len(self.uri) + 1 :] for path in paths]

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file by writing to a temporary path and renaming it, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source_path: str, target_path: str) -> None:
        self._files.mkdirs(self._path(target_path).getParent())
        if not self._files.rename(self._path(source_path), self._path(target_path)):
            raise OSError(f"Could not create {self.uri}/{target_path}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Intended only for directories created by the current run."""
        self._files.delete(self._path(path), True)

    def _path(self, path: str):
        return self._to_path(f"{self.uri}/{path}")
