"""Directory listing and small-file I/O on any file system available to the Spark session."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that a Spark reader treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. Deletes and overwrites are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI. A path without a scheme resolves to the session's default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def for_reading(self, name: str) -> str:
        """Return the glob-escaped path of a file or subfolder."""
        return escape_glob_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._locate(name))

    def names_in(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(subfolder))
        )

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file directly under the folder."""
        statuses = self._files.listStatus(self._hadoop_path(self.path))
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, contents: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer.")
