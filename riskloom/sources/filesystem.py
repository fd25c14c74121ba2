"""Directory and marker file operations on the Hadoop file system that Spark is configured to use."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class AtomicFolder:
    """A directory whose entries are published by atomic rename."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path(self.path))

    def is_file(self) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return (
            self.exists()
            and self._system.getFileStatus(self._hadoop_path(self.path)).isFile()
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self.path, name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        statuses = self._system.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [status.getPath().getName() for status in statuses or ()]

    def read(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write ``text`` to a temporary file, then atomically rename it to ``name``."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._hadoop_path(self.path, temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename an entry. Raises ``OSError`` if ``new_name`` already exists or the rename fails."""
        source = self._hadoop_path(self.path, name)
        target = self._hadoop_path(self.path, new_name)
        if self.has(new_name) or not self._system.rename(source, target):
            raise OSError(f"could not rename {self.path}/{name} to {new_name}")
