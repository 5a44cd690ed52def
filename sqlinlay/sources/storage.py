"""Folder utilities built on the Hadoop FileSystem API that Spark uses to write tables."""

import re

from pyspark.sql import SparkSession


def literal_path(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(location))


class Folder:
    """A folder on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        path = self._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def names(self) -> list[str]:
        """List the names of direct children, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def claim(self, name: str) -> bool:
        """Create an empty file. Return True if it was created, or False if it already exists."""
        return self._fs.createNewFile(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"{name}.partial")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.location}/{name}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def remove_at_exit(self, name: str) -> None:
        self._fs.deleteOnExit(self._child(name))

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
