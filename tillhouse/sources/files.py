"""File operations for table storage on any Hadoop-compatible file system."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """Hadoop file system operations relative to a base directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a relative glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._glob(pattern)
        if not matches:
            return []
        # Fetch all matches as one string, since each Py4J round trip costs as much as a directory listing.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any path matches a relative glob pattern."""
        return len(self._glob(pattern)) > 0

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of the files under `relative_path`."""
        return self._files.getContentSummary(
            self._new_path(f"{self.path}/{relative_path}")
        ).getLength()

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist. Both paths are relative."""
        source_path, target_path = (
            self._new_path(f"{self.path}/{path}") for path in (source, target)
        )
        if self._files.exists(target_path):
            raise FileExistsError(f"{self.path}/{target} was written by another job")
        if not self._files.rename(source_path, target_path):
            raise OSError(f"could not rename {self.path}/{source} to {target}")

    def mark(self, relative_path: str) -> None:
        """Create an empty marker directory if it does not already exist."""
        self._files.mkdirs(self._new_path(f"{self.path}/{relative_path}"))

    def delete(self, relative_path: str) -> None:
        """Recursively delete `relative_path`. Callers must only pass paths they wrote themselves."""
        self._files.delete(self._new_path(f"{self.path}/{relative_path}"), True)

    def _java(self, class_name: str) -> JavaClass:
        return JavaClass(class_name, self._jvm._gateway_client)

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._files.globStatus(
                self._new_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
