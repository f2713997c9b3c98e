"""Cluster file system access: through Hadoop on the driver, and through Arrow on the executors."""

import re

from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import SparkSession


def open_filesystem(uri: str) -> FileSystem:
    """Open an Arrow file system rooted at a :meth:`ClusterPath.uri` on a shared mount, HDFS, S3 or GCS."""
    filesystem, root = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return SubTreeFileSystem(root, filesystem)


class ClusterPath:
    """Thin wrapper around the Hadoop file system calls that jobs need beyond Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this one that match ``pattern``."""
        matches = self._files.globStatus(self._make_path(self._path, pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file."""
        self._files.create(self._path, False).close()

    def move_into(self, target_dir: str) -> None:
        """Move the file or directory into ``target_dir``, keeping its name."""
        if not self._files.rename(
            self._path, self._make_path(target_dir, self._path.getName())
        ):
            raise OSError(f"Cannot move {self._path} into {target_dir}")
