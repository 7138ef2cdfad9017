"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's readers ignore names that start with an underscore.
STAGING_DIR = "_drafts"


class Files:
    """Wrapper around the file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, for readers that do not use Hadoop's defaults."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def children(self, directory: str) -> list[str]:
        """Sorted names of the entries in `folder`; none if it does not exist."""
        if not self.exists(directory):
            return []
        paths = self._paths_of(self._fs.listStatus(self._path(directory)))
        # Fetch all paths in one JVM call to avoid several round trips per entry.
        joined_paths = self._as_sequence(paths).mkString("//\n")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("//\n") if path
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a UTF-8 file. Fails if it exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def new_folder(self, directory: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to `directory` if the block succeeds."""
        staging_path = (
            f"{directory.rpartition('/')[0]}/{STAGING_DIR}/{uuid.uuid4().hex}"
        )
        try:
            yield staging_path
            if self.exists(directory):
                raise FileExistsError(f"another writer has made {directory}")
            self.move(staging_path, directory)
        except Exception:
            self.remove_own(staging_path)
            raise

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory. Use only on paths the caller named and wrote in this run."""
        self._fs.delete(self._path(directory), True)
