"""File operations that the DataFrame API doesn't provide, for any file system Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """Lists directories and reads and writes small files through the Hadoop FileSystem API. Never deletes."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as the catalog requires."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names_in(self, directory: str, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def total_size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if the path already exists."""
        temp_path = self._path(
            self._path(path).getParent(), f"draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
