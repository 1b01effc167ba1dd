"""File operations used by the stored tables, for any file system that Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def uri(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._file_system.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of non-empty, slash-separated segments in :meth:`uri`."""
        return sum(1 for segment in self.uri().split("/") if segment)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode("utf-8"))

    def create(self, content: bytes) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_file = Location(self._spark, f"{self._text}.{uuid4().hex}.pending")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(
                f"{self._text} was written by another job in the meantime"
            )


class TemporaryFolder(Location):
    """A uniquely named folder, created on construction and deleted when discarded or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tillbook-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
