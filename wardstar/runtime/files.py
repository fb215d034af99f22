"""Basic file operations for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Hadoop readers."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def stamp(self) -> tuple[int, int]:
        """Return the file's size and modification time."""
        status = self._fs.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def parquet_columns(self) -> list[str]:
        """Read the column names from a Parquet file's footer."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        schema = (
            reader.readFooter(self._fs.getConf(), self._path)
            .getFileMetaData()
            .getSchema()
        )
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]

    def last_names(self, pattern: str, count: int | None = None) -> list[str]:
        """List the sorted child names that match a glob, limited to the last `count` if given."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        start = 0 if count is None else max(len(matches) - count, 0)
        return [matches[i].getPath().getName() for i in range(start, len(matches))]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically via a rename. Raise `FileExistsError` if it already exists."""
        temp_path = Location(self.spark, f"{self.uri}.{uuid4().hex}.pending")._path
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.uri)

    def new_folder(self, prefix: str) -> OwnedDirectory:
        """Create an empty subdirectory with a name that is unique across runs."""
        directory = OwnedDirectory(self.spark, f"{self.uri}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(directory._path)
        return directory


class OwnedDirectory(Location):
    """A directory created by this run. A run may only delete directories that it created."""

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
