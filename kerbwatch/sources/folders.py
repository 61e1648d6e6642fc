"""Directory listing and small-file I/O on any file system configured for the Spark session."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed via the Hadoop FileSystem API with Spark's URI schemes and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a regular file."""
        return self._files.isFile(self._child(name))

    def address_of(self, name: str) -> str:
        """Return the fully qualified path of ``name``, independent of the working directory."""
        return self._files.makeQualified(self._child(name)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching the glob ``pattern``, sorted by path."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using :meth:`create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._child(name)
        temp_path = self._path_class(
            target_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove(self, name: str) -> None:
        """Delete a file, or delete a folder recursively."""
        self._files.delete(self._child(name), True)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")
