"""Metadata operations on the Hadoop file systems that Spark is configured for."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path or glob pattern on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the sorted base names of the matches."""
        statuses = self._files.globStatus(self._path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def has_matches(self) -> bool:
        return bool(self._files.globStatus(self._path))

    def covers(self, name_pattern: str) -> bool:
        """Check if any glob match, or a direct child of one, has a name matching `name_pattern`."""
        child_glob = self._hadoop.Path(self._path, name_pattern)
        name_filter = self._hadoop.GlobFilter(name_pattern)
        return bool(
            self._files.globStatus(child_glob)
            or self._files.globStatus(self._path, name_filter)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_marker(self) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._files.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file. The path must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove_if_empty(self) -> None:
        """Delete a directory that the caller created and emptied. Fails if it is not empty."""
        self._files.delete(self._path, False)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.qualified()} to {target.qualified()}")


class ManagedFolder(SharedPath):
    """A directory that this object creates and owns, and can therefore safely delete.

    If `remove` is never called, the directory is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
