"""Directory operations on any Hadoop-compatible file system."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves to the same location in every session."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether anything exists at the path, which may be a glob."""
        return bool(self._files.globStatus(self._path))

    def names(self, pattern: str) -> list[str]:
        """List the sorted relative paths that match a glob; empty if the folder does not exist."""
        statuses = self._files.globStatus(self._new_path(self._path, pattern)) or ()
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def lines(self, name: str) -> list[str]:
        """Read the lines of a small text file; empty if it does not exist."""
        path = self._new_path(self._path, name)
        if not self._files.exists(path):
            return []
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode().splitlines()
        finally:
            stream.close()

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """Write a small text file."""
        stream = self._files.create(self._new_path(self._path, name))
        try:
            stream.write("".join(f"{line}\n" for line in lines).encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory to another relative path within the folder."""
        src, dst = (self._new_path(self._path, path) for path in (name, new_name))
        if not (self._files.mkdirs(dst.getParent()) and self._files.rename(src, dst)):
            raise OSError(f"Could not move {name} to {new_name} in {self.address}")

    def remove(self) -> None:
        """Recursively delete a scratch folder created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a scratch folder created by this run for deletion on application exit."""
        self._files.deleteOnExit(self._path)
