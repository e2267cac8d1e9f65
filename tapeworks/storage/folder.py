"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, usable by non-Hadoop libraries."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def address(self) -> str:
        """Return the fully qualified Hadoop path, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def names(self, subfolder: str = ".") -> list[str]:
        """List the names directly inside the folder or a subfolder; empty if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._hadoop_path(self._root, subfolder))
        return [entry.getPath().getName() for entry in entries]

    def exists(self, relative_path: str = ".") -> bool:
        """Check whether a relative path exists, defaulting to the folder itself."""
        return self._files.exists(self._hadoop_path(self._root, relative_path))

    def has_match(self, pattern: str) -> bool:
        """Check whether any path in the folder matches a relative glob pattern."""
        return bool(self._files.globStatus(self._hadoop_path(self._root, pattern)))

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files under a relative path."""
        return self._files.getContentSummary(
            self._hadoop_path(self._root, relative_path)
        ).getLength()

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._root, relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self._root, temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._rename(temp_name, f"{self.path}/{relative_path}")

    def settle(self, relative_path: str, text: str) -> str:
        """Create a small text file if it does not exist, and return the file's contents."""
        if self.exists(relative_path):
            return self.read_text(relative_path)
        self.create_text(relative_path, text)
        return text

    def _rename(self, relative_path: str, path: str) -> None:
        source = self._hadoop_path(self._root, relative_path)
        target = self._hadoop_path(path)
        if not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(source, target)
        ):
            raise OSError(f"could not create {path}")


class OwnFolder(Folder):
    """A folder with a unique random suffix. Only these folders are ever emptied or deleted.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex[-16:]}")

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def move(self, subfolder: str, path: str) -> None:
        """Move a subfolder to a new path on the same file system."""
        self._rename(subfolder, path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._root)
