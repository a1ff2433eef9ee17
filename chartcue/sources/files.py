"""Helpers for small files on any file system accessible to the cluster."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path(location)
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(root)

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme."""
        return self._root.toString()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted and relative to this directory."""
        prefix = f"{self.uri}/"
        statuses = self._system.globStatus(self._path(self._root, pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(prefix) for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: If the file already exists.
        """
        target_path = self._path(self._root, name)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has created {target_path.toString()}"
            )


class TemporaryFolder(Folder):
    """A uniquely named directory that this process creates and deletes on exit.

    The library never deletes anything outside these directories.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
        super().__init__(spark, self.location)
        if self._system.exists(self._root) or not self._system.mkdirs(self._root):
            raise OSError(f"{self.uri} could not be made")
        self._system.deleteOnExit(self._root)

    def release(self, name: str) -> None:
        """Recursively delete a subdirectory if it exists."""
        self._system.delete(self._path(self._root, name), True)
