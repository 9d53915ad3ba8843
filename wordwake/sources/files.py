"""File operations that Spark has no public API for. They work on any file system Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the folder if it does not exist."""
        path = self._new_path(self.path)
        if not self._files.exists(path):
            self._files.mkdirs(path)

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists."""
        return self._files.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def last_match(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._locate(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return (
            self._files.makeQualified(self._new_path(self.path)).toUri().toASCIIString()
        )

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Fails if the file already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def write_text(self, name: str, text: str) -> None:
        """Write UTF-8 text with the same guarantees as `write_bytes`."""
        self.write_bytes(name, text.encode())

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Fails if the destination already exists."""
        if not self.has(new_name) and self._files.rename(
            self._locate(name), self._locate(new_name)
        ):
            return
        if self.has(new_name):
            raise FileExistsError(
                f"another writer has already created {self / new_name}"
            )
        raise OSError(f"could not rename {self / name} to {new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder. Use only on paths that the caller created."""
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._new_path(self / name)
