"""Small-file I/O on any file system accessible through the session's Hadoop configuration."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder of small text files, such as run events. Never used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def make(self) -> None:
        """Create the folder."""
        self._files.mkdirs(self._path)

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield names matching a glob pattern in descending order, fetching each lazily from the JVM."""
        matches = self._files.globStatus(
            self._new_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return (
            matches[index].getPath().getName()
            for index in reversed(range(len(matches)))
        )

    def read(self, name: str) -> str:
        """Read a file as text."""
        with closing(self._files.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".{uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def for_a_while(self) -> Iterator[None]:
        """Create the folder, which must not already exist, and delete it recursively when the context exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make()
        self.discard_on_exit()
        try:
            yield
        finally:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

    def discard_on_exit(self) -> None:
        """Mark the folder for deletion on application exit. Intended for the application's own scratch tables."""
        self._files.deleteOnExit(self._path)
