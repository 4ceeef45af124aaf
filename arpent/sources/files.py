"""I/O for small control files (manifests, reports, headers) on Hadoop-compatible file systems."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``location``. Use Spark for data files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._configuration)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def first_file(self, path: str) -> str | None:
        """Return ``path`` if it is a file, otherwise the first non-hidden file in it, if any."""
        if self.is_file(path):
            return path
        statuses = self._system.listStatusIterator(self._path(path))
        while statuses.hasNext():
            status = statuses.next()
            candidate = status.getPath()
            if status.isFile() and not candidate.getName().startswith((".", "_")):
                return candidate.toString()
        return None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def first_line(self, path: str) -> str:
        """Read the first line of a UTF-8 file of any size, inferring compression by extension."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._configuration).getCodec(self._path(path))
        stream = self._system.open(self._path(path))
        stream_reader = self._java("java.io.InputStreamReader")(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            return reader.readLine() or ""

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def create_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file, failing if it already exists."""
        self.create(path, text.encode("utf-8"))

    def rename_if_free(self, path: str, target: str) -> bool:
        """Rename a file unless the target exists, and return whether the rename succeeded."""
        return not self.exists(target) and self._system.rename(
            self._path(path), self._path(target)
        )

    def _create_folder(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))

    def create_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted when the application exits."""
        self._create_folder(path)
        self._system.deleteOnExit(self._path(path))

    @contextmanager
    def folder_for_block(self, path: str) -> Iterator[None]:
        """Create a directory that is deleted when the ``with`` block exits."""
        self._create_folder(path)
        try:
            yield
        finally:
            self._system.delete(self._path(path), True)
