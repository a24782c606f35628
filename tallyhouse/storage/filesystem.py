"""List files and write markers through the Spark session's configured Hadoop file systems."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Handles paths and headers, not bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    def location(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toString()
            .rstrip("/")
        )

    def exists(self, relative_path: str = "") -> bool:
        """Return whether the folder, or a path under it, exists."""
        return self._files.exists(self._hadoop_path(self / relative_path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob; empty if the folder does not exist."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._hadoop_path(self / pattern)) or ()
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def first_lines(self, relative_paths: Iterable[str]) -> dict[str, str | None]:
        """Map each file to its first line, or to None if the file is empty or the line is blank."""
        buffered_reader = self._jvm.java.io.BufferedReader
        stream_reader = self._jvm.java.io.InputStreamReader
        lines = {}
        for relative_path in relative_paths:
            stream = self._files.open(self._hadoop_path(self / relative_path))
            try:
                line = buffered_reader(stream_reader(stream, "UTF-8")).readLine() or ""
            finally:
                stream.close()
            line = line.removeprefix("\N{BYTE ORDER MARK}")
            lines[relative_path] = line if line.strip() else None
        return lines

    def mark(self, relative_path: str) -> None:
        """Create a marker file containing a blank line, since Spark's readers skip empty files."""
        path = self._hadoop_path(self / relative_path)
        if not (self._files.exists(path) and self._files.getFileStatus(path).getLen()):
            self.write_line(relative_path, "")

    def write_line(self, relative_path: str, line: str) -> None:
        """Create or overwrite a file with a single line."""
        stream = self._files.create(self._hadoop_path(self / relative_path))
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A uniquely named folder, created immediately and deleted no later than application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
