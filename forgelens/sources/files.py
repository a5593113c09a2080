"""Utilities for file listings and small control files on any file system that Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object store directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        raw_path = self._path_class(str(path))
        self.file_system = raw_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.hadoop_path = self.file_system.makeQualified(raw_path)
        self.path: str = self.hadoop_path.toString()

    def create(self, subdir: str = ".") -> None:
        """Create the directory or a subdirectory, including parents, if it does not exist."""
        self.file_system.mkdirs(self._child(subdir))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map each file name that matches a glob pattern to its size in bytes."""
        matches = self.file_system.globStatus(self._child(pattern)) or []
        return {file.getPath().getName(): file.getLen() for file in matches}

    def modification_times(self, pattern: str) -> dict[str, float]:
        """Map each file name that matches a glob pattern to its mtime in Unix seconds."""
        matches = self.file_system.globStatus(self._child(pattern)) or []
        return {
            file.getPath().getName(): file.getModificationTime() / 1_000
            for file in matches
        }

    def first_name(self, pattern: str) -> str | None:
        """Return the lexicographically first name that matches a glob pattern, or ``None``."""
        return self._match(pattern, 0)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None``."""
        return self._match(pattern, -1)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small new file via a temporary file, so readers never see partial content."""
        temp_name = f".{name}.draft"
        stream = self.file_system.create(self._child(temp_name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def touch(self, name: str) -> None:
        """Write an empty marker file, used only for its name or modification time."""
        self.file_system.create(self._child(name), True).close()

    def remove_file(self, name: str) -> None:
        """Delete a file to roll back a write that the caller has just made."""
        self.file_system.delete(self._child(name), False)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within the directory."""
        if not self.file_system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._path_class(self.hadoop_path, name)

    def _match(self, pattern: str, index: int) -> str | None:
        """Return the name of the glob match at ``index``, if any. Hadoop sorts matches by name."""
        matches = self.file_system.globStatus(self._child(pattern))
        return matches[index].getPath().getName() if matches else None
