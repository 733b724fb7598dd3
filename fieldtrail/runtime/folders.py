"""Folder operations on any Spark-accessible file system, using the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._to_hadoop(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = (
            self._files.globStatus(self._to_hadoop(f"{self.path}/{pattern}")) or []
        )
        return sorted(status.getPath().getName() for status in matches)

    def first_name(self, pattern: str) -> str | None:
        """Return the name of one entry that matches a glob pattern, or None if none match."""
        matches = self._files.globStatus(self._to_hadoop(f"{self.path}/{pattern}"))
        return matches[0].getPath().getName() if matches else None

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def rename_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"Cannot publish {target.path}; is another writer running?"
            )

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in the folder."""
        stream = self._files.create(self._to_hadoop(f"{self.path}/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._files.open(self._to_hadoop(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _to_hadoop(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
