"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._as_path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(self._folder).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry named ``name``."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        statuses = (
            self._files.listStatus(self._folder)
            if self._files.exists(self._folder)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically, without overwriting an existing file."""
        temp_path = self._entry(f".draft-{uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _entry(self, name: str):
        return self._as_path(self._folder, name)


class OwnedFolder(Folder):
    """A uniquely named directory created by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._files.delete(self._folder, True)

    def discard_on_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)
