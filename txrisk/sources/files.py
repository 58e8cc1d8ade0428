"""Basic file system operations for any Hadoop-compatible URI."""

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files in a directory, recursively."""
        return self._hadoop.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        self._hadoop.delete(self._path(directory), True)

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._hadoop.setTimes(self._path(path), epoch_millis, -1)
