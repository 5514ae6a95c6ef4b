"""Access metadata and small files on any file system that Spark supports: HDFS, object stores or local disk."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Not used for bulk data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its URI scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or []
        )

    def modified_ms(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getModificationTime()

    def set_modified_ms(self, path: str, epoch_ms: int) -> None:
        self._hadoop.setTimes(self._path(path), epoch_ms, -1)

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write. Never overwrites an existing file."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = self._path(f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._hadoop.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named folder under ``parent``, without creating it."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        return OwnFolder(path, self._hadoop, self._path(path))


class OwnFolder:
    """A folder named and written by this process. These are the only paths the library ever deletes."""

    def __init__(self, path: str, hadoop_fs, hadoop_path) -> None:
        self.path = path
        self._hadoop = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._hadoop.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._hadoop.mkdirs(self._hadoop_path)
        self._hadoop.deleteOnExit(self._hadoop_path)
