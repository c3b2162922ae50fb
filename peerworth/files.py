"""File and directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Container
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``FileExistsError`` if the destination already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if exists(spark, new_path):
        raise FileExistsError(new_path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{path}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, f"{path}.draft", path)


class ManagedDirectory:
    """A directory owned by this run. The path must not exist yet, so pre-existing data is never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)

    def remove_children(self, names: Container[str]) -> None:
        """Recursively delete the direct children with the given names."""
        for entry in self._file_system.listStatus(self._location):
            if entry.getPath().getName() in names:
                self._file_system.delete(entry.getPath(), True)
