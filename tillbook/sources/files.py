"""File operations not provided by Spark's readers and writers, for any Hadoop file system."""

import re

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is only accessible through a Hadoop client."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_data_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List subfolder names if all of a folder's data is in subfolders with simple names, else return an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    subfolders = []
    for entry in fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []:
        name = entry.getPath().getName()
        if entry.isDirectory() and re.fullmatch(r"(?!_)\w[\w=-]*", name):
            subfolders.append(name)
        elif entry.isDirectory() or (
            entry.getLen() and not name.startswith((".", "_SUCCESS"))
        ):
            return []
    return sorted(subfolders)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it can never be partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a fully written folder. The destination must not already exist."""
    (fs, source_path), (_, destination_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"Cannot move {source} to {destination}.")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class TemporaryFolder:
    """A newly created folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
