"""Helpers for small metadata files and folder listings on any Hadoop file system available to the session."""

from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark reports it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or ``None`` if nothing matches."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    sorted_matches = file_system.globStatus(hadoop_path)
    return sorted_matches[-1].getPath().toString() if sorted_matches else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file. Folders and glob patterns return ``False``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a percent-encoded URI as returned by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. An existing file is never overwritten."""
    file_system, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid4().hex}.tmp")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{path} was written by another run")


class TemporaryFolder:
    """A uniquely named folder created under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/panelcast-{uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
