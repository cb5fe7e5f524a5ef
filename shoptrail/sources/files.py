"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can write to."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Writer options that create a `_SUCCESS` marker once all of a job's files are committed.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Folders created by this process. No other path is ever removed.
_owned_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether a write with `SUCCESS_MARKER_OPTIONS` completed in this folder."""
    return exists(spark, f"{path}/_SUCCESS")


def list_folder(spark: SparkSession, path: str) -> set[str]:
    """Return the entry names in a folder, or an empty set if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return set()
    return {
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    }


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_file_signature(spark: SparkSession, path: str) -> str:
    """Return a signature of the file's size and modification time, for change detection."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def create_file_atomically(
    spark: SparkSession, path: str, content: bytes = b""
) -> None:
    """Atomically create a small file by renaming a temporary file. The target must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def create_unique_folder(
    spark: SparkSession, parent: str, *, transient: bool = False
) -> str:
    """Create a uniquely named folder under `parent`. If `transient`, it is deleted when the application exits."""
    path = f"{parent}/shoptrail-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if transient:
        file_system.deleteOnExit(hadoop_path)
    _owned_folders.add(path)
    return path


def remove_folder_if_owned(spark: SparkSession, path: str) -> None:
    """Remove a folder only if `create_unique_folder` created it in this process."""
    if path in _owned_folders:
        _owned_folders.remove(path)
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
