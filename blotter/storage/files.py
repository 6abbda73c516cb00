"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import posixpath
import threading
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but local disks and object stores do not. On those,
# this lock at least prevents streams in the same application from racing for the same path.
_RENAMING = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def count_files(spark: SparkSession, folder: str) -> int:
    """Return the number of data files in a directory, or 0 if it does not exist."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/part-*")
    return len(fs.globStatus(pattern) or ())


def find_last_sequence_number(
    spark: SparkSession, path_of: Callable[[int], str], known: int
) -> int:
    """Find the last number in a contiguous file sequence by exponential search from ``known``."""
    stride = 1
    while stride:
        if exists(spark, path_of(known + stride)):
            known, stride = known + stride, stride * 2
        else:
            stride //= 2
    return known


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _RENAMING:
        if not fs.exists(target_path) and fs.rename(temp_path, target_path):
            return
    fs.delete(temp_path, False)
    raise (
        FileExistsError(path)
        if fs.exists(target_path)
        else OSError(f"cannot write {path}")
    )


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by the caller."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
