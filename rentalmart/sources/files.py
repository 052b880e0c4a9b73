"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, class_name)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri_to_path(spark: SparkSession, uri: str) -> str:
    """Decode a percent-encoded file URI from Spark into the format returned by `qualify_path`."""
    return qualify_path(spark, unquote(uri))


def literal(path: str) -> str:
    """Escape glob characters in a path. Spark treats paths as glob patterns on read, but not on write."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing at {path}")
    return fs.getFileStatus(hadoop_path).getModificationTime()


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file or directory without overwriting the target. Return whether the source existed."""
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.exists(source_path):
        return False
    _, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} couldn't be moved to {target}")
    return True


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if there is no match."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
