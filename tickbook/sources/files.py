"""Path utilities and I/O for small JSON files on any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a Java class in the session's JVM."""
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in statuses)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified form of a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory just created by this session for deletion on JVM exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``publish_json``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a new JSON document. Raise ``FileExistsError`` if the path exists."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{target_path.getParent().toString()}/_{uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return
    if fs.exists(target_path):
        raise FileExistsError(path)
    raise OSError(f"could not publish {path}")
