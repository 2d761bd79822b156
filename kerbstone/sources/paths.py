"""Path utilities for any Hadoop-compatible file system."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark treats files and directories starting with "_" or "." as metadata, not data.
_HIDDEN_PATH_PATTERN = re.compile(r"/[_.]")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    _, matches = _glob(spark, pattern)
    return sorted(status.getPath().toString() for status in matches)


def first_file_name(spark: SparkSession, pattern: str) -> str:
    """Return the name of the first data file found at or under a path or glob, or an empty string if there is none."""
    file_system, matches = _glob(spark, pattern)
    for status in matches:
        root = status.getPath().toString()
        files = file_system.listFiles(status.getPath(), True)
        while files.hasNext():
            path = files.next().getPath()
            if not _HIDDEN_PATH_PATTERN.search(path.toString().removeprefix(root)):
                return path.getName()
    return ""


def exists(spark: SparkSession, path: str, require_dir: bool = False) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return (
        file_system.isDirectory(jvm_path)
        if require_dir
        else file_system.exists(jvm_path)
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small metadata file, or None if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    with closing(file_system.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small metadata file, failing if it already exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    (file_system, source), (_, target) = hadoop_path(spark, path), hadoop_path(
        spark, new_path
    )
    file_system.mkdirs(file_system.makeQualified(target).getParent())
    if not file_system.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def _glob(spark: SparkSession, pattern: str) -> tuple[JavaObject, list[JavaObject]]:
    file_system, path = hadoop_path(spark, pattern)
    return file_system, file_system.globStatus(path) or []
