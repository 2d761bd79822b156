"""Versioned output tables, where each overwrite adds a new version.

A table is a directory of versions, ``<table>/v00000001-<token>/``. Each is a regular Spark output
and is complete once its ``_SUCCESS`` marker exists. Readers use the latest complete version, so
partial writes are never visible, a table can be rewritten from itself, and nothing is ever
deleted. Old versions are left to the storage retention policy. Each table supports one writer at a time.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from kerbstone.operators.execution import run_concurrently
from kerbstone.sources.paths import matching_paths, write_text

Writer = Callable[[str], None]

# Write options to suppress ``_SUCCESS`` when more files follow before ``mark_complete``, or to write it right away.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
SUCCESS_MARKER_OPTIONS = dict.fromkeys(NO_SUCCESS_MARKER_OPTIONS, "true")

_VERSION_GLOB = "v" + "[0-9]" * 8 + "-*"


def list_complete_versions(
    spark: SparkSession, table: str, version_number: int | None = None
) -> dict[int, str]:
    """Map each distinct complete version number to its directory, ascending; optionally filter to ``version_number``."""
    pattern = _VERSION_GLOB if version_number is None else f"v{version_number:08d}-*"
    names = [
        marker.split("/")[-2]
        for marker in matching_paths(spark, f"{table}/{pattern}/_SUCCESS")
    ]
    return {int(re.match(r"v(\d+)", name)[1]): f"{table}/{name}" for name in names}


def current_version(spark: SparkSession, table: str) -> str | None:
    return next(reversed(list_complete_versions(spark, table).values()), None)


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return the table's current version directory, or ``path`` itself if it is unversioned."""
    if not matching_paths(spark, f"{path}/{_VERSION_GLOB}"):
        return path
    version_dir = current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"No write to {path} has been completed")
    return version_dir


def version_name(number: int) -> str:
    """Generate a version directory name. The random suffix keeps a retry from colliding with a failed attempt's files."""
    return f"v{number:08d}-{uuid.uuid4().hex[:12]}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_text(spark, f"{folder}/_SUCCESS", "")


def input_fingerprint(
    spark: SparkSession, paths: Sequence[str], settings: Sequence = ()
) -> str:
    """Return a short hash that changes whenever an input's version, its files or a setting changes."""
    versions = [current_version(spark, path) for path in paths]
    state = [[version and version.split("/")[-1] for version in versions], *settings]
    if unversioned_paths := [
        path for path, version in zip(paths, versions) if not version
    ]:
        files = spark.read.load(
            unversioned_paths, "binaryFile", recursiveFileLookup=True
        )
        state += files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def publish(
    spark: SparkSession, writers: Mapping[str, Writer], fingerprint: str = ""
) -> None:
    """Write a new version of each table concurrently, under a shared version name.

    The name ends with ``fingerprint``, the ``input_fingerprint`` of the tables' inputs.
    """
    version_numbers = [
        number for table in writers for number in list_complete_versions(spark, table)
    ]
    name = version_name(max(version_numbers, default=0) + 1) + (
        fingerprint and f"-{fingerprint}"
    )
    run_concurrently(
        spark, *[partial(write, f"{table}/{name}") for table, write in writers.items()]
    )


def are_published_together(
    spark: SparkSession, *tables: str, fingerprint: str = ""
) -> bool:
    """Return whether the tables' current versions all come from one completed ``publish`` with this fingerprint."""
    names = {(current_version(spark, table) or "").split("/")[-1] for table in tables}
    return len(names) == 1 and all(
        name and name.endswith(fingerprint) for name in names
    )
