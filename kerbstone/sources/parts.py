"""Versioned Parquet tables that support overwriting individual partitions, such as key buckets or years.

Each version contains the rewritten partitions and a manifest that maps every partition to its directory,
in this version or an earlier one. ``read_parquet`` reads these tables transparently.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.operators.execution import checkpoint_with_stats
from kerbstone.operators.joins import anti_join_keys
from kerbstone.session import default_settings
from kerbstone.sources.paths import matching_paths, read_text, write_text
from kerbstone.sources.versions import (
    NO_SUCCESS_MARKER_OPTIONS,
    current_version,
    mark_complete,
    publish,
)

MANIFEST = "_parts.json"
WRITE_SETTINGS = {
    # A task falls back to sorting by partition only after it has opened this many partition writers.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for very wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class PartedTable:
    """One version of the partitioned table at ``path``. ``properties`` describes the partitioning scheme."""

    spark: SparkSession
    path: str
    schema: StructType
    properties: dict = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PartedTable | None":
        """Return the current version, or None if there is no partitioned table at ``path``."""
        version_dir = current_version(spark, path)
        if (
            not version_dir
            or (manifest_json := read_text(spark, f"{version_dir}/{MANIFEST}")) is None
        ):
            return None
        manifest = json.loads(manifest_json)
        return cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            manifest["properties"],
            manifest["folders"],
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        selected = (
            self.folders.keys()
            if partitions is None
            else self.folders.keys() & set(partitions)
        )
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{self.folders[partition]}" for partition in selected]
        )

    def replace_parts(self, df: DataFrame, partition_expr: Column) -> "PartedTable":
        """Publish a version that overwrites the partitions present in ``df``. Partition values must be path-safe.

        The table adopts the schema of ``df``; new columns read as null in the other partitions.
        """
        return self._publish(
            df.schema,
            lambda version_dir: _write_partitions(df, partition_expr, version_dir),
        )

    def replace_keys(
        self, updates: DataFrame, partition_expr: Column, key: str
    ) -> "PartedTable":
        """Publish a version that upserts ``updates``, matching on ``key`` within the partitions they touch.

        Columns are matched by name. ``updates`` is evaluated once: its partitions and keys come from the written files.
        """
        updates = self.read([]).unionByName(updates, allowMissingColumns=True)

        def write(version_dir: str) -> dict[str, str]:
            partition_dirs = _write_partitions(updates, partition_expr, version_dir)
            if overlapping := partition_dirs.keys() & self.folders.keys():
                upserted = PartedTable(
                    self.spark, self.path, updates.schema, folders=partition_dirs
                ).read(overlapping)
                unchanged = anti_join_keys(
                    self.read(overlapping),
                    checkpoint_with_stats(upserted.select(key)),
                    key,
                )
                _write_partitions(
                    upserted.limit(0).unionByName(unchanged, allowMissingColumns=True),
                    partition_expr,
                    version_dir,
                )
            return partition_dirs

        return self._publish(updates.schema, write)

    def _publish(
        self, schema: StructType, partition_writer: Callable[[str], dict[str, str]]
    ) -> "PartedTable":
        def write(version_dir: str) -> None:
            partition_dirs = self.folders | partition_writer(version_dir)
            manifest = {
                "schema": schema.jsonValue(),
                "properties": self.properties,
                "folders": partition_dirs,
            }
            write_text(self.spark, f"{version_dir}/{MANIFEST}", json.dumps(manifest))
            mark_complete(self.spark, version_dir)

        publish(self.spark, {self.path: write})
        return PartedTable.open(self.spark, self.path)


def list_partitions(df: DataFrame, partition_expr: Column) -> list[str]:
    return [
        name
        for (name,) in df.select(partition_expr.cast("string")).distinct().collect()
    ]


def _write_partitions(
    df: DataFrame, partition_expr: Column, version_dir: str
) -> dict[str, str]:
    """Append ``df`` to an uncommitted version and return the directory of every partition now in that version."""
    with default_settings(df.sparkSession, WRITE_SETTINGS):
        df.withColumn("part", partition_expr).write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        ).partitionBy("part").parquet(version_dir, mode="append")
    path_segments = [
        path.split("/")[-2:]
        for path in matching_paths(df.sparkSession, f"{version_dir}/part=*")
    ]
    return {
        name.removeprefix("part="): f"{parent}/{name}" for parent, name in path_segments
    }
