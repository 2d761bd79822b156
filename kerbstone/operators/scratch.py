"""Temporary tables for multi-pass jobs, deleted when the job finishes."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.session import SMALL_ARROW_BATCHES, default_settings
from kerbstone.sources.paths import hadoop_path
from kerbstone.workspace import new_scratch_path

# Shuffle files are not read again once a pass is written, but by default Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
TARGET_FILE_BYTES = 128 << 20


def materialize_to_parquet(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back, truncating its lineage."""
    spark = df.sparkSession
    with default_settings(spark, {**SHUFFLE_CLEANUP_SETTINGS, **SMALL_ARROW_BATCHES}):
        _avoid_small_files(df).write.parquet(
            folder, partitionBy=partition_by or None, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(folder)


def _avoid_small_files(df: DataFrame) -> DataFrame:
    """Repartition to write one file per core when the inputs are small and AQE partition coalescing is disabled.

    Upstream stages keep their parallelism. Non-deterministic plans are skipped, as task retries may produce different rows.
    """
    spark = df.sparkSession
    if all(spark.conf.get(setting) == "true" for setting in AQE_COALESCE_SETTINGS):
        return df
    plan = df._jdf.queryExecution().analyzed()
    num_cores = spark.sparkContext.defaultParallelism
    sources = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        plan.collectLeaves()
    )
    is_small = (
        sum(source.stats().sizeInBytes() for source in sources)
        <= num_cores * TARGET_FILE_BYTES
    )
    return df.repartition(num_cores) if is_small and plan.deterministic() else df


class Scratch:
    """Context manager for a temporary directory under ``spark.checkpoint.dir`` that is deleted on exit.

    DataFrames used after the ``with`` block must not depend on its tables.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._paths = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        file_system, path = hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)

    def path(self) -> str:
        self._paths += 1
        return f"{self._folder}/{self._paths}"

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        return materialize_to_parquet(df, self.path(), *partition_by)
