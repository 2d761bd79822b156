"""Streaming sinks that write to a table without losing or duplicating data on restart.

A job stores its table in ``<output_dir>/table`` and its checkpoint in ``<output_dir>/progress``. Each call
processes all available data and returns; calling again with the same directory resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kerbstone.operators.execution import create_local_dataframe
from kerbstone.session import default_settings
from kerbstone.sources.files import parquet_writer
from kerbstone.sources.versions import list_complete_versions, version_name
from kerbstone.workspace import is_local_mode

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# State is never evicted, so store it on disk. Values already set on the session take precedence.
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def append_rows(stream: DataFrame, output_dir: str) -> DataFrame:
    """Append the stream's rows to the table exactly once, and return the table."""
    spark = stream.sparkSession
    table_dir = f"{output_dir}/table"
    _process_available_data(
        spark,
        stream.writeStream.format("parquet").option("path", table_dir),
        output_dir,
    )
    return spark.read.schema(stream.schema).parquet(table_dir)


def for_each_batch(
    stream: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    _process_available_data(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output_dir,
    )


def write_batch(batch_df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a batch's result as table version ``batch_id``, so readers see a replayed batch only once."""
    parquet_writer(batch_df)(f"{table_dir}/{version_name(batch_id)}")


def read_batches(
    spark: SparkSession, table_dir: str, schema: StructType | str
) -> DataFrame:
    """Read all completed batches."""
    return _read_batch_folders(
        spark, list(list_complete_versions(spark, table_dir).values()), schema
    )


def read_last_batch(
    spark: SparkSession,
    table_dir: str,
    schema: StructType | str,
    before: int | None = None,
) -> DataFrame:
    """Read the latest completed batch, optionally restricted to batch IDs below ``before``."""
    # Look up the previous batch directly first, so a long-running stream does not scan every earlier one.
    versions = (
        before and list_complete_versions(spark, table_dir, before - 1)
    ) or list_complete_versions(spark, table_dir)
    return _read_batch_folders(
        spark,
        [
            path
            for batch_id, path in versions.items()
            if before is None or batch_id < before
        ][-1:],
        schema,
    )


def _process_available_data(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # State partitions are never coalesced, and Spark's default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session configuration when it starts.
    with default_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", f"{output_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_batch_folders(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )
