"""Utilities for checkpointing, size estimation, parallelism and small driver-side datasets."""

import sys
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from kerbstone.operators.scratch import materialize_to_parquet
from kerbstone.sources.paths import hadoop_path
from kerbstone.workspace import new_scratch_path, get_checkpoint_dir

SMALL_TABLE_SETTING = "spark.kerbstone.smallTableBytes"
SMALL_TABLE_BYTES = 32 << 20
# Below this size, shuffle overhead outweighs the benefit of parallelism.
SINGLE_TASK_BYTES = 4 << 20
BYTES_PER_FIELD = 16
# Cap the growth in partition count so a large cluster does not over-partition a small table.
MAX_REPARTITION_FACTOR = 8


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint directory so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet so later scans can prune columns. The files are deleted when Spark exits."""
    scratch_dir = new_scratch_path(df.sparkSession, "table")
    materialized_df = materialize_to_parquet(df, scratch_dir)
    file_system, path = hadoop_path(df.sparkSession, scratch_dir)
    file_system.deleteOnExit(path)
    return materialized_df


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with upper bounds on its row count and size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= int(
            self.frame.sparkSession.conf.get(
                SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)
            )
        )

    @property
    def fits_one_task(self) -> bool:
        return self.size <= SINGLE_TASK_BYTES and self.is_small

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast join hint if it is small."""
        return broadcast(self.frame) if self.is_small else self.frame

    def part(self, subset_df: DataFrame) -> "Measured":
        """Wrap a subset of this table. Reuse the bounds if this table is small; otherwise checkpoint and remeasure."""
        return (
            Measured(subset_df, self.rows, self.size)
            if self.is_small
            else checkpoint_with_stats(subset_df)
        )


def checkpoint_with_stats(df: DataFrame) -> Measured:
    """Checkpoint ``df``, collecting its row count and estimated size in the same pass."""
    observation = Observation()
    metric_exprs = [
        count("*").alias("rows"),
        F.sum(_estimate_row_bytes(df)).alias("size"),
    ]
    checkpointed_df = checkpoint(df.observe(observation, *metric_exprs))
    metrics = observation.get
    table = Measured(checkpointed_df, metrics["rows"], metrics["size"] or 0)
    return (
        table.part(checkpointed_df.coalesce(1))
        if table.rows and table.fits_one_task
        else table
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = lit(BYTES_PER_FIELD * len(df.schema))
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


def ensure_parallelism(
    df: DataFrame, keys: Sequence[str], scan: DataFrame | None = None
) -> DataFrame:
    """Repartition by the unique ``keys`` if the scan would leave at least half the cores idle.

    Useful before expensive per-row work, such as writing CSV. Large tables are returned unchanged.
    ``scan`` is the underlying file scan, if ``df`` is not a file scan itself.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = (df if scan is None else scan).rdd.getNumPartitions()
    return (
        df.repartition(min(num_cores, MAX_REPARTITION_FACTOR * num_tasks), *keys)
        if 0 < 2 * num_tasks <= num_cores
        else df
    )


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without shuffling or changing the rows.

    Spark fuses wide projections and joins into one method. The JVM does not JIT-compile methods over
    8,000 bytes, so they run several times slower. Spark never fuses operators across an observation.
    """
    return df.observe(f"rows_{uuid.uuid4().hex}", count("*"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_most: int | None = None
) -> list:
    """Run independent Spark actions on up to ``at_most`` threads and return their results in input order."""
    with ThreadPoolExecutor(at_most or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
