"""Read the report feed as a stream and deduplicate redelivered reports.

Late reports are always accepted, so there is no watermark and the state grows with the feed. The state holds
only narrow keys, and the sinks store it in RocksDB rather than on the heap.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbstone.schemas import ACCIDENT_FEED
from kerbstone.sources.tables import table_path

MAX_BATCH_BYTES = 64 << 30


def read_feed(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream reports from a Parquet file or directory, reading any backlog in size-limited micro-batches."""
    # The file source rejects a single file unless the path is a glob, so wrap the name in braces.
    parent, slash, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(ACCIDENT_FEED).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The default maxFileAge would skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(f"{parent}{slash}{{{name}}}")


def read_feed_from_data_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "accident_feed"))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows by ``keys`` over the lifetime of the stream."""
    return deduplicate_within_arrow_batches(stream, keys).dropDuplicates(list(keys))


def deduplicate_within_arrow_batches(
    stream: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch by ``keys``, keeping the first row, or the highest by the ``greatest`` columns.

    Stateful operators have no partial aggregation step, so without this every row of a hot key would go to one task.
    """
    keys, sort_order = list(keys), [(name, "descending") for name in greatest]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(sort_order) if sort_order else batch
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield batch.take(first_indices.combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
