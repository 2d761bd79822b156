"""Web archives stored as seekable Zstandard bundles, with random access to individual records.

An archive is a directory containing ``bundles/*.warc.zst`` and a Parquet ``index``, which maps each record id
to its bundle, frame and offset within that frame. ``zstd -d`` decompresses a bundle to a standard WARC file.

Each task attempt streams its bundles to uniquely named files. Bundles are only referenced through the
index, which Spark commits, so files left by failed attempts are never read. The directory must be on
a file system accessible to both Spark and Arrow: a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbstone.llm.corpus import text_or_empty
from kerbstone.llm.kernels.ragged import slice_batches
from kerbstone.llm.kernels.seekable import FrameReader, FrameWriter
from kerbstone.llm.kernels.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from kerbstone.operators.execution import checkpoint_with_stats, checkpoint_to_parquet
from kerbstone.operators.joins import skew_aware_join
from kerbstone.sources.paths import hadoop_path

SLICE_BYTES = 4 << 20
BYTES_PER_READER = 64 << 20

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Uncompressed frame and bundle sizes, and the compression level.

    Smaller frames make single-record reads cheaper but lower the compression ratio.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 256 << 20
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive; other columns are ignored.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response
    record and the others become revisit records that refer to it. Null ``html`` is an empty payload, and null ids
    sort last. Rows identical in all three columns share a record id and type. Spaces and control characters in URLs
    are percent-encoded, and an empty URL reads back as null. A page larger than a frame closes the current frame.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary").alias("payload")
    records = pages.select(
        col("page_id").cast("long"), make_valid_utf8("url").alias("url"), payload
    )
    records = records.withColumns(
        {"size": octet_length("payload"), "digest": sha2("payload", 256)}
    )
    records = records.withColumn(
        "record_id", _name_based_uuid(to_json(struct("page_id", "url", "digest")))
    )

    first_record = F.min(
        struct(isnull("page_id").alias("unnumbered"), "page_id", "record_id", "url")
    ).alias("original")
    candidates = records.where(col("size") >= min_revisit_bytes)
    duplicate_digests = (
        candidates.groupBy("digest")
        .agg(first_record, count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    original = when(col("original.record_id") != col("record_id"), col("original"))
    records = skew_aware_join(
        records, checkpoint_with_stats(duplicate_digests), ["digest"]
    ).withColumn("original", original)

    date = (
        (captured or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles,
        folder=_resolve_bundle_uri(spark, folder),
        date=date,
        layout=layout,
    )
    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read page records with the columns of ``RECORDS_SCHEMA``, optionally filtered by ``record_id``.

    Only the required frames are fetched, once each. Revisit records have no ``payload``, but carry the size
    and digest of the payload they refer to. A corrupt frame or record fails the job.
    """
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
    # The index is much smaller than the data it references, so Spark cannot infer a suitable partition count.
    num_partitions = (
        index.agg(F.sum("length")).first()[0] or 0
    ) // BYTES_PER_READER + spark.sparkContext.defaultParallelism
    index = index.drop("record_id").repartitionByRange(
        num_partitions, "bundle", "frame"
    )
    read_partition = partial(_read_records, folder=_resolve_bundle_uri(spark, folder))
    return index.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORDS_SCHEMA)
    )


def read_pages(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Like ``read_archive``, but fill each revisit's ``payload`` from its response, even if that was not requested.

    Records are read twice so that only revisited payloads are materialized and joined, once each.
    """
    records = read_archive(spark, folder, record_ids)
    is_revisit = col("record_type") == "revisit"
    revisits = checkpoint_to_parquet(records.where(is_revisit).drop("payload"))
    responses = read_archive(
        spark, folder, revisits.select(col("refers_to_record").alias("record_id"))
    )
    payloads = responses.dropDuplicates(["record_id"]).select(
        col("record_id").alias("refers_to_record"), "payload"
    )
    return records.where(~is_revisit).unionByName(
        skew_aware_join(revisits, checkpoint_with_stats(payloads), ["refers_to_record"])
    )


def _name_based_uuid(name: Column) -> Column:
    """Return a name-based version 8 UUID (RFC 9562)."""
    return regexp_replace(
        sha2(name, 256),
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "urn:uuid:$1-$2-8$3-8$4-$5",
    )


def _resolve_bundle_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the bundle directory, so Arrow and Spark resolve the same location."""
    file_system, path = hadoop_path(spark, f"{folder}/bundles")
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    file_system, path = pyarrow.fs.FileSystem.from_uri(folder)
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, SLICE_BYTES, "payload")
    )
    for first_page in pages:
        bundle_id, index_entries, bytes_written = uuid.uuid4(), [], 0
        filename = f"{bundle_id.hex}.warc.zst"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{filename}", compression=None
        ) as sink:
            writer = FrameWriter(sink, layout.frame_bytes, layout.level)
            writer.append(build_warcinfo_record(bundle_id.urn, date, filename))
            for page in chain([first_page], pages):
                record = build_page_record(page, date)
                index_entries.append(
                    (page["record_id"], filename, *writer.append(record), len(record))
                )
                if (
                    bytes_written := bytes_written + len(record)
                ) >= layout.bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(
            [list(column) for column in zip(*index_entries)], schema=INDEX_SCHEMA
        )


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = pyarrow.fs.FileSystem.from_uri(folder)
    index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle, bundle_entries in groupby(index_entries, itemgetter("bundle")):
        with file_system.open_input_file(f"{path}/{bundle}") as source:
            reader = FrameReader(source)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.frame(frame_index)
                records = [
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(
                    [parse_page_record(record) for record in records], RECORDS_SCHEMA
                )
