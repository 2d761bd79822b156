"""Sequence packing by power-of-two decomposition, without padding or crossing document boundaries.

A document of 2,600 tokens is split into chunks of 1,024, 1,024, 512, 32 and 8. Chunks are bucketed by
length, and each training batch comes from one bucket (Pouransari et al., "Dataset Decomposition", 2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from kerbstone.llm.bpe import SLICE_BYTES
from kerbstone.llm.corpus import as_documents, with_result_columns
from kerbstone.llm.kernels.pair_merging import BpeEncoder
from kerbstone.llm.kernels.ragged import Ragged, slice_batches
from kerbstone.llm.vocabulary import Vocabulary
from kerbstone.operators.execution import checkpoint_with_stats, checkpoint_to_parquet
from kerbstone.operators.joins import skew_aware_join

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
LANES_PER_TASK = 16


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, max_length: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token ids into chunks, longest first.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length`` (a power of two),
    ``doc_tokens`` and ``token_ids``; other columns are dropped. A null or empty text yields the single
    chunk ``[end_id]``. Every row is split independently, regardless of its length or any duplicates.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder(vocabulary)
        for batch in slice_batches(batches, SLICE_BYTES, "text"):
            token_ids = encoder.encode(Ragged.of_binary(batch["text"]))
            token_ids = Ragged.of_lengths(
                np.insert(token_ids.values, token_ids.bounds[1:], end_id),
                token_ids.lengths + 1,
            )
            doc_indices, lengths = split_into_powers_of_two(
                token_ids.lengths, max_length
            )
            chunks = Ragged.of_lengths(token_ids.values, lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunks.bounds[:-1] - token_ids.bounds[doc_indices],
                    "length": lengths,
                    "doc_tokens": token_ids.lengths[doc_indices],
                    "token_ids": chunks.to_binary(),
                }
            )

    return (
        as_documents(documents)
        .select("doc_id", "text")
        .mapInArrow(tokenize_partition, PIECES_SCHEMA)
    )


def split_into_powers_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, in order."""
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // chunk_sizes
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(chunk_sizes, len(doc_lengths)), counts.ravel()
    )


def bucket_by_length(
    chunks: DataFrame, batch_tokens: int = 1 << 19, seed: int = 0
) -> DataFrame:
    """Turn each chunk into a training sequence by adding ``sequence_id``, ``offset`` (always 0) and ``batch``.

    Sequences are numbered from 0 in descending order of length, and shuffled by ``seed`` within each
    bucket. ``batch`` restarts at 0 in each bucket, where every batch but the last holds ``batch_tokens``
    tokens. A bucket can span multiple tasks. Duplicate chunks get distinct sequence ids.
    """
    # A lane is a range of seeded hash values. Hashes are uniform, so the range boundaries need no sampling,
    # and every task gets lanes from every length bucket. The number of lanes does not affect the order.
    lane_bits = (
        LANES_PER_TASK
        * int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    df = chunks.select("length", struct("*").alias("row")).withColumn(
        "draw", xxhash64("row", lit(seed))
    )
    df = checkpoint_to_parquet(df).withColumn(
        "lane", shiftright("draw", 64 - lane_bits)
    )

    lane_counts = checkpoint_with_stats(df.groupBy("length", "lane").count()).frame
    length = col("length")
    bucket_sizes = dict(lane_counts.groupBy("length").sum("count").collect())
    lane_start = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    index_in_lane = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy(
                "draw", "row.doc_id", "row.start"
            )
        )
        - 1
    )
    lane_offsets = checkpoint_with_stats(
        lane_counts.select("length", "lane", lane_start.alias("lane_start"))
    )
    indexed_df = skew_aware_join(
        df.withColumn("in_lane", index_in_lane), lane_offsets, ["length", "lane"]
    )

    index_in_bucket = col("lane_start") + col("in_lane")
    preceding_sizes = [
        when(length < bucket_length, size).otherwise(0)
        for bucket_length, size in bucket_sizes.items()
    ]
    return with_result_columns(
        indexed_df,
        {
            "sequence_id": sum(preceding_sizes, index_in_bucket),
            "offset": lit(0).cast("long"),
            "batch": call_function("div", index_in_bucket * length, lit(batch_tokens)),
        },
    )
