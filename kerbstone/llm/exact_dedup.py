"""Exact deduplication by progressive refinement, in pure Spark SQL.

Documents are grouped by length, then by prefix hash. Only the remaining duplicate candidates are
normalised and hashed in full. All other documents bypass the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from kerbstone.llm.corpus import as_documents, lower_ascii, with_result_columns
from kerbstone.operators.bloom import BloomFilter
from kerbstone.operators.execution import checkpoint_with_stats, checkpoint_to_parquet
from kerbstone.operators.joins import skew_aware_join
from kerbstone.operators.scratch import Scratch


def mark_exact_duplicates(
    documents: DataFrame, ignore_case: bool = True, prefix_chars: int = 64
) -> DataFrame:
    """Add ``keep_id`` (the largest id in each duplicate group), ``group_size`` and ``kept``.

    ``ignore_case`` lowercases only A-Z before comparing. Null and empty texts are treated as equal.
    Exactly one row per group is marked as kept, even if several share the largest id or all ids are null.
    ``prefix_chars`` affects only how many texts are hashed in full, never the result.
    """

    def normalise(text: Column) -> Column:
        return lower_ascii(text) if ignore_case else text

    prefix_hash = xxhash64(normalise(substring("text", 1, prefix_chars)))
    docs = as_documents(documents).withColumns(
        {"length": octet_length("text"), "prefix": prefix_hash}
    )
    docs = _build_candidate_filter(docs).mark(
        docs, struct("length", "prefix"), "has_company"
    )

    # Checkpointing makes the generated row ids stable, so they can break ties between duplicate rows.
    rank_key = struct(
        "doc_id",
        xxhash64("text").alias("variant"),
        monotonically_increasing_id().alias("number"),
    )
    digest = unhex(sha2(normalise(col("text")), 256))
    candidates = checkpoint_to_parquet(
        docs.where("has_company").select(
            "row", digest.alias("digest"), rank_key.alias("claim")
        )
    )
    groups = candidates.groupBy("digest").agg(
        F.max("claim").alias("winner"), count("*").alias("size")
    )
    joined = skew_aware_join(
        candidates, checkpoint_with_stats(groups.where("size > 1")), ["digest"]
    )

    singleton_size = lit(1).cast("long")
    max_rank_key = coalesce("winner", "claim")
    result_cols = {
        "keep_id": max_rank_key["doc_id"],
        "group_size": coalesce("size", singleton_size),
        "kept": max_rank_key == col("claim"),
    }
    unique_docs = with_result_columns(
        docs.where("not has_company"),
        {"keep_id": "doc_id", "group_size": singleton_size, "kept": lit(True)},
    )
    return unique_docs.union(with_result_columns(joined, result_cols))


def _build_candidate_filter(docs: DataFrame) -> BloomFilter:
    """Build a Bloom filter of duplicated (length, prefix) keys. Both grouping levels share one scan of the texts."""
    with Scratch(docs.sparkSession) as scratch:
        keys = scratch.table(docs.select("length", "prefix"))
        shared_lengths = (
            keys.groupBy("length").count().where("count > 1").select("length")
        )
        candidates = skew_aware_join(
            keys, checkpoint_with_stats(shared_lengths), ["length"], "left_semi"
        )
        duplicate_keys = checkpoint_with_stats(
            candidates.groupBy("length", "prefix").count().where("count > 1")
        )
    return BloomFilter.of(
        duplicate_keys.frame, struct("length", "prefix"), duplicate_keys.rows
    )
