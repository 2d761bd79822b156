"""Joins between a large, possibly skewed table and a table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from kerbstone.functions.columns import any_of
from kerbstone.functions.numbers import percent, total, sum_if
from kerbstone.operators.bloom import BloomFilter
from kerbstone.operators.execution import Measured, checkpoint

ROWS_PER_SALT = 1_000_000
# Maximum number of hot keys to salt. Any key outside this limit holds less than 0.01% of the rows.
HEAVY_KEYS = 10_000
# Key frequencies in a stream are not known in advance, so every key gets a fixed number of salts.
STREAM_SALTS = 16


def skew_aware_join(
    facts_df: DataFrame,
    table: Measured,
    join_keys: Sequence[str],
    how: str = "left",
    hot_keys: bool = True,
) -> DataFrame:
    """Join ``table`` to ``facts_df``, broadcasting it if it is small and salting hot keys otherwise.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Detecting hot keys takes an extra scan of
    ``facts_df``, so disable ``hot_keys`` when joining on its unique ID. The result is the same either way.
    """
    if table.is_small:
        return facts_df.join(table.hinted, list(join_keys), how)
    if not hot_keys:
        # Force a sort-merge join: Spark may badly underestimate the table's size and broadcast it anyway.
        return facts_df.join(table.frame.hint("merge"), list(join_keys), how)
    return _salted_join(facts_df, table.frame, list(join_keys), how)


def anti_join_keys(df: DataFrame, excluded_keys: Measured, join_key: str) -> DataFrame:
    """Drop rows whose ``join_key`` is in ``excluded_keys``.

    Small key sets are broadcast. Large ones use a Bloom filter so only likely matches are shuffled.
    """
    if excluded_keys.is_small:
        return df.join(excluded_keys.hinted, join_key, "left_anti")
    candidates_df, unmatched_df = BloomFilter.of(
        excluded_keys.frame, col(join_key), excluded_keys.rows
    ).split(df, col(join_key))
    return unmatched_df.unionByName(
        candidates_df.join(
            excluded_keys.frame.hint("shuffle_hash"), join_key, "left_anti"
        )
    )


def _salted_join(
    facts_df: DataFrame, right_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    if facts_df.isStreaming:
        num_salts = lit(STREAM_SALTS)
    else:
        hot_keys_df = broadcast(checkpoint(_find_heavy_keys(facts_df, join_keys)))
        facts_df = facts_df.join(hot_keys_df, join_keys, "left")
        right_df = right_df.join(hot_keys_df, join_keys, "left")
        num_salts = coalesce("_salts", lit(1))
    # Salting by partition ID distributes even identical rows and is deterministic across task retries.
    partition_id = spark_partition_id().cast("long")
    has_null_key = any_of(isnull(key) for key in join_keys)
    facts_df = facts_df.withColumn(
        "_salt", when(has_null_key, partition_id).otherwise(partition_id % num_salts)
    )
    right_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return (
        facts_df.drop("_salts")
        .join(right_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _find_heavy_keys(facts_df: DataFrame, join_keys: list[str]) -> DataFrame:
    salt_counts_df = facts_df.groupBy(*join_keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    return salt_counts_df.where("_salts > 1").orderBy(desc("_salts")).limit(HEAVY_KEYS)


def join_coverage(
    key_counts_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Return a one-row summary of the rows an inner join would drop or duplicate, without running it.

    ``key_counts_df`` holds the left table's ``rows`` per ``join_key``.
    """
    match_counts_df = right_df.groupBy(join_key).agg(count("*").alias("matches"))
    row_count = col("rows")
    match_count = col("matches")
    totals_df = key_counts_df.join(match_counts_df, join_key, "left").agg(
        total(row_count).alias("rows_before"),
        sum_if(isnull(join_key), row_count).alias("without_key"),
        sum_if(isnotnull(join_key) & match_count.isNull(), row_count).alias(
            "unmatched"
        ),
        total(row_count * (match_count - 1)).alias("extra_rows"),
        total(row_count * match_count).alias("rows_after"),
    )
    dropped_count = col("without_key") + col("unmatched")
    return totals_df.withColumn("loss_percent", percent(dropped_count, "rows_before"))
