"""A size-bounded Bloom filter that avoids shuffling most rows of a wide table."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from kerbstone.operators.execution import checkpoint

# Maximum filter size. The default suits 50 million keys; more keys only raise the false positive rate.
FILTER_BYTES_SETTING = "spark.kerbstone.filterBytes"
FILTER_BYTES = 128 << 20
WORDS_PER_ROW = 16
KEYS_PER_WORD = 3
BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. All bits for a key are in one 64-bit word, so a probe is a single broadcast join."""

    words: DataFrame
    rows: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, expected_keys: int) -> "BloomFilter":
        max_words = (
            int(df.sparkSession.conf.get(FILTER_BYTES_SETTING, str(FILTER_BYTES))) // 8
        )
        num_rows = max(
            1, min(max_words, expected_keys // KEYS_PER_WORD) // WORDS_PER_ROW
        )
        hashed = df.select(
            _row_index(key, num_rows).alias("_filter_row"),
            _word_index(key).alias("word"),
            _bit_mask(key).alias("bits"),
        )
        words_sql = ", ".join(
            f"bit_or(if(word = {word}, bits, 0))" for word in range(WORDS_PER_ROW)
        )
        return cls(
            checkpoint(
                hashed.groupBy("_filter_row").agg(expr(f"array({words_sql}) as _words"))
            ),
            num_rows,
        )

    def mark(self, df: DataFrame, key: Column, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` flagging rows whose ``key`` is in the filter. False positives are possible."""
        probed = df.join(
            broadcast(self.words),
            _row_index(key, self.rows) == col("_filter_row"),
            "left",
        )
        might_contain = (
            bitwise_not(get("_words", _word_index(key)))
            .bitwiseAND(_bit_mask(key))
            .eqNullSafe(0)
        )
        return probed.withColumn(output_column, might_contain).drop(
            "_filter_row", "_words"
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` may be in the filter and rows whose key is definitely absent."""
        marked = self.mark(df, key, "_passes")
        return marked.where("_passes").drop("_passes"), marked.where(
            "not _passes"
        ).drop("_passes")


def _row_index(key: Column, num_rows: int) -> Column:
    return pmod(xxhash64(key, lit(0)), lit(num_rows))


def _word_index(key: Column) -> Column:
    return shiftrightunsigned(F.hash(key, lit(1)), 6 * BITS_PER_KEY) % WORDS_PER_ROW


def _bit_mask(key: Column) -> Column:
    # Only the low six bits of a shift distance are used, so each six bits of the hash select one bit of the word.
    shifts = [
        shiftrightunsigned(F.hash(key, lit(1)), 6 * n) for n in range(BITS_PER_KEY)
    ]
    bits = [call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
