"""Byte-level BPE encoding and decoding. Neither requires a shuffle.

Token ids and offsets are stored as binary columns of little-endian unsigned 32-bit integers. Data loaders
can memory-map this format, and it is much cheaper than an array column.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    octet_length,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from kerbstone.llm.corpus import text_or_empty, with_result_fields, with_result_columns
from kerbstone.llm.kernels.pair_merging import ID_TYPE, BpeEncoder
from kerbstone.llm.kernels.ragged import Ragged, slice_batches
from kerbstone.llm.vocabulary import Vocabulary

SLICE_BYTES = 1 << 20
ID_BYTES = 4
ENCODED_SCHEMA = "token_ids binary, token_offsets binary, n_tokens long"


def encode(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids``, ``token_offsets`` (each token's starting byte offset in the text) and ``n_tokens``.

    Null or empty text produces no tokens, and long texts are never truncated. Rows are encoded independently,
    so null or duplicate document ids have no effect. ``round_trip`` also adds the output of ``decode`` without
    needing a second Python worker per task.
    """
    schema = StructType.fromDDL(
        f"{ENCODED_SCHEMA}, decoded binary" if round_trip else ENCODED_SCHEMA
    )

    @arrow_udf(schema)
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BpeEncoder(vocabulary)
        for texts in slice_batches(batches, SLICE_BYTES):
            ids = encoder.encode(Ragged.of_binary(texts))
            fields = [
                ids.to_binary(),
                encoder.offsets(ids).to_binary(),
                pa.array(ids.lengths),
            ]
            if round_trip:
                fields.append(vocabulary.decode(ids).to_binary())
            yield pa.StructArray.from_arrays(fields, schema.names)

    packed = documents.select(text_or_empty().alias("text"), struct("*").alias("row"))
    return with_result_fields(packed, encode_texts("text"))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is empty for null input. An unknown id fails the job.

    The output is binary because a slice of a document's tokens may end in the middle of a multi-byte character.
    """

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in slice_batches(batches, SLICE_BYTES):
            yield vocabulary.decode(Ragged.of_binary(ids, ID_TYPE)).to_binary()

    packed = encoded.select(
        coalesce("token_ids", lit(b"")).alias("ids"), struct("*").alias("row")
    )
    return with_result_columns(packed, {"decoded": decode_ids("ids")})


def token_bytes(start_token: Column, end_token: Column) -> Column:
    """Return the text bytes for tokens [start_token, end_token) of an encoded row, using its token offsets."""
    start_offset = _token_offset(start_token)
    end_offset = _token_offset(end_token)
    return substring(
        text_or_empty().cast("binary"), start_offset + 1, end_offset - start_offset
    )


def _token_offset(token_index: Column) -> Column:
    offset_bytes = [
        substring("token_offsets", token_index * ID_BYTES + pos, 1)
        for pos in range(ID_BYTES, 0, -1)
    ]
    offset = conv(F.hex(concat(*offset_bytes)), 16, 10).cast("int")
    return when(token_index < col("n_tokens"), offset).otherwise(
        octet_length(text_or_empty())
    )
