"""Build training sequences from raw documents: language filtering, three deduplication stages and packing.

Each stage reads the output of the previous stage. All but the last preserve their input columns, including
any extra ones. Every stage treats null text as empty, ranks null ids last when choosing among duplicates,
processes texts of any length without truncation, and returns an empty result for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct

from kerbstone.functions.columns import quote_identifier
from kerbstone.llm.exact_dedup import mark_exact_duplicates
from kerbstone.llm.jaccard import deduplicate_by_similarity
from kerbstone.llm.language_id import fit_language_model, identify_languages
from kerbstone.llm.packing import bucket_by_length, tokenize_and_split
from kerbstone.llm.suffix_dedup import remove_duplicate_substrings
from kerbstone.llm.vocabulary import Vocabulary, get_tokenizer_path
from kerbstone.operators.execution import ensure_parallelism
from kerbstone.operators.scratch import materialize_to_parquet
from kerbstone.session import build_session
from kerbstone.sources.tables import read_table
from kerbstone.workspace import new_scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop the texts it rejects, including all texts with no letters.

    Each row is classified independently, labelled or not. If there are no usable training rows, nothing is dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    return _unpack_columns(
        identify_languages(_pack_columns(docs), model).where("accepted"), docs
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return _unpack_columns(
        mark_exact_duplicates(_pack_columns(docs)).where("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at Jaccard similarity >= 0.8 on five-word shingles, keeping each cluster's lowest-id row."""
    return deduplicate_by_similarity(docs, shingle_words=5, similarity=0.8)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of 200 bytes or more, and drop texts that become empty.

    ``n_chars`` is recomputed from the new text. Duplicate rows tie for first occurrence and are trimmed identically.
    """
    cleaned = remove_duplicate_substrings(
        _pack_columns(docs), min_bytes=200, keep_first=True, whole_characters=True
    )
    text = col("kept_bytes").cast("string")
    is_unchanged = size("removed_spans") == 0
    trimmed = _unpack_columns(
        cleaned.where(is_unchanged | (text != "")).withColumn("text", text), docs
    )
    return trimmed.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and split it into ``token_ids`` sequences with power-of-two lengths."""
    vocabulary = Vocabulary.from_tokenizer_json(get_tokenizer_path("byte_bpe_50k.json"))
    sequences = bucket_by_length(
        tokenize_and_split(docs, vocabulary, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    )
    return sequences.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", remove_duplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to a new Parquet directory that the next stage reads."""
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = ensure_parallelism(read_table(spark, sf_dir, "documents"), ["doc_id"])
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator outputs cannot overwrite them."""
    passthrough_cols = [
        quote_identifier(name) for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))


def _unpack_columns(packed: DataFrame, source: DataFrame) -> DataFrame:
    return packed.select(
        *[
            name if name == "text" else col("others")[name].alias(name)
            for name in source.columns
        ]
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA_DIR OUTPUT_DIR")
    run(build_session(), *sys.argv[1:])
