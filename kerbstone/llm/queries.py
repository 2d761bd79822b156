"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from kerbstone.llm import bpe, packing, warc
from kerbstone.llm.corpus import lower_ascii, text_or_empty
from kerbstone.llm.exact_dedup import mark_exact_duplicates
from kerbstone.llm.jaccard import link_near_duplicates
from kerbstone.llm.language_id import fit_language_model, identify_languages
from kerbstone.llm.line_dedup import drop_duplicate_lines
from kerbstone.llm.sharding import assign_shards
from kerbstone.llm.suffix_dedup import remove_duplicate_substrings
from kerbstone.llm.vocabulary import Vocabulary, get_tokenizer_path
from kerbstone.operators.execution import ensure_parallelism
from kerbstone.sources.tables import read_table
from kerbstone.workspace import new_scratch_path

ROW_OVERHEAD_BYTES = 16


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards, balanced by row count and clustered by language, source and length."""
    text = text_or_empty().cast("binary")
    size = octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id", "lang", "source", size.alias("size"), crc32(text).alias("text_crc32")
    )
    sharded = assign_shards(
        metadata, ["lang", "source", "size"], shards=40, ties=["text_crc32", "doc_id"]
    )
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split each document into token chunks and assign each chunk to a training sequence."""
    vocabulary = Vocabulary.from_tokenizer_json(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    chunks = packing.tokenize_and_split(
        _read_documents(spark, sf_dir), vocabulary, end_id=0, max_length=1024
    )
    digests = chunks.select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.bucket_by_length(digests)


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing every 200-byte substring that occurs more than once in the corpus."""
    cleaned = remove_duplicate_substrings(
        _read_documents(spark, sf_dir), min_bytes=200, keep_first=False
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    clusters = link_near_duplicates(
        _read_documents(spark, sf_dir), shingle_words=4, similarity=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back, and return the metadata of each record."""
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    warc.write_archive(
        read_table(spark, sf_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the id retained among its exact duplicates, ignoring ASCII case."""
    digest = sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    model = fit_language_model(
        read_table(spark, sf_dir, "documents").where(~is_held_out)
    )
    predictions = identify_languages(_read_documents(spark, sf_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after dropping lines that also occur in a document with a smaller id."""
    cleaned = drop_duplicate_lines(_read_documents(spark, sf_dir), min_chars=10)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    vocabulary = Vocabulary.from_ranks(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded = bpe.encode(_read_documents(spark, sf_dir), vocabulary, round_trip=True)
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), ["doc_id"]
    )
