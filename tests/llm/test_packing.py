from collections import Counter

import numpy as np
import pytest

from kerbstone.llm.packing import (
    split_into_powers_of_two,
    bucket_by_length,
    tokenize_and_split,
)
from kerbstone.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.support import (
    make_huggingface_tokenizer,
    random_text,
    collect_row_counts,
    table,
    unpack_token_ids,
    with_clashing_columns,
)

TEXTS = {0: None, 1: "", 2: "été <|endoftext|> 漢字", 3: random_text(3, 60_000)}
TEXTS |= {n: random_text(n, n * 7) for n in range(4, 40)}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_tokenizer_json(get_tokenizer_path("byte_bpe_50k.json"))


def test_chunk_lengths_follow_binary_decomposition():
    doc_indices, lengths = split_into_powers_of_two(np.array([2600, 1, 1024]), 1024)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1024),
        (0, 1024),
        (0, 512),
        (0, 32),
        (0, 8),
        (1, 1),
        (2, 1024),
    ]


def test_chunks_cover_each_document_exactly_once(spark, vocabulary):
    chunks = tokenize_and_split(
        table(spark, TEXTS.items()), vocabulary, end_id=0, max_length=64
    ).collect()
    for doc_id, text in TEXTS.items():
        expected_ids = [
            *make_huggingface_tokenizer()
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ]
        actual_ids = []
        for chunk in sorted(
            (chunk for chunk in chunks if chunk.doc_id == doc_id),
            key=lambda chunk: chunk.start,
        ):
            assert (chunk.start, chunk.doc_tokens) == (
                len(actual_ids),
                len(expected_ids),
            )
            assert (
                chunk.length
                == len(unpack_token_ids(chunk.token_ids))
                in (1, 2, 4, 8, 16, 32, 64)
            )
            actual_ids += unpack_token_ids(chunk.token_ids)
        assert actual_ids == expected_ids


def test_sequence_ids_follow_bucket_order_regardless_of_partitioning(spark, vocabulary):
    chunks_df = tokenize_and_split(
        table(spark, TEXTS.items()), vocabulary, end_id=0, max_length=64
    )
    sequences = (
        bucket_by_length(chunks_df, batch_tokens=128).orderBy("sequence_id").collect()
    )
    assert (
        sequences
        == bucket_by_length(chunks_df.repartition(5), batch_tokens=128)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(chunks_df.count()))
    assert [row.length for row in sequences] == sorted(
        (row.length for row in sequences), reverse=True
    )
    assert {row.offset for row in sequences} == {0}
    batch_sizes = Counter((row.length, row.batch) for row in sequences)
    assert all(
        size * length == 128 or (length, batch + 1) not in batch_sizes
        for (length, batch), size in batch_sizes.items()
    )


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark, vocabulary):
    documents_df = with_clashing_columns(
        table(spark, [(None, "a b"), (7, None), (7, None)])
    )
    sequences_df = bucket_by_length(
        tokenize_and_split(documents_df, vocabulary, end_id=0)
    )
    assert collect_row_counts(sequences_df, "doc_id", "start", "length") == {
        (None, 0, 2): 1,
        (None, 2, 1): 1,
        (7, 0, 1): 2,
    }
    assert sorted(row.sequence_id for row in sequences_df.collect()) == [0, 1, 2, 3]


def test_handles_empty_input_and_rejects_invalid_max_length(spark, vocabulary):
    assert (
        bucket_by_length(
            tokenize_and_split(table(spark, []), vocabulary, end_id=0)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_split(table(spark, []), vocabulary, end_id=0, max_length=1000)
