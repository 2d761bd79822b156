import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from kerbstone.llm.kernels.minimizers import find_window_spans
from kerbstone.llm.kernels.ragged import Ragged
from kerbstone.llm.kernels.suffixes import SuffixArray, previous_smaller
from kerbstone.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import support
from tests.llm.support import (
    random_text,
    collect_row_counts,
    table,
    make_overlapping_texts,
    brute_force_substring_dedup,
)
from tests.support.settings import override_spark_conf


def collect_dedup_stats(deduped_df):
    return collect_row_counts(deduped_df, "doc_id", size("removed_spans"), "kept_bytes")


@given(st.permutations(range(-20, 20)), st.integers(0, 40))
def test_previous_smaller_matches_brute_force(values, count):
    values = values[:count]
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values, int)).tolist() == expected


@settings(deadline=None)
@given(st.text("ab\0", min_size=24, max_size=70), st.integers(1, 24))
def test_factor_arrays_match_brute_force(text, depth):
    starts = range(len(text) - depth + 1)
    lcp = [
        [
            len(os.path.commonprefix([text[i : i + depth], text[j : j + depth]]))
            for j in starts
        ]
        for i in starts
    ]
    suffix_array = SuffixArray(
        np.frombuffer(text.encode(), np.uint8), np.array(starts), depth
    )
    assert suffix_array.longest_previous_factors().tolist() == [
        max(lcp[i][:i], default=0) for i in starts
    ]
    assert suffix_array.longest_next_factors().tolist() == [
        max(lcp[i][i + 1 :], default=0) for i in starts
    ]


@pytest.mark.parametrize("window, seed", [(1, 1), (12, 4), (12, 12), (30, 12)])
def test_identical_windows_share_an_anchor_and_repeats_within_a_span_are_flagged(
    window, seed
):
    texts = [
        random_text(1, 9000, "ab"),
        "",
        "ab",
        "c" * 200,
        "defgh" * 7,
        random_text(2, 9000, "ab"),
    ]
    spans = find_window_spans(Ragged.of_binary(pa.array(texts)), window, seed)
    positions, span_ids_by_window = [], {}
    for span_id, (row, span_start, window_count) in enumerate(
        zip(spans.row, spans.start, spans.windows)
    ):
        for start in range(span_start, span_start + window_count):
            positions.append((row, start))
            span_ids_by_window.setdefault(
                texts[row][start : start + window], []
            ).append(span_id)
    assert positions == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]
    assert all(
        len(set(spans.anchor[span_ids])) == 1
        for span_ids in span_ids_by_window.values()
    )
    assert all(
        spans.recurs[span_ids[0]]
        for span_ids in span_ids_by_window.values()
        if len(span_ids) > len(set(span_ids)) == 1
    )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("window, crowd", [(200, 2000), (200, 2), (9, 3)])
def test_substring_dedup_matches_brute_force(spark, window, crowd, keep_first):
    texts = make_overlapping_texts()
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        deduped_df = remove_duplicate_substrings(
            table(spark, texts.items()), window, keep_first, stretches_per_anchor=crowd
        )
        assert collect_dedup_stats(deduped_df) == brute_force_substring_dedup(
            texts, window, keep_first
        )


def test_removes_duplicate_at_end_of_long_document(spark):
    text = random_text(1, 400_000)
    passage = random_text(2, 60).upper()
    deduped_df = remove_duplicate_substrings(
        table(spark, [(1, passage), (2, text + passage)])
    )
    assert collect_dedup_stats(deduped_df) == {
        (1, 0, passage.encode()): 1,
        (2, 1, text.encode()): 1,
    }


def test_whole_characters_aligns_spans_to_utf8_boundaries(spark):
    documents_df = table(spark, [(1, "é-shared-é"), (2, "ĩ-shared-è")])
    assert (
        remove_duplicate_substrings(documents_df, 8)
        .where("doc_id = 2")
        .first()
        .kept_bytes
        == b"\xc4\xa8"
    )
    aligned_row = (
        remove_duplicate_substrings(documents_df, 8, whole_characters=True)
        .where("doc_id = 2")
        .first()
    )
    assert (
        aligned_row.kept_bytes.decode(),
        [tuple(span) for span in aligned_row.removed_spans],
    ) == ("ĩè", [(2, 10)])


def test_null_ids_sort_last_and_duplicate_rows_tie(spark):
    documents_df = table(spark, [(None, "abcd"), (9, "abcd"), (3, "wxyz"), (3, "wxyz")])
    assert collect_dedup_stats(remove_duplicate_substrings(documents_df, 4)) == {
        (None, 1, b""): 1,
        (9, 0, b"abcd"): 1,
        (3, 0, b"wxyz"): 2,
    }
    all_removed_df = remove_duplicate_substrings(documents_df, 4, keep_first=False)
    assert collect_dedup_stats(all_removed_df) == {
        (None, 1, b""): 1,
        (9, 1, b""): 1,
        (3, 1, b""): 2,
    }


def test_handles_clashing_columns_and_empty_input(spark):
    documents_df = support.with_clashing_columns(table(spark, [(1, "a" * 300)]))
    support.assert_preserves_clashing_columns(remove_duplicate_substrings(documents_df))
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
