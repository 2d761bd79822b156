from collections import Counter

import pytest

from kerbstone.llm.exact_dedup import mark_exact_duplicates
from tests.llm.support import (
    assert_preserves_clashing_columns,
    ascii_lower,
    random_text,
    collect_row_counts,
    table,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize(
    "route, prefix_chars", [("spark", 64), ("nothing_is_small", 1)]
)
def test_groups_duplicates_by_ascii_lowercased_text(
    spark, route, prefix_chars, request
):
    request.getfixturevalue(route)
    long_text = random_text(1, 200_000)
    texts = [
        None,
        "",
        "Été",
        "été",
        "éTé",
        "ab",
        "AB",
        "ba",
        "ab ",
        "K",
        "\u212a",
        long_text + "a",
        long_text + "b",
        long_text + "A",
    ]
    texts += [random_text(seed % 40, 30) for seed in range(60)] + ["hot"] * 50
    groups = {
        key: [doc_id for doc_id, text in enumerate(texts) if ascii_lower(text) == key]
        for key in map(ascii_lower, texts)
    }
    doc_groups = [
        (doc_id, groups[ascii_lower(text)]) for doc_id, text in enumerate(texts)
    ]
    marked = mark_exact_duplicates(
        table(spark, enumerate(texts)), prefix_chars=prefix_chars
    )
    assert collect_row_counts(marked, *RESULT_COLUMNS) == Counter(
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in doc_groups
    )


def test_materializes_only_duplicate_candidates(spark):
    texts = [
        "same start" + "." * 60 + "a",
        "same start" + "." * 60 + "b",
        "else start" + "." * 61,
        "another length",
    ]
    (candidates_dir,) = {
        path.rpartition("/")[0]
        for path in mark_exact_duplicates(table(spark, enumerate(texts))).inputFiles()
    }
    assert collect_row_counts(spark.read.parquet(candidates_dir), "row.doc_id") == {
        (0,): 1,
        (1,): 1,
    }


def test_supports_case_sensitive_matching(spark):
    marked = mark_exact_duplicates(
        table(spark, [(1, "a"), (2, "A"), (3, "a")]), ignore_case=False
    )
    assert collect_row_counts(marked, *RESULT_COLUMNS) == {
        (1, 3, 2, False): 1,
        (2, 2, 1, True): 1,
        (3, 3, 2, True): 1,
    }


def test_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(spark):
    rows = [(None, "a"), (4, "a"), (4, "a"), (4, "b"), (None, "c"), (None, "c")]
    marked = mark_exact_duplicates(with_clashing_columns(table(spark, rows)))
    expected = [(None, 4, 3, False), (4, 4, 3, False), (4, 4, 3, True), (4, 4, 1, True)]
    assert collect_row_counts(marked, *RESULT_COLUMNS) == Counter(
        [*expected, (None, None, 2, False), (None, None, 2, True)]
    )
    assert_preserves_clashing_columns(marked, replaced=["kept"])


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(table(spark, [])).collect() == []
