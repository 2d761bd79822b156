import random
from collections import Counter

import pytest

from kerbstone.llm.line_dedup import MERGE_SETTINGS, LineIndex, drop_duplicate_lines
from tests.llm.support import (
    assert_preserves_clashing_columns,
    ascii_lower,
    collect_row_counts,
    table,
    with_clashing_columns,
)
from tests.support.settings import override_spark_conf

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")
LINES = [
    "",
    "nine char",
    "ten chars!",
    " TEN chars!\r",
    "\x0bten chars!\x0c",
    "ten chars!\xa0",
]
LINES += ["é" * 9, "É" * 10, "é" * 10]


def make_multiline_texts() -> dict[int, str | None]:
    rng = random.Random(2)
    line_pool = LINES + [f"line number {number}" for number in range(60)]
    return {0: None, 1: ""} | {
        doc_id: "\n".join(rng.choices(line_pool, k=rng.randint(1, 9)))
        for doc_id in range(2, 50)
    }


def brute_force_line_dedup(texts: dict[int, str | None]) -> Counter:
    first_doc_ids, result = {}, Counter()
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        keys = [ascii_lower(line).strip(" \t\n\x0b\x0c\r") for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        result[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return result


@pytest.mark.parametrize("batches, fanout", [(1, 2), (7, 2)])
def test_lowest_doc_id_keeps_line_regardless_of_batching(spark, batches, fanout):
    texts = make_multiline_texts()
    deduplicated = drop_duplicate_lines(
        table(spark, texts.items()), batches=batches, fanout=fanout
    )
    assert collect_row_counts(deduplicated, *RESULT_COLUMNS) == brute_force_line_dedup(
        texts
    )


def test_index_compacts_by_level_and_supports_reopening_and_replay(spark, tmp_path):
    texts, batch_results = make_multiline_texts(), []
    batches = [
        table(spark, list(texts.items())[start : start + 10])
        for start in range(0, 50, 10)
    ]
    # Simulate an incomplete run directory left by an interrupted write.
    (tmp_path / "level0-batches0-0-buckets3-abandoned").mkdir()
    for batch_id, batch_df in enumerate(batches):
        index = LineIndex(spark, str(tmp_path), buckets=3, fanout=2)
        batch_results.append(
            collect_row_counts(index.add_batch(batch_df, batch_id), *RESULT_COLUMNS)
        )
    assert sum(batch_results, Counter()) == brute_force_line_dedup(texts)
    assert (
        collect_row_counts(index.add_batch(batches[1], 1), *RESULT_COLUMNS)
        == batch_results[1]
    )
    with pytest.raises(ValueError, match="unseen lines"):
        index.add_batch(table(spark, [(99, "a line that is new")]), 1)
    assert [(run.level, run.first, run.last) for run in index.runs()] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert spark.catalog.listTables(pattern="line_run_*") == []

    older_run, newer_run = map(index.read, index.runs())
    with override_spark_conf(spark, MERGE_SETTINGS):
        unmatched = newer_run.join(older_run.hint("merge"), "hash", "left_anti")
        plan = unmatched._jdf.queryExecution().executedPlan().toString()
        assert (
            "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
        )
        assert unmatched.count() == newer_run.count()


def test_handles_very_long_texts(spark):
    lines = [f"line number {number}" for number in range(60_000)]
    texts = {1: "\n".join(lines[::2]), 2: "\n".join(lines)}
    assert collect_row_counts(
        drop_duplicate_lines(table(spark, texts.items())), *RESULT_COLUMNS
    ) == brute_force_line_dedup(texts)


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark):
    line = "a long enough line"
    rows = [
        (None, line),
        (4, line),
        (4, line),
        (4, f"{line}\nx"),
        (6, f"y\n{line}"),
        (6, f"y\n{line}"),
    ]
    deduplicated = drop_duplicate_lines(with_clashing_columns(table(spark, rows)))
    expected = {
        (None, 1, 1, ""): 1,
        (4, 1, 0, line): 2,
        (4, 2, 0, f"{line}\nx"): 1,
        (6, 2, 1, "y"): 2,
    }
    assert collect_row_counts(deduplicated, *RESULT_COLUMNS) == expected
    assert_preserves_clashing_columns(deduplicated)


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(table(spark, [])).collect() == []
