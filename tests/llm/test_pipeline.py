import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from tests.llm import support
from tests.llm.support import random_text, collect_row_counts, table, unpack_token_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"one": "abcdefghé", "two": "mnopqrstu"}
CLEAN_TEXTS = {
    doc_id: random_text(doc_id, 200, ALPHABETS["one" if doc_id % 2 else "two"])
    for doc_id in range(10, 50)
}
PASSAGE = random_text(1, 60, ALPHABETS["one"])
OPENING = random_text(2, 60, ALPHABETS["one"])


def corpus_with_defects(spark) -> DataFrame:
    """Build a synthetic corpus of clean documents plus defective ones for each cleaning stage to remove."""
    rows = [
        (doc_id, text, "one" if doc_id % 2 else "two")
        for doc_id, text in CLEAN_TEXTS.items()
    ]
    rows += [
        (1, None, None),
        (2, "1234 5678", "one"),
        (3, CLEAN_TEXTS[10].upper(), "two"),
        rows[5],
    ]
    rows += [
        (60, CLEAN_TEXTS[11] + " abc", None),
        (None, CLEAN_TEXTS[12] + " mno", "two"),
    ]
    rows += [
        (61, f"{OPENING}.{PASSAGE}", "one"),
        (62, f"fed:{PASSAGE}!", "one"),
        (63, CLEAN_TEXTS[13][:400], "one"),
    ]
    return table(spark, [(*row, None, len(row[1] or "")) for row in rows], SCHEMA)


def test_each_stage_removes_its_defects_and_preserves_clean_documents(spark, tmp_path):
    documents_df = support.with_clashing_columns(corpus_with_defects(spark))
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    sequences = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("doc_id", "start")
        .collect()
    )

    dropped_ids, input_df = [], documents_df
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert output_df.dtypes == documents_df.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in collect_row_counts(input_df, "doc_id")
                - collect_row_counts(output_df, "doc_id")
            }
        )
        input_df = output_df
    assert dropped_ids == [{1, 2}, {3, 15}, {60, None}, {63}]
    support.assert_preserves_clashing_columns(output_df)

    expected_texts = CLEAN_TEXTS | {61: f"{OPENING}.{PASSAGE}", 62: "fed:!"}
    assert collect_row_counts(output_df, "doc_id", "text", "n_chars") == {
        (doc_id, text, len(text)): 1 for doc_id, text in expected_texts.items()
    }
    expected_tokens = [
        token
        for text in expected_texts.values()
        for token in (*support.make_huggingface_tokenizer().encode(text).ids, 0)
    ]
    assert [
        token
        for sequence in sequences
        for token in unpack_token_ids(sequence.token_ids)
    ] == expected_tokens


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_and_all_null_input(spark, tmp_path, name, stage):
    assert stage(spark, table(spark, [], SCHEMA), str(tmp_path)).collect() == []
    result_df = stage(spark, table(spark, [(None,) * 5] * 2, SCHEMA), str(tmp_path))
    assert len(result_df.collect()) == (1 if name == "exact_dedup" else 2)
