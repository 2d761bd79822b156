import pytest

from kerbstone.operators import label_codes
from kerbstone.operators.execution import create_local_dataframe, checkpoint_with_stats
from kerbstone.operators.modes import ModeRule, fit_modes
from tests.support.compare import collect_column


def test_mode_imputation_breaks_ties_by_smallest_value_and_leaves_all_missing_groups_null(
    spark,
):
    rows = [("tied", value) for value in "bacbac???"] + [
        ("void", "?"),
        ("void", None),
        (None, "z"),
        (None, "?"),
    ]
    df = create_local_dataframe(spark, rows, "kind string, value string")
    modes = fit_modes(df, [ModeRule("value", by="kind", placeholder="?")])
    assert collect_column(modes.fill(df), "value") == [
        *"bacbacaaa",
        None,
        None,
        "z",
        None,
    ]
    expected_stats = [
        ("value", "tied", "a", 2, 6, 3, True),
        ("value", "void", None, 0, 0, 2, False),
    ]
    assert sorted(modes.table.collect()) == expected_stats


def test_label_encoding_orders_numbers_by_value_and_strings_by_code_point(spark):
    df = create_local_dataframe(
        spark,
        [(20, "a"), (100, "B"), (30, "É"), (None, None)],
        "number int, text string",
    )
    lookup = label_codes.assign_label_codes(
        checkpoint_with_stats(label_codes.distinct_labels(df, df.columns)), ["number"]
    )
    encoded_df = label_codes.encode_labels(df, lookup, df.columns)
    assert encoded_df.collect() == [(0, 1), (2, 0), (1, 2), (None, None)]
    decoded_df = label_codes.decode_labels(encoded_df, lookup, df.columns)
    assert decoded_df.collect() == [
        ("20", "a"),
        ("100", "B"),
        ("30", "É"),
        (None, None),
    ]
