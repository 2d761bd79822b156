import math
from collections import Counter

import pytest

from kerbstone.plans import imputation
from kerbstone.vocabulary import KEY
from tests.support.brute_force import LIGHTING, known, lighting_donors
from tests.support.compare import assert_rows_equal, collect_rows, read_table_rows


def test_imputed_lighting_follows_donor_distribution(run, data_dir):
    source_rows = read_table_rows(data_dir, "accidents")
    donors = lighting_donors(source_rows)
    original_values = {row[KEY]: known(row, LIGHTING) for row in source_rows}
    result_rows = collect_rows(run(imputation.impute_lighting_hot_deck).frame)
    assert sorted(row[KEY] for row in result_rows) == sorted(original_values)
    for row in result_rows:
        assert row["was_imputed"] == (
            original_values[row[KEY]] is None and bool(donors)
        )
        assert row[LIGHTING] in (
            donors if row["was_imputed"] else [original_values[row[KEY]]]
        )

    imputed_counts = Counter(row[LIGHTING] for row in result_rows if row["was_imputed"])
    for value, count in donors.items():
        proportion = count / donors.total()
        num_imputed = imputed_counts.total()
        assert (
            abs(imputed_counts[value] - num_imputed * proportion)
            <= 5 * math.sqrt(num_imputed * proportion * (1 - proportion)) + 2
        )

    before = Counter(original_values.values())
    after = Counter(row[LIGHTING] for row in result_rows)
    expected = [
        {"category": value, "rows_before": before[value], "rows_after": after[value]}
        for value in before
    ]
    assert_rows_equal(
        collect_rows(run(imputation.lighting_before_after).frame), expected
    )


def test_hot_deck_imputation_is_determined_by_seed(spark, awkward):
    def impute_with_seed(seed):
        return set(imputation.impute_lighting_hot_deck(spark, awkward, seed).collect())

    assert impute_with_seed(1) == impute_with_seed(1) != impute_with_seed(2)
