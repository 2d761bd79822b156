import math
import sys
from fractions import Fraction

import numpy as np
import pytest

from kerbstone.operators.distributions import box_plots, equal_frequency_bins
from kerbstone.operators.execution import create_local_dataframe
from kerbstone.operators.quantiles import exact_quantiles, compute_column_stats
from tests.support import brute_force
from tests.support.compare import collect_column


def make_numeric_df(spark, values):
    return create_local_dataframe(
        spark, [(float(value),) for value in values], "x double"
    )


def test_quantiles_are_exact_regardless_of_distribution(spark):
    rng, n = np.random.default_rng(3), 3001
    columns = {
        "even": rng.uniform(-1, 1, n),
        "one_hot_value": np.where(rng.random(n) < 1 / 3, 0.25, rng.normal(size=n)),
        "adjacent_doubles": 1 + rng.integers(0, 40, n) * sys.float_info.epsilon,
        "wild_ends": np.append(
            rng.normal(size=n - 2), [-sys.float_info.max, sys.float_info.max]
        ),
        "many_magnitudes": 10.0 ** rng.uniform(-20, 20, n),
        "with_gaps": rng.choice([1.0, 2.0, 7.0, math.nan, math.inf], n),
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    probabilities = [Fraction(step, 7) for step in range(8)]
    actual = exact_quantiles(df, compute_column_stats(df, list(columns)), probabilities)
    for name, values in columns.items():
        sorted_values = sorted(values[np.isfinite(values)].tolist())
        assert actual[name] == [
            float(brute_force.quantile(sorted_values, probability))
            for probability in probabilities
        ]


def test_value_on_bin_edge_falls_in_lower_bin(spark):
    bins_df = equal_frequency_bins(
        make_numeric_df(spark, range(11)), ["x"], 10
    ).orderBy("bin_no")
    assert collect_column(bins_df, "rows") == [2, *[1] * 9]


def test_whiskers_never_end_inside_interquartile_range(spark):
    (box,) = box_plots(make_numeric_df(spark, [0, 0, 0, 100.5]), ["x"]).collect()
    assert (box.q3, box.upper_whisker, box.rows_above, box.outside_values) == (
        25.125,
        25.125,
        1,
        "100.5",
    )
