import numpy as np
import pytest

from kerbstone.operators import missing, sketches
from kerbstone.operators.bootstrap import bootstrap_mean_intervals
from kerbstone.operators.correlation import correlation_matrix
from kerbstone.operators.execution import create_local_dataframe
from tests.support import brute_force
from tests.support.settings import override_spark_conf


def test_correlation_handles_large_offsets_missing_values_and_multiple_batches(spark):
    rng, n = np.random.default_rng(2), 500
    base = rng.normal(size=n)
    columns = {
        "base": base,
        "far": 1e9 + base + rng.normal(size=n),
        "constant": np.full(n, 0.1),
        "first_half": np.where(np.arange(n) < n / 2, rng.normal(size=n), np.nan),
        "constant_in_first_half": np.where(np.arange(n) < n / 2, 0.7, 1e6 * base),
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        matrix = correlation_matrix(df.repartition(3), list(columns)).collect()
    assert len(matrix) == 15
    for a, b, *actual in matrix:
        row_count, expected = brute_force.correlation(columns[a], columns[b])
        assert actual == [
            row_count,
            None if expected is None else pytest.approx(expected, rel=1e-6),
        ]


def test_bootstrap_intervals_depend_on_seed_but_not_partitioning(spark):
    counts_df = spark.range(4000).selectExpr(
        "id % 2 as kind", "id % 997 as value", "1000000L as rows"
    )

    def compute_intervals(num_partitions, seed):
        return sorted(
            bootstrap_mean_intervals(
                counts_df.repartition(num_partitions), "kind", "value", seed
            ).collect()
        )

    baseline = compute_intervals(1, seed=1)
    assert baseline == compute_intervals(5, seed=1) != compute_intervals(1, seed=2)
    for kind, row_count, mean, lower, upper in baseline:
        std_error = np.std(np.arange(kind, 4000, 2) % 997) / np.sqrt(row_count)
        assert (
            (lower - mean) / std_error,
            (upper - mean) / std_error,
        ) == pytest.approx((-1.96, 1.96), abs=0.35)


def test_chi_square_applies_continuity_correction_to_2x2_table(spark):
    rows = (
        [(None, "a")] * 10
        + [(None, "b")] * 20
        + [(1, "a")] * 30
        + [(1, "b")] * 40
        + [(None, None)] * 9
    )
    df = create_local_dataframe(spark, rows, "gappy int, other string")
    (result,) = missing.independence_tests(df, [("gappy", "other")], {}).collect()
    assert (result.dof, result.chi_square, result.p_value) == pytest.approx(
        (1, 0.446429, 0.504036), rel=1e-5
    )


def test_sketches_stay_within_error_bounds_when_input_exceeds_capacity(spark):
    n = 300_000
    df = spark.range(0, n, numPartitions=6).selectExpr(
        "id", "string(if(id % 3 = 0, id % 120, id)) as label"
    )
    estimates = {
        row.column_name: row.distinct_estimate
        for row in sketches.estimate_distinct(df).collect()
    }
    assert estimates == pytest.approx({"id": n, "label": 2 * n / 3 + 40}, rel=0.05)
    for row in sketches.estimate_quantiles(df, ["id"], [10, 50, 90]).collect():
        assert row.estimate == pytest.approx(n * row.percent_point / 100, abs=0.001 * n)
    frequent_items = {
        row.label: row.rows_estimate
        for row in sketches.estimate_frequent(df, "label", 0.0015).collect()
    }
    assert frequent_items == pytest.approx(
        {str(label): n / 120 for label in range(0, 120, 3)}, abs=0.0005 * n
    )
