"""Check statistical tests, estimates and outlier scores against brute-force reference implementations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from kerbstone.plans import (
    area_studies,
    enrichment_sql,
    missing_data,
    outliers,
    profiling,
)
from kerbstone.schemas import ACCIDENTS
from kerbstone.sources.files import read_parquet
from kerbstone.vocabulary import AREA, CASUALTIES, COUNT_COLUMNS, KEY, MOOD_BANDS
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)


def test_chi_square_tests(run, data_dir):
    accidents = read_table_rows(data_dir, "accidents")
    expected = []
    for missing_column, other_column in missing_data.TESTED_PAIRS:
        pairs = [
            (row[missing_column] is None, row[other_column])
            for row in accidents
            if row[other_column] is not None
        ]
        result = dict(
            zip(["dof", "chi_square", "p_value"], brute_force.chi_square(pairs))
        )
        result["is_dependent"] = result["p_value"] < 0.0001
        expected.append(
            {"missing_column": missing_column, "other_column": other_column, **result}
        )
    assert len(expected) == 48
    assert_rows_equal(
        collect_rows(run(missing_data.missingness_chi_square).frame), expected, 1e-7
    )


@pytest.mark.parametrize(
    ("query", "columns", "as_points"),
    [
        (outliers.local_outlier_factor, COUNT_COLUMNS, list),
        (outliers.location_outlier_factor, ("longitude", "latitude"), set),
    ],
)
def test_outlier_factors(run, data_dir, query, columns, as_points):
    points = [
        tuple(row[name] for name in columns)
        for row in read_table_rows(data_dir, "accidents")
    ]
    points = [point for point in points if all(map(brute_force.is_finite, point))]
    counts = Counter(points)
    expected = [
        {
            **dict(zip(columns, point)),
            "accidents": counts[point],
            "outlier_factor": factor,
            "is_outlier": factor > 1.5,
        }
        for point, factor in brute_force.outlier_factors(as_points(points)).items()
    ]
    assert_rows_equal(collect_rows(run(query).frame), expected)


def test_union_of_kept_and_quarantined_rows_equals_input(spark, sample, tmp_path):
    report_df = outliers.outlier_quarantine(spark, sample, str(tmp_path))
    kept_df, quarantined_df = (
        read_parquet(spark, f"{tmp_path}/{name}") for name in ("kept", "quarantine")
    )
    assert report_df.count() == quarantined_df.count() > 0
    assert_rows_equal(
        collect_rows(kept_df.union(quarantined_df.select(*ACCIDENTS.names))),
        read_table_rows(sample, "accidents"),
    )


@pytest.mark.parametrize(
    ("query", "pairs", "measure"),
    [
        (
            area_studies.feature_correlations,
            enrichment_sql.EDUCATION_PAIRS,
            "education_rank",
        ),
        (
            area_studies.mood_feature_correlations,
            enrichment_sql.MOOD_PAIRS,
            "mood_indicator",
        ),
    ],
    ids=["education", "mood"],
)
def test_correlations(run, data_dir, query, pairs, measure):
    pairs_table = run_duckdb_query(
        data_dir,
        f"select * exclude ({KEY}, low, high, band) rename measure as {measure} from {pairs}",
    )
    values = {
        name: pairs_table[name].to_numpy().astype(float)
        for name in pairs_table.column_names
    }
    output_columns = ["column_a", "column_b", "pair_rows", "correlation"]
    expected = [
        dict(
            zip(output_columns, (a, b, *brute_force.correlation(values[a], values[b])))
        )
        for a, b in combinations_with_replacement(sorted(values), 2)
    ]
    assert_rows_equal(collect_rows(run(query).frame), expected, 1e-7)


@pytest.mark.parametrize(
    ("query", "pairs", "band_names"),
    [
        (
            area_studies.casualty_mean_intervals,
            enrichment_sql.EDUCATION_PAIRS,
            (1, 2, 3, 4),
        ),
        (area_studies.mood_casualty_intervals, enrichment_sql.MOOD_PAIRS, MOOD_BANDS),
    ],
    ids=["education", "mood"],
)
def test_confidence_intervals_match_row_level_bootstrap(
    run, data_dir, query, pairs, band_names
):
    casualties_by_band = defaultdict(list)
    for row in (
        run_duckdb_query(data_dir, f"select band, {CASUALTIES} from {pairs}")
        .drop_null()
        .to_pylist()
    ):
        casualties_by_band[band_names[row["band"] - 1]].append(row[CASUALTIES])
    intervals = run(query).frame.collect()
    assert sorted(row[0] for row in intervals) == sorted(casualties_by_band)
    for band, accident_count, mean, low, high in intervals:
        values = sorted(casualties_by_band[band])
        assert (accident_count, mean) == (len(values), pytest.approx(np.mean(values)))
        assert min(values) <= low <= high <= max(values)
        bootstrap_means = (
            np.random.default_rng(0).choice(values, (10_000, len(values))).mean(axis=1)
        )
        percentiles = np.percentile(bootstrap_means, [0.5, 6, 94, 99.5])
        tolerance = 1 / len(values)
        assert percentiles[0] - tolerance <= low <= percentiles[1] + tolerance
        assert percentiles[2] - tolerance <= high <= percentiles[3] + tolerance


def test_approx_distinct_counts_are_within_five_percent(run, data_dir):
    accidents = read_table_rows(data_dir, "accidents")
    estimates = run(profiling.approx_distinct_counts).frame.collect()
    assert sorted(row.column_name for row in estimates) == sorted(ACCIDENTS.names)
    for name, non_null_count, estimate in estimates:
        values = [row[name] for row in accidents if not brute_force.is_null(row[name])]
        assert non_null_count == len(values)
        assert abs(estimate - len(set(values))) <= (
            max(1, 0.05 * len(set(values))) if values else 0
        )


def test_approx_quantiles_are_within_rank_error_bound(run, data_dir):
    accidents = read_table_rows(data_dir, "accidents")
    estimates = sorted(run(profiling.approx_numeric_quantiles).frame.collect())
    for name in (
        "location_easting_osgr",
        "location_northing_osgr",
        "longitude",
        "latitude",
        *COUNT_COLUMNS,
    ):
        values = sorted(
            row[name] for row in accidents if brute_force.is_finite(row[name])
        )
        column_estimates = [row for row in estimates if row.column_name == name]
        assert [row.percent_point for row in column_estimates] == (
            [10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90] if values else []
        )
        assert [row.estimate for row in column_estimates] == sorted(
            row.estimate for row in column_estimates
        )
        for _, percentile, n, estimate in column_estimates:
            assert n == len(values)
            assert bisect_left(values, estimate) <= (percentile / 100 + 0.001) * n + 1
            assert bisect_right(values, estimate) >= (percentile / 100 - 0.001) * n - 1


def test_approx_frequent_areas_include_all_heavy_hitters(run, data_dir):
    counts = Counter(
        row[AREA]
        for row in read_table_rows(data_dir, "accidents")
        if row[AREA] not in (None, "-1")
    )
    frequent_areas = run(profiling.approx_frequent_areas).frame.collect()
    n = counts.total()
    assert {row[AREA] for row in frequent_areas} >= {
        area for area, count in counts.items() if count > 0.002 * n
    }
    for area, estimate, total_rows in frequent_areas:
        assert counts[area] >= 0.001 * n
        assert abs(estimate - counts[area]) <= 0.0005 * n + 1
        assert total_rows == n
