import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.operators.execution import create_local_dataframe
from kerbstone.operators.nearest import find_k_nearest
from kerbstone.operators.outlier_factor import outlier_factors
from tests.support import brute_force

RNG = np.random.default_rng(5)
LAYOUTS = {
    "town_and_strays": np.concatenate(
        [
            RNG.normal(0, 1e-4, (700, 2)),
            RNG.uniform(-5, 5, (1300, 2)),
            [[400, 3], [-900, -900]],
        ]
    ),
    "lattice_with_repeats": RNG.integers(0, 40, (2500, 2))
    * RNG.choice([0, 1, 1], (2500, 1)),
    "one_line": np.column_stack([np.zeros(300), RNG.exponential(size=300)]),
}


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.integers(1, 600),
    st.integers(1, 120),
    st.sampled_from([3, 30, 10**6]),
)
def test_local_knn_search_matches_brute_force(seed, num_points, k, spread):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.integers(-spread, spread, (2, n)).astype(float) ** 3
        for n in (num_points, 150)
    )
    sq_distances = ((queries[:, :, None] - points[:, None]) ** 2).sum(axis=0)
    neighbour_indices, neighbour_sq_distances = find_k_nearest(queries, points, k)
    assert (neighbour_indices == sq_distances.argsort(kind="stable")[:, :k]).all()
    assert (neighbour_sq_distances == np.sort(sq_distances)[:, :k]).all()


@pytest.mark.parametrize(
    ("layout", "count_repeats", "tile_points"),
    [
        ("town_and_strays", False, 400),
        ("lattice_with_repeats", False, 200),
        ("lattice_with_repeats", True, 250),
        ("one_line", False, 15),
    ],
)
def test_outlier_factors_are_exact_across_tile_boundaries(
    spark, layout, count_repeats, tile_points
):
    points = [tuple(point) for point in LAYOUTS[layout].astype(float).tolist()]
    df = create_local_dataframe(spark, points, "a double, b double")
    actual = outlier_factors(
        df, "a", "b", count_repeats, tile_points=tile_points
    ).collect()
    expected = brute_force.outlier_factors(points if count_repeats else set(points))
    assert len(actual) == len(expected)
    assert {(row.a, row.b): row.outlier_factor for row in actual} == pytest.approx(
        expected, rel=1e-9
    )


def test_single_point_has_no_outlier_factor(spark):
    assert (
        outlier_factors(
            create_local_dataframe(spark, [(1, 1)], "a int, b int"), "a", "b", True
        ).collect()
        == []
    )
