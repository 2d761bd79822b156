import math
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from kerbstone.operators.quantiles import equal_frequency_edges, compute_column_stats
from kerbstone.plans.imputation import GRID_AXES, GRID_BINS, AreaGrid
from kerbstone.sources.tables import read_table
from kerbstone.vocabulary import AREA
from tests.support import made_up
from tests.support.scans import get_scanned_columns


@pytest.mark.parametrize(
    ("crowding", "expected_scans"), [([], 2), ([1e6], 3), ([0.0, -0.0] * 150, 3)]
)
def test_deciles_and_modes_share_final_scan(spark, tmp_path, crowding, expected_scans):
    """An outlier or very frequent coordinate puts too many rows in a quantile bracket; narrowing it takes an extra scan."""
    # Synthetic data: near-identical coordinate pairs, duplicate rows, and null or non-finite coordinates.
    rng = random.Random(7)
    values = [
        centre + offset
        for centre in (rng.uniform(-3, 3) for _ in range(1000))
        for offset in (0, 1e-9)
    ]
    values += [None, math.nan, math.inf, -math.inf, 0.0, -0.0, *crowding]
    rows = [
        made_up.make_accident(
            i,
            latitude=y,
            longitude=x,
            **{AREA: rng.choice(["E01", "E02", "", "-1", None])},
        )
        for i, (y, x) in enumerate(zip(values, rng.sample(values, len(values))))
    ]
    rows += rows[:40]
    accidents_df = read_table(
        spark, made_up.write_tables(tmp_path, accidents=rows), "accidents"
    )
    column_stats = compute_column_stats(accidents_df, GRID_AXES)
    grids = []
    scans = get_scanned_columns(
        spark,
        f"{tmp_path}/accidents.parquet",
        lambda: grids.append(AreaGrid.fit(accidents_df, column_stats)),
    )

    edges = equal_frequency_edges(accidents_df, GRID_AXES, GRID_BINS)
    area_counts_by_cell = defaultdict(Counter)
    for row in rows:
        if all(
            row[axis] is not None and math.isfinite(row[axis]) for axis in GRID_AXES
        ):
            y, x = (bisect_left(edges[axis][1:-1], row[axis]) for axis in GRID_AXES)
            area_counts_by_cell[str(y * GRID_BINS + x)].update(
                {row[AREA]} - {None, "-1"}
            )
    assert grids[0].edges == edges
    assert {
        row.group_value: (row.mode_value, row.known_rows)
        for row in grids[0].modes.table.collect()
    } == {
        cell: (max(sorted(counts), key=counts.get, default=None), counts.total())
        for cell, counts in area_counts_by_cell.items()
    }
    assert len(scans) == expected_scans
