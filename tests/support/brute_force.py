"""Brute-force reference implementations of jobs that cannot be expressed in SQL. They operate on lists of dicts."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import numpy as np

from kerbstone.vocabulary import (
    AREA,
    COUNT_COLUMNS,
    ID_COLUMNS,
    KEY,
    NON_TRUNK,
    PLACEHOLDERS,
    REDUNDANT_COLUMNS,
    TRUNK,
)

LIGHTING = "light_conditions"
TRUNK_FLAG = "trunk_road_flag"


def is_null(value: object) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def known(row: dict, column: str):
    return None if row[column] == PLACEHOLDERS.get(column) else row[column]


def parse_date(text: str | None) -> date | None:
    match = re.fullmatch(r"(\d\d)/(\d\d)/(\d{4})", text or "", re.ASCII)
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def quantile(sorted_values: list[float], fraction: Fraction) -> Fraction:
    position = fraction * (len(sorted_values) - 1)
    lower = Fraction(sorted_values[math.floor(position)])
    upper = Fraction(sorted_values[math.ceil(position)])
    return lower + (upper - lower) * (position % 1)


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line character by character. Return its fields, or None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character != '"':
            fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


class TrunkModel:
    """Logistic regression for the trunk road flag, fitted by Newton's method on one feature row per training accident."""

    def __init__(self, rows: list[dict]):
        self.training = [
            row
            for row in rows
            if row[TRUNK_FLAG] in (TRUNK, NON_TRUNK) and self.covers(row)
        ]
        self.levels = sorted({row["road_type"] for row in self.training} - {None})[1:]
        self.labels = np.array(
            [row[TRUNK_FLAG] == TRUNK for row in self.training], dtype=float
        )
        self.weights = np.zeros(2 + len(self.levels))
        if len(set(self.labels)) == 2:
            x = np.array([self.features(row) for row in self.training])
            penalty = np.diag([0] + [1] * (len(self.weights) - 1))
            for _ in range(50):
                p = 1 / (1 + np.exp(-x @ self.weights))
                gradient = x.T @ (p - self.labels) + penalty @ self.weights
                self.weights -= np.linalg.solve(
                    x.T * (p * (1 - p)) @ x + penalty, gradient
                )

    @staticmethod
    def covers(row: dict) -> bool:
        return row["speed_limit"] in (20, 30, 40, 50, 60, 70)

    def features(self, row: dict) -> list[float]:
        return [
            1,
            (row["speed_limit"] - 20) / 10,
            *[row["road_type"] == level for level in self.levels],
        ]

    def probability(self, row: dict) -> float | None:
        if not self.training or not self.covers(row):
            return None
        if self.labels.min() == self.labels.max():
            return float(self.labels[0])
        return 1 / (1 + math.exp(-self.weights @ self.features(row)))


def lighting_donors(rows: list[dict]) -> Counter:
    optional_columns = ("second_road_number", "road_type", "weather_conditions")
    complete_rows = [
        row
        for row in rows
        if not any(row[name] is None for name in row if name not in optional_columns)
    ]
    return Counter(
        row[LIGHTING]
        for row in complete_rows
        if known(row, LIGHTING) not in (None, "Daylight")
    )


def clean(raw_rows: list[dict]) -> tuple[list[dict], list[tuple[int, int, int | None]]]:
    """Return the cleaned rows, without imputing lighting, and (rows in, rows out, cutoff) for each filtering step."""
    rows = [dict(row) for row in sorted(raw_rows, key=lambda row: row[KEY])]
    for row in rows:
        row["second_road_number"] = (
            "-1" if row["second_road_number"] is None else row["second_road_number"]
        )
    for target_column, group_column in [
        ("road_type", "first_road_class"),
        ("weather_conditions", "road_surface_conditions"),
        ("road_surface_conditions", "weather_conditions"),
        ("local_authority_highway", "police_force"),
    ]:
        _fill_by_mode(rows, target_column, [row[group_column] for row in rows])
    model = TrunkModel(rows)
    for row in rows:
        if known(row, TRUNK_FLAG) is None:
            probability = model.probability(row)
            row[TRUNK_FLAG] = (
                None
                if probability is None
                else TRUNK if probability > 0.5 else NON_TRUNK
            )
    grid_cells = zip(_deciles(rows, "latitude"), _deciles(rows, "longitude"))
    _fill_by_mode(rows, AREA, [None if None in cell else cell for cell in grid_cells])

    unique_rows = {}
    for row in rows:
        dedup_key = tuple(
            value if value == value else "NaN"
            for name, value in row.items()
            if name not in ID_COLUMNS
        )
        unique_rows.setdefault(dedup_key, row)
    step_stats, rows = [(len(rows), len(unique_rows), None)], list(unique_rows.values())
    for column in COUNT_COLUMNS:
        inliers, cutoff = _without_outliers(rows, column)
        step_stats.append((len(rows), len(inliers), cutoff))
        rows = inliers
    return [
        {name: row[name] for name in row if name not in REDUNDANT_COLUMNS}
        for row in rows
    ], step_stats


def _fill_by_mode(rows: list[dict], target_column: str, group_keys: list) -> None:
    counts_by_group = defaultdict(Counter)
    for row, group in zip(rows, group_keys):
        if group is not None and known(row, target_column) is not None:
            counts_by_group[group][row[target_column]] += 1
    modes = {
        group: min((-count, value) for value, count in counts.items())[1]
        for group, counts in counts_by_group.items()
    }
    for row, group in zip(rows, group_keys):
        if known(row, target_column) is None:
            row[target_column] = modes.get(group)


def _deciles(rows: list[dict], column: str) -> list[int | None]:
    values = sorted(row[column] for row in rows if is_finite(row[column]))
    edges = [
        quantile(values, Fraction(decile, 10)) for decile in range(1, 10) if values
    ]
    return [
        sum(edge < row[column] for edge in edges) if is_finite(row[column]) else None
        for row in rows
    ]


def _without_outliers(rows: list[dict], column: str) -> tuple[list[dict], int | None]:
    """Return the inliers and the z-score cutoff, using integer arithmetic to avoid rounding errors."""
    values = [row[column] for row in rows if row[column] is not None]
    n, total = len(values), sum(values)
    scaled_variance = n * sum(value**2 for value in values) - total**2
    for cutoff in range(1, 10) if scaled_variance else ():
        inliers = [
            row
            for row in rows
            if row[column] is None
            or (n * row[column] - total) ** 2 < cutoff**2 * scaled_variance
        ]
        if 100 * (len(rows) - len(inliers)) <= len(rows):
            return inliers, cutoff
    return rows, None


def outlier_factors(
    points: list[tuple[float, float]], k: int = 20
) -> dict[tuple[float, float], float]:
    """Compute local outlier factors from the full pairwise distance matrix, including duplicate points."""
    if len(points) < 2:
        return {}
    points = sorted(points)
    xy = np.array(points, dtype=float)
    squared_distances = ((xy[:, None] - xy) ** 2).sum(axis=-1)
    np.fill_diagonal(squared_distances, np.inf)
    neighbours = squared_distances.argsort(kind="stable")[:, : min(k, len(points) - 1)]
    distances = np.sqrt(np.take_along_axis(squared_distances, neighbours, axis=1))
    density = 1 / (
        1e-10 + np.maximum(distances, distances[neighbours, -1]).mean(axis=1)
    )
    return dict(zip(points, (density[neighbours].mean(axis=1) / density).tolist()))


def chi_square(pairs: list[tuple]) -> tuple[int, float, float]:
    """Return the degrees of freedom, chi-square statistic and p-value for observations of two categorical variables."""
    observed = Counter(pairs)
    row_totals = Counter(a for a, _ in pairs)
    column_totals = Counter(b for _, b in pairs)
    dof = (len(row_totals) - 1) * (len(column_totals) - 1) if pairs else 0
    expected = {
        (a, b): row_totals[a] * column_totals[b] / len(pairs)
        for a in row_totals
        for b in column_totals
    }
    yates_correction = 0.5 if dof == 1 else 0
    statistic = sum(
        max(abs(observed[cell] - count) - yates_correction, 0) ** 2 / count
        for cell, count in expected.items()
    )
    if not dof or not statistic:
        return dof, 0.0, 1.0
    half_statistic = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2 - 0.5)
    p_value = dof % 2 * math.erfc(math.sqrt(half_statistic))
    p_value += sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return dof, statistic, p_value if p_value >= 1e-100 else 0.0


def correlation(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    finite_mask = np.isfinite(x) & np.isfinite(y)
    x, y = x[finite_mask], y[finite_mask]
    if not finite_mask.any() or np.ptp(x) == 0 or np.ptp(y) == 0:
        return len(x), None
    coefficient = float(np.corrcoef(x, y)[0, 1])
    return len(x), coefficient if abs(coefficient) >= 1e-9 else 0.0
