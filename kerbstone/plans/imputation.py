"""Imputation of road type, weather, surface, highway, area code and lighting, with each method run separately."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from kerbstone.functions.bins import bin_number
from kerbstone.functions.columns import any_of
from kerbstone.operators.execution import checkpoint
from kerbstone.operators.frequencies import count_changes, count_rows
from kerbstone.operators.hot_deck import HotDeck, fit_hot_deck
from kerbstone.operators.missing import placeholder_to_null
from kerbstone.operators.modes import GroupModes, ModeRule, fit_modes
from kerbstone.operators.quantiles import (
    ColumnStats,
    bracket_edges,
    coarsen_outside_brackets,
    equal_frequency_edges,
    compute_column_stats,
)
from kerbstone.sources.files import parquet_writer, read_parquet
from kerbstone.sources.tables import read_table
from kerbstone.sources.versions import publish
from kerbstone.vocabulary import AREA, KEY, PLACEHOLDERS, SEED
from kerbstone.workspace import new_scratch_path

__all__ = [
    "borrowed_area_codes",
    "fit_group_modes",
    "imputation_before_after",
    "impute_area_by_grid",
    "impute_area_by_highway",
    "impute_group_modes",
    "impute_lighting_hot_deck",
    "lighting_before_after",
]

LIGHTING = "light_conditions"
GRID_AXES = ("latitude", "longitude")
GRID_BINS = 10


def _build_mode_rule(target: str, by: str) -> ModeRule:
    return ModeRule(target, by, PLACEHOLDERS.get(target))


# Order matters: weather is imputed from the raw surface, then surface from the imputed weather.
MODE_RULES = (
    _build_mode_rule("road_type", "first_road_class"),
    _build_mode_rule("weather_conditions", "road_surface_conditions"),
    _build_mode_rule("road_surface_conditions", "weather_conditions"),
    _build_mode_rule("local_authority_highway", "police_force"),
)
MODE_TARGETS = tuple(rule.target for rule in MODE_RULES)
# Cleaning imputes these columns before lighting, so nulls in them do not disqualify a hot-deck donor.
FILLED_BEFORE_LIGHTING = ("second_road_number", "road_type", "weather_conditions")

_GRID_CELL_RULES = (_build_mode_rule(AREA, "_cell"),)


@dataclass(frozen=True)
class AreaGrid:
    """A grid of latitude and longitude deciles, with the most frequent area code of each cell."""

    edges: dict[str, list[float]]
    modes: GroupModes

    @classmethod
    def fit(
        cls, accidents: DataFrame, column_stats: Mapping[str, ColumnStats] | None = None
    ) -> "AreaGrid":
        """Approximate the deciles, then compute the exact deciles and cell modes from the counts of one scan."""
        column_stats = (
            compute_column_stats(accidents, GRID_AXES)
            if column_stats is None
            else column_stats
        )
        brackets = bracket_edges(accidents, column_stats, GRID_BINS)
        location_counts = checkpoint(
            count_rows(
                accidents,
                *[
                    coarsen_outside_brackets(axis, brackets).alias(axis)
                    for axis in GRID_AXES
                ],
                AREA,
            )
        )
        edges = equal_frequency_edges(
            location_counts, GRID_AXES, GRID_BINS, column_stats, "rows", brackets
        )
        return cls(
            edges,
            fit_modes(
                _with_grid_cell(location_counts, edges), _GRID_CELL_RULES, "rows"
            ),
        )

    def fill(self, accidents: DataFrame, count_column: str | None = None) -> DataFrame:
        """Impute area codes with the cell mode. A district with no codes gets a neighbour's from the same cell."""
        return self.modes.fill(
            _with_grid_cell(accidents, self.edges), count_column
        ).drop("_cell")


def _grid_bin(axis: str, edges: dict[str, list[float]]) -> Column:
    return bin_number(col(axis), edges.get(axis, [])[1:-1])


def _with_grid_cell(accidents: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    return accidents.withColumn(
        "_cell",
        _grid_bin("latitude", edges) * GRID_BINS + _grid_bin("longitude", edges),
    )


def known_lighting() -> Column:
    return placeholder_to_null(LIGHTING, PLACEHOLDERS[LIGHTING])


def donor_lighting(accidents: DataFrame) -> Column:
    """Return the lighting of donor rows: complete night-time accidents, since unknown lighting implies darkness."""
    has_null = any_of(
        isnull(name) for name in accidents.columns if name not in FILLED_BEFORE_LIGHTING
    )
    return when((known_lighting() != "Daylight") & ~has_null, col(LIGHTING))


def fit_lighting_hot_deck(
    accidents: DataFrame, donor_counts: DataFrame | None = None
) -> HotDeck:
    return fit_hot_deck(
        accidents.select(donor_lighting(accidents).alias(LIGHTING)),
        LIGHTING,
        donor_counts,
    )


def fill_lighting(accidents: DataFrame, hot_deck: HotDeck, seed: int) -> DataFrame:
    return hot_deck.fill(accidents, LIGHTING, known_lighting(), KEY, seed)


def impute_group_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute road type, weather, surface and highway with their group modes."""
    accidents = read_table(spark, data_dir, "accidents")
    imputed = fit_modes(accidents, MODE_RULES).fill(accidents, "values_filled")
    return imputed.select(KEY, *MODE_TARGETS, "values_filled")


def fit_group_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each group's mode and supporting counts, and save them as ``modes`` for review and reuse."""
    path = f"{output_dir or new_scratch_path(spark, 'modes')}/modes"
    modes = fit_modes(read_table(spark, data_dir, "accidents"), MODE_RULES).table
    publish(spark, {path: parquet_writer(modes)})
    return read_parquet(spark, path, modes.schema)


def imputation_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per category before and after group-mode imputation, with missing values as the null category."""
    accidents = read_table(spark, data_dir, "accidents")
    with_originals = accidents.withColumns(
        {f"_old_{rule.target}": rule.known for rule in MODE_RULES}
    )
    imputed = fit_modes(accidents, MODE_RULES).fill(with_originals)
    return count_changes(
        imputed, {name: (col(f"_old_{name}"), col(name)) for name in MODE_TARGETS}
    )


def impute_area_by_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute area codes with the mode of each accident's cell in a grid of coordinate deciles."""
    accidents = read_table(spark, data_dir, "accidents")
    grid = AreaGrid.fit(accidents)
    bins = [_grid_bin(axis, grid.edges).alias(f"{axis}_bin") for axis in GRID_AXES]
    return _select_imputed_areas(grid.fill(accidents, "fills"), bins)


def borrowed_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's grid-imputed area codes, flagging those the district never reports.

    A code flagged ``is_borrowed`` probably belongs to another district, as do any statistics joined on it.
    """
    accidents = read_table(spark, data_dir, "accidents")
    imputed = AreaGrid.fit(accidents).fill(accidents, "fills")
    code_counts = imputed.groupBy("local_authority_district", AREA).agg(
        expr("count_if(fills > 0) as filled_rows"),
        expr("count_if(fills = 0) as reported_rows"),
    )
    return (
        code_counts.dropna()
        .where("filled_rows > 0")
        .withColumn("is_borrowed", col("reported_rows") == 0)
    )


def impute_area_by_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute area codes with the mode per highway authority. Does not require coordinates."""
    accidents = read_table(spark, data_dir, "accidents")
    modes = fit_modes(accidents, [_build_mode_rule(AREA, "local_authority_highway")])
    return _select_imputed_areas(modes.fill(accidents, "fills"))


def _select_imputed_areas(
    imputed: DataFrame, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    return imputed.select(KEY, *extra_columns, AREA, expr("fills > 0 as was_imputed"))


def impute_lighting_hot_deck(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Impute lighting by sampling from complete night-time accidents, which preserves their distribution."""
    imputed = _with_original_and_imputed_lighting(
        read_table(spark, data_dir, "accidents"), seed
    )
    return imputed.selectExpr(
        KEY, LIGHTING, f"given is null and {LIGHTING} is not null as was_imputed"
    )


def lighting_before_after(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Count lighting values before and after imputation, to check that the night-time distribution is preserved."""
    imputed = _with_original_and_imputed_lighting(
        read_table(spark, data_dir, "accidents"), seed
    )
    return count_changes(imputed, {LIGHTING: (col("given"), col(LIGHTING))}).drop(
        "column_name"
    )


def _with_original_and_imputed_lighting(accidents: DataFrame, seed: int) -> DataFrame:
    return fill_lighting(
        accidents.withColumn("given", known_lighting()),
        fit_lighting_hot_deck(accidents),
        seed,
    )
