"""DuckDB SQL equivalents of the z-score plans in ``outliers``."""

from kerbstone.plans.common_sql import density_curves, finite_values
from kerbstone.plans.profiling_sql import box_plots
from kerbstone.vocabulary import COUNT_COLUMNS


def _z_score(column: str) -> str:
    has_variance = f"min({column}) over () < max({column}) over ()"
    return f"if({has_variance}, abs({column} - avg({column}) over ()) / stddev_pop({column}) over (), null)"


def _outlier_pass(prefix: str, column: str, input_table: str) -> str:
    """Build the CTEs for one outlier pass, exposing ``<prefix>_search``, ``<prefix>_removed`` and ``<prefix>_kept``."""
    return f"""
    {prefix}_scores as (select *, {_z_score(column)} as z_score from {input_table}),
    {prefix}_search as (
        select '{column}' as column_name, *, 100 * rows_over / nullif(rows_in, 0) as over_percent,
               coalesce(cutoff = min(cutoff) filter (100 * rows_over <= rows_in) over (), false)
                   and exists (from {prefix}_scores where z_score is not null) as is_chosen
        from (select cutoff::int as cutoff, (select count(*) from {input_table}) as rows_in,
                     (select count(*) from {prefix}_scores where round(z_score, 12) >= cutoff) as rows_over
              from range(1, 10) as candidates(cutoff))),
    {prefix}_removed as (
        select accident_index, '{column}' as column_name, {column} as observed, z_score, cutoff
        from (select *, (select cutoff from {prefix}_search where is_chosen) as cutoff from {prefix}_scores)
        where round(z_score, 12) >= cutoff),
    {prefix}_kept as (from {input_table} anti join {prefix}_removed using (accident_index))"""


_OUTLIER_PASS_CTES = f"""
with {_outlier_pass("first", "number_of_casualties", "accidents")},
     {_outlier_pass("second", "number_of_vehicles", "first_kept")}
"""

COUNT_Z_SCORES = f"""
select accident_index, {_z_score("number_of_casualties")} as casualties_z,
       {_z_score("number_of_vehicles")} as vehicles_z
from accidents
"""

CUTOFF_CANDIDATES = (
    f"{_OUTLIER_PASS_CTES} from first_search union all from second_search"
)

REMOVED_OUTLIERS = (
    f"{_OUTLIER_PASS_CTES} from first_removed union all from second_removed"
)

INLIER_BOX_PLOTS = f"{_OUTLIER_PASS_CTES} from ({box_plots(finite_values('second_kept', COUNT_COLUMNS))})"

INLIER_DENSITIES = f"{_OUTLIER_PASS_CTES} from ({density_curves(finite_values('second_kept', COUNT_COLUMNS))})"
