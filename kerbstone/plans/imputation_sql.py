"""DuckDB SQL equivalents of the ``imputation`` plans that involve no random sampling."""

from kerbstone.plans.common_sql import known, comma_join, union_all
from kerbstone.plans.profiling_sql import decile_edges, decile_of
from kerbstone.vocabulary import AREA

# Maps each target column to its grouping column, in imputation order.
MODE_GROUPS = {
    "road_type": "first_road_class",
    "weather_conditions": "road_surface_conditions",
    "road_surface_conditions": "filled_weather_conditions",
    "local_authority_highway": "police_force",
}


def _group_mode(target: str, group: str, source_table: str, outer_alias: str) -> str:
    """Build a correlated subquery for the mode of ``target`` in ``source_table`` within the outer row's ``group``."""
    return f"""(
    select winner from (
        select {group} as group_value, {known(target)} as winner from {source_table} where winner is not null
        group by group_value, winner
        qualify row_number() over (partition by group_value order by count(*) desc, winner) = 1)
    where group_value = {outer_alias}.{group})"""


def _with_filled_weather(table: str) -> str:
    mode = _group_mode(
        "weather_conditions", "road_surface_conditions", "accidents", "delivered"
    )
    return f"(select *, coalesce(weather_conditions, {mode}) as filled_weather_conditions from {table} as delivered)"


def impute_with_modes(table: str, id_columns: str) -> str:
    """Build a query that imputes missing values in ``table`` with group modes from the accidents table."""
    source_table = _with_filled_weather("accidents")
    imputed_columns = comma_join(
        f"coalesce({known(target)}, {_group_mode(target, group, source_table, 'report')}) as {target}"
        for target, group in MODE_GROUPS.items()
    )
    missing_count = " + ".join(
        f"({known(target)} is null)::int" for target in MODE_GROUPS
    )
    return f"""
    select * exclude (gaps), gaps - ({missing_count}) as values_filled
    from (select {id_columns}, {imputed_columns}, {missing_count} as gaps from {_with_filled_weather(table)} as report)
    """


FILLED_BY_MODES = impute_with_modes("accidents", "accident_index")

GROUP_MODES = union_all(f"""
    with votes as (
        select {group} as group_value, {known(target)} as value, count(*) as n,
               value is not null and n = max(if(value is null, 0, n)) over (partition by group_value) as wins
        from {_with_filled_weather("accidents")} where group_value is not null group by group_value, value)
    select '{target}' as target_column, group_value, min(value) filter (wins) as mode_value,
           max(if(wins, n, 0)) as mode_rows, sum(if(value is null, 0, n))::bigint as known_rows,
           sum(if(value is null, n, 0))::bigint as missing_rows, count(*) filter (wins) > 1 as is_tie
    from votes group by group_value""" for target, group in MODE_GROUPS.items())

CATEGORIES_BEFORE_AND_AFTER = f"with filled as ({FILLED_BY_MODES})\n" + union_all(f"""
    select '{name}' as column_name, category, count(*) filter (is_before) as rows_before,
           count(*) filter (not is_before) as rows_after
    from (select {known(name)} as category, true as is_before from accidents union all select {name}, false from filled)
    group by category""" for name in MODE_GROUPS)

AREAS_FILLED_BY_GRID = f"""
with binned as (
    select *, {decile_of("latitude")} as latitude_bin, {decile_of("longitude")} as longitude_bin,
           10 * latitude_bin + longitude_bin as cell
    from (select *, {decile_edges("latitude")} as latitude_edges, {decile_edges("longitude")} as longitude_edges
          from accidents))
select accident_index, latitude_bin, longitude_bin, coalesce(given, fill) as {AREA},
       given is null and fill is not null as was_imputed
from (select *, {known(AREA)} as given, {_group_mode(AREA, "cell", "binned", "accident")} as fill from binned as accident)
"""

AREA_FILLS_BY_DISTRICT = f"""
select local_authority_district, filled.{AREA}, count(*) filter (was_imputed) as filled_rows,
       count(*) - filled_rows as reported_rows, reported_rows = 0 as is_borrowed
from ({AREAS_FILLED_BY_GRID}) as filled join accidents using (accident_index)
where local_authority_district is not null group by 1, 2 having filled_rows > 0
"""

AREAS_FILLED_BY_HIGHWAY = f"""
select accident_index, coalesce(given, fill) as {AREA}, given is null and fill is not null as was_imputed
from (select *, {known(AREA)} as given, {_group_mode(AREA, "local_authority_highway", "accidents", "accident")} as fill
      from accidents as accident)
"""
