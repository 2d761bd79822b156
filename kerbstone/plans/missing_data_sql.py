"""DuckDB SQL equivalents of the ``missing_data`` plans."""

from kerbstone.plans.common_sql import known, comma_join, union_all
from kerbstone.schemas import ACCIDENTS, DOUBLE
from kerbstone.vocabulary import ATTENDED, PLACEHOLDERS

_NAN_TO_NULL_EXPRS = {
    field.name: (
        f"if(isnan({field.name}), null, {field.name})"
        if field.dataType == DOUBLE
        else field.name
    )
    for field in ACCIDENTS
}
_KNOWN_VALUE_EXPRS = {
    name: known(name) if name in PLACEHOLDERS else expr
    for name, expr in _NAN_TO_NULL_EXPRS.items()
}
_SUBSETS = {
    **{name: f"{known(name)} is null" for name in PLACEHOLDERS},
    **{
        name: f"{name} is null"
        for name in ("road_type", "weather_conditions", "second_road_number")
    },
    "no_second_road": "second_road_class = '-1'",
    "urban": "urban_or_rural_area = 'Urban'",
}
_MISSING_COUNTS = comma_join(
    f"count(*) - count({expr}) as {name}" for name, expr in _KNOWN_VALUE_EXPRS.items()
)
_MISSING_COUNTS_PER_SUBSET = union_all(
    f"select '{name}' as subset_name, count(*) as subset_rows, {_MISSING_COUNTS} from accidents where {condition}"
    for name, condition in _SUBSETS.items()
)

MISSING_RATES = union_all(f"""
    select '{name}' as column_name, count(*) - count({expr}) as null_rows,
           count({expr}) - count({_KNOWN_VALUE_EXPRS[name]}) as placeholder_rows,
           100 * (null_rows + placeholder_rows) / nullif(count(*), 0) as missing_percent
    from accidents""" for name, expr in _NAN_TO_NULL_EXPRS.items())

MISSING_RATES_IN_SUBSETS = f"""
select subset_name, column_name, subset_rows, missing_rows, 100 * missing_rows / subset_rows as missing_percent
from ({_MISSING_COUNTS_PER_SUBSET}) unpivot (missing_rows for column_name in ({comma_join(_KNOWN_VALUE_EXPRS)}))
where subset_rows > 0
"""

MISSING_RATES_BY_GROUP = union_all(
    f"""
    select '{name}' as missing_column, '{group}' as group_column, {group} as group_value, count(*) as group_rows,
           count(*) - count({known(name)}) as missing_rows, 100 * missing_rows / group_rows as missing_percent
    from accidents where {group} is not null group by {group}"""
    for name in (*PLACEHOLDERS, "weather_conditions")
    for group in ("police_force", ATTENDED, "road_type")
)

DISTRICTS_MISSING_AREA = f"""
select local_authority_district, count(*) - count({known("lsoa_of_accident_location")}) as missing_rows,
       count(*) - missing_rows as available_rows, available_rows = 0 as nothing_available
from accidents where local_authority_district is not null
group by local_authority_district having missing_rows > 0
"""

DISTRIBUTION_SHIFTS = union_all(
    f"""
    select '{name}' as missing_column, '{other_column}' as other_column, *,
           missing_rows / nullif(sum(missing_rows) over (), 0) as share_of_missing,
           present_rows / nullif(sum(present_rows) over (), 0) as share_of_present,
           (missing_rows + present_rows) / sum(missing_rows + present_rows) over () as share_of_all
    from (select {other_column}::varchar as category, count(*) - count({known(name)}) as missing_rows,
                 count({known(name)}) as present_rows
          from accidents where {other_column} is not null group by {other_column})"""
    for name, other_column in [
        ("road_type", "first_road_class"),
        ("road_type", "local_authority_district"),
        ("road_type", "junction_detail"),
        ("second_road_number", "junction_detail"),
        ("trunk_road_flag", "speed_limit"),
    ]
)

ACCIDENTS_WITHOUT_PLACEHOLDERS = f"""
select * replace (coalesce(second_road_number, '-1') as second_road_number)
from (select {comma_join(f"{expr} as {name}" for name, expr in _KNOWN_VALUE_EXPRS.items())} from accidents)
"""

COMPLETE_ACCIDENTS = "select * from accidents where " + " and ".join(
    f"{expr} is not null"
    for name, expr in _KNOWN_VALUE_EXPRS.items()
    if name != "second_road_number"
)

_DISTINCT_COUNTS = comma_join(
    f"count(distinct {expr}) as {name}"
    for name, expr in list(_NAN_TO_NULL_EXPRS.items())[1:]
)
_DISTINCT_COUNTS_PER_MISSING_COLUMN = union_all(
    f"select '{name}' as missing_column, count(*) as missing_rows, {_DISTINCT_COUNTS} from accidents where {condition}"
    for name, condition in _SUBSETS.items()
    if name in ACCIDENTS.names
)

DISTINCT_AMONG_MISSING = f"""
select missing_column, column_name, missing_rows, distinct_values, distinct_overall
from (unpivot ({_DISTINCT_COUNTS_PER_MISSING_COLUMN}) on * exclude (missing_column, missing_rows)
      into name column_name value distinct_values)
join (unpivot (select {_DISTINCT_COUNTS} from accidents) on * into name column_name value distinct_overall) using (column_name)
"""

TWO_WAY_COUNTS = union_all(
    f"""select '{given_column}' as given_column, '{other_column}' as other_column,
               {given_column} as given_value, {other_column}::varchar as other_value, count(*) as accidents,
               100 * count(*) / sum(count(*)) over (partition by {given_column}) as given_percent
        from accidents where {given_column} is not null and ({include_nulls} or {other_column} is not null) group by {given_column}, {other_column}"""
    for given_column, other_column, include_nulls in [
        ("weather_conditions", "road_surface_conditions", True),
        ("road_surface_conditions", "weather_conditions", True),
        ("junction_control", "junction_detail", False),
        ("second_road_class", "junction_detail", False),
        ("trunk_road_flag", "local_authority_highway", False),
        ("trunk_road_flag", "speed_limit", False),
        ("trunk_road_flag", "road_type", False),
    ]
)
