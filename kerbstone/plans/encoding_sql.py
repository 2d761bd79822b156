"""DuckDB reference queries for ``encoding``."""

from kerbstone.plans.common_sql import (
    extract_time_part,
    parse_date,
    known,
    comma_join,
    text,
    union_all,
)
from kerbstone.vocabulary import (
    BASELINES,
    CODED_COLUMNS,
    FIXED_CODES,
    LABEL_ENCODED_COLUMNS,
    UNNUMBERED_ROAD,
)

_RENAMED_ACCIDENTS = "(select *, urban_or_rural_area as is_urban from accidents)"
_WEEK = f"strftime({parse_date()}, '%U')::int"


def lookup_code(column: str, table: str, lookup_table: str = "code_lookup") -> str:
    predicate = f"column_name = '{column}' and raw_value = {table}.{column}::varchar"
    return f"(select min(code) from {lookup_table} where {predicate})"


def _parse_road_number(column: str) -> str:
    return f"""case when {column} = {text(UNNUMBERED_ROAD)} then 0
                    when regexp_full_match({column}, '-?[0-9]+([.][0-9]+)?')
                    then try_cast(split_part({column}, '.', 1) as int) end"""


CALENDAR_FEATURES = f"""
select accident_index, {_WEEK} as week_number, month({parse_date()})::int as month_of_year,
       day({parse_date()})::int as day_of_month, {extract_time_part(0)} as hour_of_day, {extract_time_part(1)} as minute_of_hour,
       if(day_of_week in ('Saturday', 'Sunday'), 1, 0) as is_weekend,
       if(weather_conditions in ('Raining no high winds', 'Raining + high winds')
          and light_conditions in ('Darkness - lights unlit', 'Darkness - no lighting'), 1, 0) as is_dark_and_raining
from accidents
"""

ROAD_NUMBERS = f"""
select accident_index, {_parse_road_number("first_road_number")} as first_road_number,
       if(second_road_number is null, -1, {_parse_road_number("second_road_number")}) as second_road_number
from accidents
"""

CODE_LOOKUP = union_all(
    [
        *[
            f"select '{column}' as column_name, {text(label)} as raw_value, {code} as code"
            for column, codes in FIXED_CODES.items()
            for label, code in codes.items()
        ],
        *[
            f"""select '{column}', {column}::varchar, (row_number() over (order by {column}) - 1)::int
                from accidents where {column} is not null group by {column}"""
            for column in LABEL_ENCODED_COLUMNS
        ],
        f"""select 'week_number', min({parse_date()}) || ' - ' || max({parse_date()}), {_WEEK} as code
            from accidents where code is not null group by code""",
    ]
)

LABEL_CODES = f"""
with fitted as ({CODE_LOOKUP})
select accident_index, {comma_join(f"{lookup_code(name, 'accident', 'fitted')} as {name}" for name in CODED_COLUMNS)}
from {_RENAMED_ACCIDENTS} as accident
"""

_UNKNOWN_VALUE_COUNT = " + ".join(
    f"({name} is not null and {lookup_code(name, 'accident')} is null)::int"
    for name in CODED_COLUMNS
)

SAVED_LABEL_CODES = f"""
select accident_index, {comma_join(f"{lookup_code(name, 'accident')} as {name}" for name in CODED_COLUMNS)},
       {_UNKNOWN_VALUE_COUNT} as unknown_values
from {_RENAMED_ACCIDENTS} as accident
"""

EXTENDED_LOOKUP = (
    "select distinct column_name, raw_value, code, false as is_new from code_lookup union all "
    + (union_all(f"""
        with saved as (from code_lookup where column_name = '{name}')
        select '{name}', {name}::varchar,
               (coalesce((select max(code) from saved), -1) + row_number() over (order by {name}))::int, true
        from accidents where {known(name)} is not null and {name}::varchar not in (select raw_value from saved)
        group by {name}""" for name in LABEL_ENCODED_COLUMNS))
)

_ACTIVE_INDICATORS = union_all(
    f"""select accident_index, '{name}_' || {name} as indicator from accidents
        where {name} <> {f"(select min({name}) from accidents)" if baseline is None else text(baseline)}"""
    for name, baseline in BASELINES.items()
)

INDICATORS = f"""
with ones as ({_ACTIVE_INDICATORS})
select accident_index, coalesce(string_agg(indicator, '|' order by indicator), '') as indicators,
       (select count(distinct indicator) from ones)::int as indicator_columns
from accidents left join ones using (accident_index) group by accident_index
"""

FEATURES = f"""
select accident_index, longitude, latitude, number_of_vehicles, number_of_casualties,
       codes.* exclude (accident_index), roads.* exclude (accident_index), calendar.* exclude (accident_index),
       coalesce(array_to_string([name for name in split(indicators, '|') if name not like 'light%'], '|'), '')
           as indicators,
       [name for name in split(indicators, '|') if name like 'light%'][1] as light_indicator
from accidents
join ({LABEL_CODES}) as codes using (accident_index)
join ({ROAD_NUMBERS}) as roads using (accident_index)
join ({CALENDAR_FEATURES}) as calendar using (accident_index)
join ({INDICATORS}) using (accident_index)
"""
