"""DuckDB reference queries for ``exploration``."""

from kerbstone.plans.common_sql import extract_time_part, parse_date

ACCIDENT_FREQUENCIES = f"""
with factors as (
    select month({parse_date()})::varchar as month, day_of_week, weather_conditions, road_surface_conditions from accidents),
counts as (
    select factor, category, count(*) as accidents
    from (unpivot factors on columns(*) into name factor value category) group by all)
select *, (row_number() over (
    partition by factor order by if(factor = 'month', try_cast(category as int), -accidents), category))::int as place
from counts
"""

WEEKLY_ACCIDENTS = f"""
with counted as (select {parse_date()} as day, count(*) as accidents from accidents group by all),
calendar as (
    select unnest(range(new_year, new_year + interval 1 year, interval 1 day))::date as day
    from (select distinct date_trunc('year', day) as new_year from counted))
select year(day)::int as year, strftime(day, '%U')::int as week_number, min(day) as first_day, max(day) as last_day,
       count(*) as days_expected, count(accidents) as days, coalesce(sum(accidents), 0)::bigint as accidents
from calendar left join counted using (day) group by all
"""

ACCIDENTS_BY_HOUR_AND_SEVERITY = f"""
with counted as (
    select {extract_time_part(0)} as hour_of_day, accident_severity, count(*) as accidents from accidents
    where hour_of_day is not null and accident_severity is not null group by all),
cells as (
    select unnest((select list(distinct hour_of_day) from counted)) as hour_of_day, accident_severity
    from (select distinct accident_severity from counted))
select hour_of_day, accident_severity, coalesce(accidents, 0) as accidents
from cells left join counted using (hour_of_day, accident_severity)
"""

SEVERITY_SHARES = """
with counts as (
    select factor, category, accident_severity, count(*) as accidents
    from (unpivot accidents on road_surface_conditions, weather_conditions, light_conditions, junction_detail
          into name factor value category)
    where accident_severity is not null group by all)
select *, 100 * accidents / sum(accidents) over (partition by factor, category) as severity_percent from counts
"""

FATAL_RATES = """
select speed_limit, count(*) as accidents, count(*) filter (accident_severity = 'Fatal') as fatal_accidents,
       100 * fatal_accidents / count(*) as fatal_percent
from accidents where speed_limit is not null and accident_severity is not null
group by speed_limit having fatal_accidents > 0
"""

TOP_DISTRICTS = """
select (row_number() over (order by count(*) desc, local_authority_ons_district))::int as place,
       local_authority_ons_district, count(*) as accidents
from accidents where local_authority_ons_district is not null
group by local_authority_ons_district qualify place <= 10
"""

SORTED_ACCIDENTS = f"""
select accident_index,
       row_number() over (order by longitude nulls last, accident_date nulls last, accident_index) as row_no,
       longitude, accident_date
from (select accident_index, if(isfinite(longitude), longitude, null) as longitude, {parse_date()} as accident_date
      from accidents)
"""

FIRST_WITHOUT_SECOND_ROAD = """
select (row_number() over (order by accident_index))::int as row_no, accident_index, columns('^(first|second)_road_')
from accidents where second_road_number is null qualify row_no <= 5
"""
