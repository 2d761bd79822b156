"""DuckDB SQL equivalents of the final ``monitors`` results over a complete feed."""

from kerbstone.plans.common_sql import parse_date, known
from kerbstone.plans.double_entries_sql import CONTENT_COLUMNS
from kerbstone.plans.intake_sql import LATEST_REPORTS

WEEKLY_MISSING_COUNTS = f"""
select filed - dayofweek(filed)::int as week_start, coalesce(police_force, 'unknown') as police_force,
       count(*) as reports,
       reports - count(road_type) as no_road_type,
       reports - count(weather_conditions) as no_weather,
       reports - count({known("light_conditions")}) as no_lighting,
       reports - count({known("road_surface_conditions")}) as no_surface,
       reports - count({known("trunk_road_flag")}) as no_trunk_flag,
       reports - count({known("local_authority_highway")}) as no_highway,
       reports - count({known("lsoa_of_accident_location")}) as no_area
from (select distinct *, make_timestamp(epoch_us(reported_at))::date as filed from accident_feed)
group by 1, 2
"""

DUPLICATE_GROUPS = f"""
select min(report_id) as first_report_id, min(accident_index) as first_index,
       count(distinct accident_index) as accident_ids, count(distinct report_id) as reports
from accident_feed group by {CONTENT_COLUMNS} having accident_ids > 1
"""

MONTHLY_SEVERITIES = f"""
select coalesce(strftime({parse_date()}, '%Y-%m'), 'unknown') as accident_month,
       coalesce(accident_severity, 'unknown') as accident_severity,
       count(*) as accidents, sum(coalesce(number_of_casualties, 0))::bigint as casualties
from {LATEST_REPORTS} group by 1, 2
"""
