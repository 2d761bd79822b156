"""DuckDB SQL equivalents of the ``intake`` plans that need no CSV parsing."""

from kerbstone.plans.common_sql import extract_time_part, parse_date, union_all

_VALIDATION_RULES = {
    "key": "accident_index = accident_year || accident_reference",
    "date": f"{parse_date()} is not null",
    "weekday": f"{parse_date()} is null or day_of_week = dayname({parse_date()})",
    "time": f"{extract_time_part(0)} is not null",
    "location": "isfinite(longitude) and isfinite(latitude)",
    "counts": "number_of_vehicles >= 1 and number_of_casualties >= 1",
    "severity": "accident_severity in ('Slight', 'Serious', 'Fatal')",
    "speed": "speed_limit in (20, 30, 40, 50, 60, 70)",
    "urban": "urban_or_rural_area in ('Rural', 'Urban')",
    "attended": "did_police_officer_attend_scene_of_accident in ('No', 'Yes')",
    "second_road": "second_road_number is not null or second_road_class = '-1'",
}

RULE_VIOLATIONS = union_all(
    f"select accident_index, '{name}' as rule_name from accidents where ({rule}) is not true"
    for name, rule in _VALIDATION_RULES.items()
)

LATEST_REPORTS = """(
    from accident_feed
    qualify row_number() over (partition by accident_index order by reported_at desc, report_id desc) = 1)"""

MERGED_ACCIDENTS = f"""
select * exclude (report_id, reported_at), report_id,
       if(accident_index in (select accident_index from accidents), 'updated', 'inserted') as outcome
from {LATEST_REPORTS}
union all
select *, null, 'kept' from accidents anti join accident_feed using (accident_index)
"""
