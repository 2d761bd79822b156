"""DuckDB SQL equivalents of the ``stage_runs`` plans that do not depend on cleaning."""

from kerbstone.plans.common_sql import decode_label, union_all
from kerbstone.plans.decoding_sql import FEATURES_WITH_ACTIVE_INDICATORS, decode_one_hot
from kerbstone.plans.enrichment_sql import EDUCATION_PAIRS


def _unpivot_as_strings(table: str) -> str:
    """Unpivot to strings with ``column_name`` and ``column_type``. An empty table yields one null per column."""
    return f"""(
    select column_name, column_type, cell, is_cell
    from (describe {table}) left join (
        select *, true as is_cell
        from (select columns(*)::varchar from {table}) unpivot include nulls (cell for column_name in (columns(*)))
    ) using (column_name))"""


EDUCATION_LEVELS = f"""
select accident_index, lsoa_of_accident_location,
       (measure - low) / if(low = high, 1, high - low) as education_deprivation_score, band as education_level
from {EDUCATION_PAIRS}
"""

LOADED_TABLES = union_all(
    f"""
    select {run_no} as run_no, '{table}' as table_name, '{outcome}' as outcome,
           (select count(*) from {table}) as row_count,
           count(is_cell) filter (cell is null or column_type = 'DOUBLE' and not isfinite(try_cast(cell as double)))
               as null_cells,
           coalesce(sum(try_cast(cell as bigint)) filter (column_type = 'INTEGER'), 0)::bigint as int_total,
           coalesce(sum(length(cell)) filter (column_type = 'VARCHAR'), 0)::bigint as text_length
    from {_unpivot_as_strings(table)}"""
    for run_no, outcome in [(1, "created"), (2, "skipped")]
    for table in ("encoded_accidents", "code_lookup")
)

DASHBOARD_REPORTS = f"""
with labelled as (
    select month_of_year::varchar as month, {decode_one_hot("day_of_week")} as weekday,
           {decode_one_hot("weather_conditions")} as weather,
           {decode_label("local_authority_ons_district", "features")} as district,
           {decode_label("speed_limit", "features")} as speed_limit, {decode_label("accident_severity", "features")} as severity
    from {FEATURES_WITH_ACTIVE_INDICATORS} as features),
counts as (
    select report, category, count(*) as accidents
    from (unpivot labelled on month, weekday, weather, district into name report value category) group by all)
select *, null::double as fatal_percent,
       if(report = 'month', null, row_number() over (partition by report order by accidents desc, category))::int
           as place
from counts qualify report <> 'district' or place <= 10
union all
select 'speed_limit', speed_limit, count(severity), 100 * count(*) filter (severity = 'Fatal') / count(severity), null
from labelled where speed_limit is not null group by speed_limit having bool_or(severity = 'Fatal')
"""

EXPORT_TOTALS = f"""
with amounts as (
    select column_name, is_cell,
           if(column_type = 'VARCHAR', nullif(length(cell), 0), try_cast(cell as double)) as amount
    from {_unpivot_as_strings("encoded_accidents")})
select unnest(['csv', 'csv_gzip', 'parquet_gzip']) as file_format, column_name, count(is_cell) as row_count,
       count(*) filter (isfinite(amount)) as filled, coalesce(sum(amount) filter (isfinite(amount)), 0) as total
from amounts group by column_name
"""
