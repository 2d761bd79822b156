"""DuckDB SQL equivalents of the final ``preparation`` results over a complete feed."""

from kerbstone.plans.encoding_sql import lookup_code
from kerbstone.plans.imputation_sql import impute_with_modes

_DISTINCT_REPORTS = "(select distinct * from accident_feed)"

FILLED_REPORTS = impute_with_modes(_DISTINCT_REPORTS, "report_id, accident_index")

ENCODED_REPORTS = f"""
select report_id, accident_index,
       {lookup_code("police_force", "report")} as police_force,
       {lookup_code("accident_severity", "report")} as accident_severity,
       {lookup_code("speed_limit", "report")} as speed_limit,
       {lookup_code("lsoa_of_accident_location", "report")} as lsoa_of_accident_location,
       least((select min(edust_rank) from england_deprivation where lsoacode = report.lsoa_of_accident_location),
             (select min(education) from wales_deprivation where local_area = report.lsoa_of_accident_location))
           as education_rank
from {_DISTINCT_REPORTS} as report
"""
