"""DuckDB reference queries for the joins and results of ``enrichment``."""

from kerbstone.plans.common_sql import union_all
from kerbstone.vocabulary import AREA

_AREA_CODES = f"(select distinct raw_value as area_code, code as {AREA} from code_lookup where column_name = '{AREA}')"
_RANKS = """(
    select lsoacode as area_code, edust_rank as measure from england_deprivation
    union all select local_area, education from wales_deprivation)"""
_MOODS = """(
    select lower_super_output_area as area_code, mood_indicator as measure from area_mood
    where isfinite(mood_indicator))"""


def _pairs(areas_sql: str) -> str:
    """Return SQL joining features to their area's ``measure``, with its overall ``low`` and ``high`` and its ``band`` (1-4)."""
    edges_below = " + ".join(
        f"(measure > low + (high - low) * {step} / 4 + 1e-9)::int" for step in (1, 2, 3)
    )
    return f"""(
    select *, case when measure is null then null when low = high then 2 else 1 + {edges_below} end as band
    from (select * exclude (area_code), min(measure::double) over () as low, max(measure::double) over () as high
          from encoded_accidents join {_AREA_CODES} using ({AREA}) join {areas_sql} using (area_code)))"""


EDUCATION_PAIRS = _pairs(_RANKS)
MOOD_PAIRS = _pairs(_MOODS)

EDUCATION_COVERAGE = f"""
with matched as (
    select area_code, (select count(*) from {_RANKS} as areas where areas.area_code = codes.area_code) as pairs
    from encoded_accidents left join {_AREA_CODES} as codes using ({AREA}))
select count(*) as rows_before, count(*) filter (area_code is null) as without_area,
       count(area_code) filter (pairs = 0) as unmatched, coalesce(sum(greatest(pairs - 1, 0)), 0)::bigint as extra_rows,
       coalesce(sum(pairs), 0)::bigint as rows_after,
       100 * (without_area + unmatched) / nullif(rows_before, 0) as loss_percent
from matched
"""

PAIRED_NULL_RATES = f"""
with pairs as (select * exclude (low, high, band) rename measure as education_rank from {EDUCATION_PAIRS}),
flags as (select columns(*) is null or typeof(columns(*)) = 'DOUBLE' and columns(*)::varchar like '%nan' from pairs)
select *, 100 * null_rows / (select nullif(count(*), 0) from pairs) as missing_percent
from (unpivot (select count(nullif(columns(*), false)) from flags) on columns(*) into name column_name value null_rows)
"""

UNMATCHED_AREAS = f"""
select area_code, count(accident_index) as accidents
from {_AREA_CODES} anti join {_RANKS} using (area_code) left join encoded_accidents using ({AREA})
group by area_code
"""

AREA_SOURCE_PROFILES = union_all(
    f"""with sheet(code, measure) as ({source_sql}),
        known as (select * from {_AREA_CODES} semi join sheet on area_code = code)
        select '{name}' as source_name, count(*) as source_rows, count(distinct code) as distinct_codes,
               (select count(code) from (select code from sheet group by all having count(*) > 1)) as repeated_codes,
               (select count(distinct area_code) from known) as codes_in_lookup,
               count(*) - count(x) as missing_measures, 100 * missing_measures / nullif(count(*), 0) as missing_percent,
               min(x) as min_measure, max(x) as max_measure,
               (select count(*) from encoded_accidents semi join known using ({AREA})) as accidents_reached
        from (select code, if(isfinite(measure::double), measure::double, null) as x from sheet)"""
    for name, source_sql in {
        "england": "select lsoacode, edust_rank from england_deprivation",
        "wales": "select local_area, education from wales_deprivation",
        "education": f"select * from {_RANKS}",
        "mood": "select lower_super_output_area, mood_indicator from area_mood",
    }.items()
)
