"""DuckDB reference queries for the ``area_studies`` results that do not use random sampling."""

from collections.abc import Sequence

from kerbstone.plans.common_sql import (
    decode_label,
    density_curves,
    finite_values,
    union_all,
)
from kerbstone.plans.enrichment_sql import EDUCATION_PAIRS, MOOD_PAIRS
from kerbstone.plans.profiling_sql import column_summary
from kerbstone.vocabulary import EDUCATION_LEVELS, MOOD_BANDS


def _severity_by_band(
    enriched_sql: str, band_column: str, labels: Sequence[str], mean_column: str
) -> str:
    return f"""
    with labelled as (
        select {list(labels)}[band] as {band_column}, {decode_label("accident_severity", "pairs")} as accident_severity,
               avg(number_of_casualties) over (partition by band) as {mean_column}
        from {enriched_sql} as pairs where band is not null)
    select {band_column}, accident_severity, count(*) as accidents,
           100 * count(*) / sum(count(*)) over (partition by {band_column}) as severity_percent, {mean_column}
    from labelled where accident_severity is not null group by {band_column}, accident_severity, {mean_column}
    """


SEVERITY_BY_EDUCATION = _severity_by_band(
    EDUCATION_PAIRS, "education_level", EDUCATION_LEVELS, "level_mean_casualties"
)

SEVERITY_BY_MOOD = _severity_by_band(
    MOOD_PAIRS, "mood_category", MOOD_BANDS, "band_mean_casualties"
)

EDUCATION_RANK_DENSITY = f"""
select * exclude (column_name) from ({density_curves(finite_values(EDUCATION_PAIRS, ["measure"]))})
"""

PAIRED_MEASURE_SUMMARIES = union_all(
    column_summary(f"(select measure as {name} from {enriched_sql})", name)
    for name, enriched_sql in [
        ("education_rank", EDUCATION_PAIRS),
        ("mood_indicator", MOOD_PAIRS),
    ]
)
