"""DuckDB SQL equivalents of the ``profiling`` plans that return exact results."""

from kerbstone.plans.common_sql import (
    density_curves,
    finite_values,
    comma_join,
    union_all,
)
from kerbstone.schemas import ACCIDENTS
from kerbstone.vocabulary import COUNT_COLUMNS, ID_COLUMNS

_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in ACCIDENTS}
_NUMERIC_COLUMNS = [
    name for name, data_type in _COLUMN_TYPES.items() if data_type != "string"
]
_CATEGORICAL_COLUMNS = [
    name for name in _COLUMN_TYPES if name not in (*_NUMERIC_COLUMNS, *ID_COLUMNS)
]


def _column_profile(position: int, name: str) -> str:
    expr = (
        f"if(isnan({name}), null, {name})" if _COLUMN_TYPES[name] == "double" else name
    )
    return f"""
    select '{name}' as column_name, {position} as column_no, '{_COLUMN_TYPES[name]}' as data_type, count(*) as row_count,
           count({expr}) as filled, count(distinct {expr}) as distinct_values,
           distinct_values + (filled < row_count)::int as distinct_with_null
    from accidents"""


def column_summary(table: str, name: str) -> str:
    return f"""
    select '{name}' as column_name, count(*) as n, avg(x) as mean_value, stddev_samp(x) as std_dev,
           min(x) as min_value, quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.5) as median_value,
           quantile_cont(x, 0.75) as q3, max(x) as max_value,
           case when n < 3 then null when min_value = max_value then 0
                else sqrt(n * (n - 1)) / (n - 2) * avg(pow(off, 3)) / pow(avg(pow(off, 2)), 1.5) end as skew
    from (select x, x - avg(x) over () as off from ({finite_values(table, [name])}))"""


COLUMN_PROFILES = union_all(
    _column_profile(position, name) for position, name in enumerate(_COLUMN_TYPES, 1)
)

NUMERIC_SUMMARIES = union_all(
    f"select '{table}' as table_name, * from ({column_summary(table, name)})"
    for table, names in {
        "accidents": _NUMERIC_COLUMNS,
        "england_deprivation": ["edust_score", "edust_rank"],
    }.items()
    for name in names
)

CATEGORY_FREQUENCIES = f"""
with counts as (
    select column_name, category, count(*) as accidents
    from accidents unpivot include nulls (category for column_name in ({comma_join(_CATEGORICAL_COLUMNS)})) group by all)
select *, accidents / sum(accidents) over (partition by column_name) as share,
       row_number() over (partition by column_name order by accidents desc, category) as place
from counts where category is not null
union all
select *, null, null from counts where category is null
"""


def box_plots(values_query: str) -> str:
    return f"""
    with points as ({values_query}),
    boxes as (
        select column_name, count(*) as n, quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.5) as median_value,
               quantile_cont(x, 0.75) as q3
        from points group by all),
    whiskers as (
        select column_name, n, q1, median_value, q3,
               least(q1, min(x) filter (x >= q1 - 1.5 * (q3 - q1))) as lower_whisker,
               greatest(q3, max(x) filter (x <= q3 + 1.5 * (q3 - q1))) as upper_whisker
        from points join boxes using (column_name) group by column_name, n, q1, median_value, q3)
    select whiskers.*, count(*) filter (x < lower_whisker) as rows_below,
           count(*) filter (x > upper_whisker) as rows_above,
           coalesce(array_to_string(list_sort(
               list(distinct x::int) filter (x not between lower_whisker and upper_whisker)), ','), '')
               as outside_values
    from points join whiskers using (column_name) group by all
    """


BOX_PLOTS = box_plots(finite_values("accidents", COUNT_COLUMNS))

HISTOGRAMS = f"""
with points as ({finite_values("accidents", [*COUNT_COLUMNS, "longitude", "latitude"])}),
spans as (
    select column_name, count(*) as n, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) as iqr,
           min(x) - if(min(x) = max(x), 0.5, 0) as low, max(x) + if(min(x) = max(x), 0.5, 0) as high,
           least(50, if(iqr = 0, floor(sqrt(n)), ceil((high - low) / (2 * iqr / pow(n, 1 / 3)))))::int as bin_count
    from points group by column_name),
bins as (
    select *, (high - low) / bin_count as width, low + bin_no * width as lower_edge,
           low + (bin_no + 1) * width as upper_edge
    from (select *, unnest(range(bin_count))::int as bin_no from spans))
select bins.column_name, bin_no, lower_edge, upper_edge, count(x) as accidents, count(x) / (n * width) as density
from bins left join points on points.column_name = bins.column_name
    and x >= lower_edge - 1e-9 and (x < upper_edge - 1e-9 or bin_no = bin_count - 1)
group by bins.column_name, bin_no, lower_edge, upper_edge, n, width
"""

COUNT_DENSITIES = density_curves(finite_values("accidents", COUNT_COLUMNS))


def decile_edges(column: str) -> str:
    """Build a subquery listing the 11 decile edges. Positions use integer tenths, so edges on data values are exact."""
    return f"""(
    select [xs[p // 10 + 1] + (xs[(p + 9) // 10 + 1] - xs[p // 10 + 1]) * (p % 10) / 10
            for p in [k * (len(xs) - 1) for k in range(11)]]
    from (select list({column} order by {column}) as xs from accidents where isfinite({column})))"""


def decile_of(column: str) -> str:
    return f"if(isfinite({column}), len([edge for edge in {column}_edges[2:10] if edge < {column}]), null)::int"


COORDINATE_DECILES = union_all(f"""
    with binned as (
        select {decile_of(name)} as bin_no, {name}_edges as edges
        from (select {name}, {decile_edges(name)} as {name}_edges from accidents where isfinite({name}))),
    bins as (select edges, unnest(range(10))::int as bin_no from (select distinct edges from binned))
    select '{name}' as column_name, bin_no, edges[bin_no + 1] as lower_edge, edges[bin_no + 2] as upper_edge,
           (select count(*) from binned where binned.bin_no = bins.bin_no) as accidents
    from bins""" for name in ("longitude", "latitude"))
