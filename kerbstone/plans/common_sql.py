"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

from kerbstone.vocabulary import PLACEHOLDERS


def text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)


def union_all(queries: Iterable[str]) -> str:
    return "\nunion all\n".join(f"({query})" for query in queries)


def parse_date(column: str = "accident_date") -> str:
    is_valid_format = f"regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') and {column} not like '%0000'"
    return f"if({is_valid_format}, try_strptime({column}, '%d/%m/%Y')::date, null)"


def extract_time_part(position: int) -> str:
    hour, minute = (
        f"try_cast(split_part(accident_time, ':', {part}) as int)" for part in (1, 2)
    )
    is_valid_time = f"regexp_full_match(accident_time, '[0-9]{{1,2}}:[0-9]{{1,2}}') and {hour} < 24 and {minute} < 60"
    return f"if({is_valid_time}, {(hour, minute)[position]}, null)"


def known(column: str) -> str:
    """Return SQL that replaces the column's placeholder value with null."""
    return (
        f"nullif({column}, {text(PLACEHOLDERS[column])})"
        if column in PLACEHOLDERS
        else column
    )


def finite_values(table: str, columns: Iterable[str]) -> str:
    """Return SQL that unpivots the finite values of ``columns`` into ``column_name`` and ``x``."""
    return union_all(
        f"select '{name}' as column_name, {name}::double as x from {table} where isfinite({name}::double)"
        for name in columns
    )


def decode_label(column: str, table: str) -> str:
    """Return SQL that looks up an encoded column's label, falling back to the code as a string."""
    label_sql = f"select min(raw_value) from code_lookup where column_name = '{column}' and code = {table}.{column}"
    return f"coalesce(({label_sql}), {table}.{column}::varchar)"


def density_curves(values_sql: str) -> str:
    """Return SQL for a Gaussian kernel density estimate of ``x`` per ``column_name``, on a 200-point grid."""
    return f"""
    with counts as (select column_name, x, count(*) as copies from ({values_sql}) group by all),
    spreads as (
        select column_name, count(*) as n, min(x) as low, max(x) as high, stddev_samp(x) * pow(count(*), -0.2) as h
        from ({values_sql}) group by all having low < high),
    grids as (
        select *, low - 3 * h + point_no * (high - low + 6 * h) / 199 as grid_value
        from (select *, unnest(range(200))::int as point_no from spreads)),
    curves as (
        select column_name, point_no, grid_value,
               sum(copies * exp(-pow((grid_value - x) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) as density
        from grids join counts using (column_name) group by column_name, point_no, grid_value)
    select * replace (if(density < 1e-12, 0, density) as density) from curves
    """
