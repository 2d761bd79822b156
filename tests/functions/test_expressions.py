import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbstone.functions import bins, dates, numbers
from kerbstone.functions.columns import row_hash
from kerbstone.operators.execution import create_local_dataframe
from tests.support.compare import collect_column


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(function, values, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return collect_column(df.select(function(col("x")).alias("y")), "y")

    return evaluate_expression


def test_parse_date_accepts_only_valid_dates_in_exact_format(evaluate):
    texts = [
        "29/02/2012",
        "29/02/2011",
        "05/10/1582",
        "01/01/0000",
        "1/02/2011",
        "2011-02-01",
        "01/02/2011 ",
        "",
        None,
    ]
    assert evaluate(dates.parse_date, texts) == [
        date(2012, 2, 29),
        None,
        date(1582, 10, 5),
        *[None] * 6,
    ]


def test_parse_date_supports_custom_format(evaluate):
    parsed = evaluate(
        lambda text: dates.parse_date(text, "yyyy.MM.dd"), ["2011.02.01", "2011-02-01"]
    )
    assert parsed == [date(2011, 2, 1), None]


def test_weeks_start_on_sunday_across_year_boundaries(evaluate):
    days = [
        date(year, 1, 1) + timedelta(days=offset)
        for year in range(2000, 2029)
        for offset in range(-9, 9)
    ]
    assert evaluate(dates.week_number, days, "date") == [
        int(day.strftime("%U")) for day in days
    ]
    assert evaluate(dates.week_start, days, "date") == [
        day - timedelta(day.isoweekday() % 7) for day in days
    ]


def test_parses_hour_and_minute(evaluate):
    texts = ["0:0", "07:05", "23:59", "24:00", "7:60", "7", "7:05\n", None]
    assert evaluate(dates.parse_hour, texts) == [0, 7, 23, *[None] * 5]
    assert evaluate(dates.parse_minute, texts) == [0, 5, 59, *[None] * 5]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            numbers.parse_int,
            {"+7": 7, "007": 7, "-2147483648": -(2**31)},
            [" 7", "7.0", "2147483648", "٧", ""],
        ),
        (
            numbers.parse_double,
            {"1e3": 1000, ".5": 0.5, "-5.": -5},
            ["NaN", "Infinity", "1e999", "1d", "1 ", "."],
        ),
        (
            numbers.parse_integer_part,
            {"4.7": 4, "-4.7": -4, "0." + "9" * 30: 0},
            ["A41", "+4", "4.", "1e3", "2147483648"],
        ),
    ],
)
def test_parses_valid_numbers_and_returns_null_for_invalid(
    evaluate, function, readable, unreadable
):
    assert evaluate(function, [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


def test_chi_square_p_value_matches_known_critical_value(evaluate):
    p_values = evaluate(
        lambda statistic: numbers.chi_square_p_value(statistic, lit(1)),
        [0.0, 3.841459],
        "double",
    )
    assert p_values == pytest.approx([1, 0.05], rel=1e-6)


def test_chi_square_p_value_handles_large_statistics_and_degrees_of_freedom(evaluate):
    p_values = evaluate(
        lambda statistic: numbers.chi_square_p_value(statistic, lit(10**7)),
        [1.0, 1e7, 1e13],
        "double",
    )
    assert p_values == pytest.approx([1, 0.5, 0], abs=1e-3)


def test_equal_width_bins_are_right_closed(evaluate):
    values = [0.0, 25.0, 25.001, 50.0, 75.0, 100.0, None, math.nan]
    assert evaluate(lambda x: bins.equal_width_bin(x, 0, 100, 4), values, "double") == [
        1,
        1,
        2,
        2,
        3,
        4,
        None,
        None,
    ]


def test_constant_column_maps_to_second_bin_and_scales_to_zero(evaluate):
    assert evaluate(lambda x: bins.equal_width_bin(x, 7, 7, 4), [7, None], "int") == [
        2,
        None,
    ]
    assert evaluate(lambda x: bins.min_max_scale(x, 7, 7), [7, None], "int") == [
        0.0,
        None,
    ]


def test_min_max_scale_does_not_overflow_on_full_int_range(evaluate):
    bounds = [-(2**31), 2**31 - 1]
    assert evaluate(lambda x: bins.min_max_scale(x, *bounds), bounds, "int") == [
        0.0,
        1.0,
    ]


def test_row_hashes_match_only_for_equal_rows(spark):
    distinct_rows = [
        ("a", "b", 0.0),
        ("ab", "", 0.0),
        ("ab", None, 0.0),
        (None, "ab", 0.0),
        ("ab", "null", 0.0),
    ]
    df = create_local_dataframe(
        spark, [*distinct_rows, ("a", "b", -0.0)], "a string, b string, c double"
    )
    digests = collect_column(
        df.select(F.hex(row_hash(df, df.columns)).alias("digest")), "digest"
    )
    assert len(set(digests)) == len(distinct_rows)
    assert digests[0] == digests[-1]
