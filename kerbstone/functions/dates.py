"""Strict date and time parsing, and Sunday-based week calculations. All are time zone independent."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    date_sub,
    dayofweek,
    dayofyear,
    element_at,
    floor,
    substring,
    substring_index,
    unix_seconds,
    when,
)

from kerbstone.functions.columns import as_column, complex_literal

DAY_FIRST_FORMAT = "dd/MM/yyyy"
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
SECONDS_PER_DAY = 86_400

_DATE_FIELDS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_date(text: Column | str, layout: str = DAY_FIRST_FORMAT) -> Column:
    """Parse ``text`` as a valid date that exactly matches ``layout``, a format using yyyy, MM and dd."""
    text = as_column(text)
    pattern = re.sub(
        "yyyy|MM|dd", lambda match: _DATE_FIELDS[match.group()], re.escape(layout)
    )
    parts = [
        substring(text, layout.index(field) + 1, len(field)) for field in _DATE_FIELDS
    ]
    return when(text.rlike(rf"\A{pattern}\z"), concat_ws("-", *parts).try_cast("date"))


def day_name(day: Column) -> Column:
    return element_at(complex_literal(DAY_NAMES, "array<string>"), dayofweek(day))


def week_number(day: Column) -> Column:
    """Return the week of the year (0-53). Weeks start on Sunday; days before the first Sunday are in week 0."""
    return ((dayofyear(day) + 7 - dayofweek(day)) / 7).cast("int")


def week_start(day: Column) -> Column:
    """Return the Sunday on or before ``day``."""
    return date_sub(day, dayofweek(day) - 1)


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_valid_time(text: Column | str) -> Column:
    """Check whether ``text`` is hour:minute within 0-23 and 0-59, with one or two digits each."""
    return as_column(text).rlike(TIME_PATTERN)


def parse_hour(text: Column | str) -> Column:
    return when(is_valid_time(text), substring_index(text, ":", 1).try_cast("int"))


def parse_minute(text: Column | str) -> Column:
    return when(is_valid_time(text), substring_index(text, ":", -1).try_cast("int"))
