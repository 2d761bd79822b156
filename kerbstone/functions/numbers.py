"""Numeric parsing, ratios and distribution functions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    reflect,
    substring_index,
    try_divide,
    when,
)

from kerbstone.functions.columns import as_column

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def is_finite(value: Column | str) -> Column:
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast ``value`` to double, replacing NaN and infinities with null."""
    return when(is_finite(value), as_column(value).cast("double"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign. Unlike a cast, this rejects surrounding whitespace."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent. Unlike a cast, this rejects 'NaN' and '1d'."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer_part(text: Column) -> Column:
    """Parse a plain decimal such as '4.7' and truncate it toward zero, without a floating-point conversion."""
    return when(
        text.rlike(PLAIN_DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(as_column(numerator) * 100.0, denominator)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    return total(when(condition, as_column(value)))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability, using the Commons Math library bundled with Spark."""
    gamma_class = lit("org.apache.commons.math3.special.Gamma")
    return reflect(
        gamma_class, lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    ).cast("double")
