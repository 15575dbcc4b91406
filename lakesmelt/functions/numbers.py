"""Strict numeric parsing. Malformed input becomes null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_INFINITY = r"\A(?i)[+-]?inf(?:inity)?\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.when(~F.isnan(number), number)


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, allowing leading and trailing spaces.

    A plain cast would also accept ``NaN``, ``inf``, ``12d`` and hexadecimal strings.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER), finite_or_null(number))


def parse_number_or_infinity(text: Column) -> Column:
    """Like ``parse_number``, but also accept ``inf`` and ``Infinity`` (case-insensitive, optionally signed)."""
    return F.coalesce(
        parse_number(text), F.when(text.rlike(_INFINITY), text.try_cast("double"))
    )


def parse_integer(text: Column) -> Column:
    """Parse a bigint, accepting only an optional sign followed by digits."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_whole_part(text: Column) -> Column:
    """Parse a number and truncate it to a 32-bit integer: ``30.7`` becomes 30."""
    return parse_number(text).try_cast("int")


def signed_log(number: Column) -> Column:
    """Return ``sign(number) * log(1 + |number|)``. The transform is monotonic and lies between -710 and 710."""
    return F.signum(number) * F.log1p(F.abs(number))


def grid_index(coordinate: Column, cell_size: float) -> Column:
    """Return the index of the grid cell containing ``coordinate``, as a double to avoid overflow."""
    scaled = coordinate / cell_size
    return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")).otherwise(
        scaled
    )


def format_amount(amount: Column) -> Column:
    """Format ``amount`` with two decimal places, no thousands separator and no negative zero."""
    normalised = F.when(F.abs(amount) < 0.005, 0.0).otherwise(amount)
    return F.when(amount.isNotNull(), F.format_string("%.2f", normalised))
