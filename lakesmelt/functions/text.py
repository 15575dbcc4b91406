"""String cleaning helpers for missing values, whitespace and character encodings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in CSV exports.
MISSING_VALUE_MARKERS = ("", "NA", "N/A", "NULL", "NaN")


def missing_to_null(
    text: Column, null_markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Replace values that exactly match one of ``null_markers`` with null."""
    return F.when(~text.isin(*null_markers), text)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def normalise_text(text: Column) -> Column:
    """Lowercase ``text`` and trim leading and trailing spaces. Tabs are preserved."""
    return F.lower(F.trim(text))


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(raw_bytes.cast("string"))


def restrict_to_latin1(text: Column) -> Column:
    """Replace each character outside Latin-1 with a single question mark."""
    return F.regexp_replace(text, r"[^\x00-\xFF]", "?")
