"""Helpers for timestamps without a time zone (``timestamp_ntz``).

Several Spark datetime functions convert through the session time zone, which shifts timestamps that fall in a
daylight saving gap. This module avoids those functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_TIME = r"(?!0000)[0-9]{12}"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_OFFSET_TIME = (
    rf"\A({_ISO_DATE}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?)"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
)
# (divisor, modulus) pairs that extract year, month, day, hour and minute from the integer yyyyMMddHHmm.
_COMPACT_FIELDS = ((10**8, 10_000), (10**6, 100), (10**4, 100), (100, 100), (1, 100))


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def parse_compact_time(text: Column) -> Column:
    """Parse a 12-digit ``yyyyMMddHHmm`` timestamp, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{COMPACT_TIME}\z"), parse_compact_time_unchecked(text)
    )


def parse_compact_time_unchecked(digits: Column) -> Column:
    """Like ``parse_compact_time``, but assume the input already matches ``COMPACT_TIME``."""
    number = digits.try_cast("bigint")
    fields = [
        F.call_function("div", number, F.lit(divisor)) % modulus
        for divisor, modulus in _COMPACT_FIELDS
    ]
    return F.try_make_timestamp_ntz(*[field.cast("int") for field in fields], F.lit(0))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_offset_time(text: Column) -> Column:
    """Parse an ISO 8601 string ending in ``Z`` or an offset such as ``+02:00`` into a UTC ``timestamp_ntz``."""
    local_time = F.regexp_extract(text, _OFFSET_TIME, 1).try_cast("timestamp_ntz")
    offset = F.when(text.endswith("Z"), "+00:00").otherwise(F.right(text, F.lit(6)))
    return F.when(
        text.rlike(_OFFSET_TIME),
        local_time - offset.try_cast("interval hour to minute"),
    )


def _iso_prefix(time: Column, length: int) -> Column:
    return F.translate(time.cast("string").substr(1, length), " ", "T")


def format_iso_minute(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm``."""
    return _iso_prefix(time, len("yyyy-MM-ddTHH:mm"))


def format_iso_utc(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss+00:00``, including six-digit microseconds if non-zero."""
    micros = (F.date_part(F.lit("SECONDS"), time) % 1 * 1_000_000).cast("int")
    fraction = F.when(micros > 0, F.format_string(".%06d", micros)).otherwise("")
    return F.concat(
        _iso_prefix(time, len("yyyy-MM-ddTHH:mm:ss")), fraction, F.lit("+00:00")
    )


def interval_to_seconds(interval: Column) -> Column:
    """Convert a day-time interval to an exact decimal number of seconds."""
    return interval.cast("decimal(18, 6)")


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def truncate_to_month(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time.cast("date"), "month")


def is_full_hour(time: Column) -> Column:
    """Check whether a minute-precision timestamp falls on the hour."""
    return F.minute(time) == 0


def to_epoch_hour(hour_start: Column) -> Column:
    """Return the number of hours from the Unix epoch to ``hour_start``."""
    return F.floor((hour_start - _epoch()).cast("bigint") / 3600)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp. Inverse of ``to_epoch_hour``."""
    return _epoch() + minutes(60) * epoch_hour


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` in UTC."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(instant)
