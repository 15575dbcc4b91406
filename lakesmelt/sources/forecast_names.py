"""Forecast file naming: ``<yyyyMMdd>/<prefix>.<yyyyMMddHHmm>.<parameter>.csv``. The timestamp is the issue time."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.columns import evaluate_once
from lakesmelt.functions.times import parse_compact_time, parse_compact_time_unchecked

_DAY_PATTERN = "[0-9]{8}"
_PATTERN_KEY = "file_name_pattern"


@dataclass(frozen=True)
class FeedNamingScheme:
    """A provider's file naming scheme: a ``prefix`` and an ``issue_time`` as ``HHmm``. None matches any value."""

    prefix: str | None = None
    issue_time: str | None = None

    def __post_init__(self) -> None:
        if self.issue_time is not None and not re.fullmatch(
            "([01][0-9]|2[0-3])[0-5][0-9]", self.issue_time
        ):
            raise ValueError(
                f"The time of issue must be written HHmm, not {self.issue_time!r}"
            )

    @property
    def pattern(self) -> str:
        """Regex for a full file name, valid in both Python and Spark. Captures the issue time and the parameter."""
        prefix_pattern = (
            "[A-Za-z0-9][A-Za-z0-9._-]*"
            if self.prefix is None
            else re.escape(self.prefix)
        )
        issue_pattern = f"(?!0000){_DAY_PATTERN}{self.issue_time or '[0-9]{4}'}"
        return rf"\A{_DAY_PATTERN}/{prefix_pattern}\.({issue_pattern})\.([a-z0-9_]+)\.csv(?![\s\S])"

    def parameter_of(self, name: str) -> str | None:
        """Return the forecast parameter in a file name, or None if the name does not match this scheme."""
        match = re.match(self.pattern, name)
        return match[2] if match and _is_valid_time(match[1]) else None

    def parts_of(self, name: Column) -> tuple[Column, Column]:
        """Extract the issue time and parameter from a file name. If ``prefix`` is set, the parameter may be any text."""
        if self.prefix is None:
            return extract_issue_time(name), extract_parameter(name)
        prefix_and_time = F.substring_index(name, ".", self.prefix.count(".") + 2)
        start = F.octet_length(prefix_and_time) + 2
        parameter = name.cast("binary").substr(
            start, F.octet_length(name) - len(".csv") - start + 1
        )
        return parse_compact_time_unchecked(
            F.substring_index(prefix_and_time, ".", -1)
        ), parameter.cast("string")

    def declare(self, feed_df: DataFrame) -> DataFrame:
        """Store this pattern in the ``source_file`` column metadata so non-matching names are treated as malformed."""
        return feed_df.withMetadata("source_file", {_PATTERN_KEY: self.pattern})

    def expected_files(
        self, catalogue_df: DataFrame, issue_days: Sequence[date]
    ) -> DataFrame:
        """Return the expected ``source_file`` per ``issue_day`` and ``parameter`` (the catalogue's first column)."""
        if self.prefix is None or self.issue_time is None:
            raise ValueError(
                "Expecting files takes both their prefix and their time of issue"
            )
        parameters_df = (
            catalogue_df.select(catalogue_df[0].cast("string").alias("parameter"))
            .dropna()
            .distinct()
        )
        days = F.lit(sorted({f"{day:%Y%m%d}" for day in issue_days})).cast(
            "array<string>"
        )
        issue_digits = F.concat("folder", F.lit(self.issue_time))
        return parameters_df.withColumn("folder", F.explode(days)).select(
            F.format_string(
                "%s/%s.%s.%s.csv",
                "folder",
                F.lit(self.prefix),
                issue_digits,
                "parameter",
            ).alias("source_file"),
            "parameter",
            parse_compact_time(issue_digits).alias("issued_at"),
            parse_compact_time(issue_digits).cast("date").alias("issue_day"),
        )


def is_day_folder(name: str) -> bool:
    """Return whether a raw zone directory name has the eight-digit ``yyyyMMdd`` format."""
    return bool(re.fullmatch(_DAY_PATTERN, name))


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def extract_issue_time(name: Column) -> Column:
    """Extract the issue time from a well-formed file name, or null if it is not a valid timestamp."""
    return parse_compact_time_unchecked(_issue_digits(name, len("yyyyMMddHHmm")))


def extract_parameter(name: Column) -> Column:
    """Extract the segment before the file extension, which is the parameter if the name is well-formed."""
    return F.substring_index(F.substring_index(name, ".", -2), ".", 1)


def matches_parameter(name: Column, parameter: str) -> Column:
    """Check whether a well-formed file name belongs to ``parameter``. Supports Parquet predicate pushdown."""
    return name.endswith(f".{parameter}.csv")


def is_issued_on(name: Column, days: Sequence[date]) -> Column:
    """Check whether the issue date in a well-formed file name is in ``days``, without parsing the timestamp."""
    return _issue_digits(name, len("yyyyMMdd")).isin([f"{day:%Y%m%d}" for day in days])


def with_issue_time(feed_df: DataFrame) -> DataFrame:
    """Add ``issued_at`` from ``source_file``; null unless the full name matches the declared naming scheme."""
    name = F.col("source_file")
    pattern = feed_df.schema["source_file"].metadata.get(
        _PATTERN_KEY, FeedNamingScheme().pattern
    )
    compact_time = F.when(
        name.rlike(pattern), _issue_digits(name, len("yyyyMMddHHmm")).try_cast("bigint")
    )
    # Use two steps to avoid re-extracting the digits for each of the five timestamp fields.
    return feed_df.withColumn("issued_at", evaluate_once(compact_time)).withColumn(
        "issued_at", evaluate_once(parse_compact_time_unchecked(F.col("issued_at")))
    )


def with_issue(feed_df: DataFrame) -> DataFrame:
    """Add ``issued_at`` and ``parameter`` from ``source_file``; both are null if the name is malformed."""
    timestamped_df = with_issue_time(feed_df)
    return timestamped_df.withColumn(
        "parameter",
        F.when(
            timestamped_df.issued_at.isNotNull(),
            extract_parameter(F.col("source_file")),
        ),
    )


def _issue_digits(name: Column, length: int) -> Column:
    """Extract the first ``length`` digits of the issue time. Slicing bytes is much cheaper than slicing characters."""
    return (
        F.substring_index(name, ".", -3).cast("binary").substr(1, length).cast("string")
    )


def _is_valid_time(digits: str) -> bool:
    try:
        datetime(
            int(digits[:4]),
            *(int(digits[offset : offset + 2]) for offset in range(4, 12, 2)),
        )
    except ValueError:
        return False
    return True
