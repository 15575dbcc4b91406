"""CSV dialect settings: delimiter, encoding, quoting and null handling."""

import codecs
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmelt.functions.csv_text import CsvSyntax
from lakesmelt.functions.numbers import parse_number_or_infinity
from lakesmelt.functions.text import (
    MISSING_VALUE_MARKERS,
    decode_utf8,
    missing_to_null,
    restrict_to_latin1,
)
from lakesmelt.operators.cleaning import TEXT_PARSERS

# Maps Python's canonical encoding names to Spark's charset names, where they differ.
_CHARSETS = {
    "iso8859-1": "iso-8859-1",
    "ascii": "us-ascii",
    "utf-16-le": "utf-16le",
    "utf-16-be": "utf-16be",
}


@dataclass(frozen=True)
class CsvDialect:
    """Reader options for CSV files with a header row.

    A field is null if it is empty or in ``missing_words``, after trimming surrounding spaces if ``trim`` is set.
    Numbers are parsed strictly; ``infinities`` also allows ``inf`` and ``Infinity`` in columns declared as double.
    """

    separator: str = ","
    encoding: str = "utf-8"
    missing_words: tuple[str, ...] = MISSING_VALUE_MARKERS
    syntax: CsvSyntax = CsvSyntax()
    trim: bool = False
    infinities: bool = False

    def __post_init__(self) -> None:
        chars = [
            self.separator,
            self.syntax.quote,
            *filter(None, (self.syntax.escape, self.syntax.comment)),
        ]
        if (
            any(len(char) != 1 or char in "\r\n" for char in chars)
            or self.separator in chars[1:]
        ):
            raise ValueError(
                f"The separator and the other marks must be different single characters, not {chars}"
            )

    @property
    def charset(self) -> str:
        """Spark's charset name for the encoding."""
        canonical_name = codecs.lookup(self.encoding).name
        return _CHARSETS.get(canonical_name, canonical_name)

    @property
    def has_ascii_lines(self) -> bool:
        """Whether the raw bytes can be split into lines without decoding."""
        return self.charset in ("utf-8", "iso-8859-1", "us-ascii")

    @property
    def parsers(self) -> Mapping[str, Callable[[Column], Column]]:
        """String parsers, keyed by target data type."""
        return (
            {**TEXT_PARSERS, "double": parse_number_or_infinity}
            if self.infinities
            else TEXT_PARSERS
        )

    def spark_options(self) -> dict[str, object]:
        """Return Spark CSV options, overriding the default timestamp formats, which truncate to milliseconds."""
        escape = self.syntax.escape or self.syntax.quote
        timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        return {
            "header": True,
            "sep": self.separator.replace("\\", "\\\\"),
            "encoding": self.charset,
            "quote": self.syntax.quote,
            "escape": escape,
            "charToEscapeQuoteEscaping": escape,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": timestamp_format,
            "timestampFormat": f"{timestamp_format}XXX",
        }

    def decode(self, raw: Column) -> Column:
        """Decode bytes to a string. For UTF-8 and ASCII, invalid input yields null."""
        if self.charset == "us-ascii":
            return F.when(
                F.length(decode_utf8(raw)) == F.octet_length(raw), raw.cast("string")
            )
        return (
            decode_utf8(raw)
            if self.charset == "utf-8"
            else F.decode(raw.cast("binary"), self.charset)
        )

    def encodable(self, text: Column) -> Column:
        """Replace unencodable characters in ``text`` with ``?`` if the charset is Latin-1."""
        return restrict_to_latin1(text) if self.charset == "iso-8859-1" else text

    def value(self, field: Column) -> Column:
        """Return the field, trimmed if ``trim`` is set, or null if it is empty or a missing-value marker."""
        return missing_to_null(
            F.trim(field) if self.trim else field, sorted({"", *self.missing_words})
        )
