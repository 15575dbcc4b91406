"""CSV parsing expressions shared by all sources. The separator may differ from row to row.

Lines end in LF or CRLF, and empty lines are skipped. A quoted field extends to its closing quote and may contain
separators, line breaks and doubled quotes. The patterns never backtrack, so text is parsed in a single pass.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote state at the end of a chunk: outside quotes, inside a quoted field, or malformed (a quote closed mid-field).
CLOSED, OPEN, BROKEN = range(3)

_SEP = "<sep>"
_LINE_END = r"(?:\r?\n|\z)"


@dataclass(frozen=True)
class CsvSyntax:
    """CSV quote, escape and comment characters. If ``escape`` is unset, quotes are escaped by doubling."""

    quote: str = '"'
    escape: str | None = None
    comment: str | None = None

    def split_lines(self, text: Column, separator: Column) -> Column:
        """Split file contents into the header and records, each as raw CSV text."""
        # On malformed quoting, the last alternative consumes the remaining text and captures nothing.
        line_pattern = (
            rf"\G{self._skipped}(?!\z)(?:({self._record}){_LINE_END}|(?s:.++))"
        )
        return F.regexp_extract_all(text, _pattern(line_pattern, separator), 1)

    def split_fields(self, line: Column, separator: Column) -> Column:
        """Split a line into fields and unquote them."""
        fields = F.regexp_extract_all(
            F.concat(separator, line), _pattern(f"{_SEP}({self._field})", separator), 1
        )
        plain_fields = F.split(line, _pattern(_SEP, separator))
        return F.when(
            line.contains(self.quote), F.transform(fields, self._unquote)
        ).otherwise(plain_fields)

    def without_quoted_fields(self, line: Column, separator: Column) -> Column:
        """Replace each correctly quoted field with an empty string. ``line`` must exclude its line terminator."""
        quote = _escape_regex_char(self.quote)
        field_pattern = _pattern(
            f"{quote}(?<![^{_SEP}]{quote}){self._inside}{quote}(?![^{_SEP}])", separator
        )
        return F.when(
            line.contains(self.quote), F.regexp_replace(line, field_pattern, "")
        ).otherwise(line)

    def ending(self, text: Column, separator: Column) -> Column:
        """Return the final quote state (``CLOSED``, ``OPEN`` or ``BROKEN``) of text starting at a line boundary."""
        complete_fields = rf"(?:{self._skipped}{self._record}\r?\n)*+{self._skipped}(?:{self._field}{_SEP})*+"
        # The length of the captured group encodes the state.
        tail = rf"(?:{self._field}\z|({_escape_regex_char(self.quote)}(?={self._inside}\z)|(?s:..)))"
        return F.length(
            self._first_group(text, rf"\A{complete_fields}{tail}", separator)
        )

    def first_line_length(self, text: Column, separator: Column) -> Column:
        """Return the first record's length in characters, including its line terminator, or 0 if it is incomplete."""
        return F.length(
            self._first_group(text, rf"\A({self._record}{_LINE_END})", separator)
        )

    @staticmethod
    def _first_group(text: Column, template: str, separator: Column) -> Column:
        return F.call_function(
            "regexp_extract", text, _pattern(template, separator), F.lit(1)
        )

    @property
    def _escapes(self) -> bool:
        return self.escape not in (None, self.quote)

    @property
    def _inside(self) -> str:
        quote = _escape_regex_char(self.quote)
        if self._escapes:
            return f"(?:[^{quote}{_escape_regex_char(self.escape)}]++|{_escape_regex_char(self.escape)}(?s:.))*+"
        return f"[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"

    @property
    def _field(self) -> str:
        quote = _escape_regex_char(self.quote)
        return rf"(?:{quote}{self._inside}{quote}|(?!{quote})(?:[^{_SEP}\r\n]++|\r(?!\n))*+)"

    @property
    def _record(self) -> str:
        return f"{self._field}(?:{_SEP}{self._field})*+"

    @property
    def _skipped(self) -> str:
        return (
            rf"(?:\r?\n|{_escape_regex_char(self.comment)}[^\n]*+)*+"
            if self.comment
            else r"(?:\r?\n)*+"
        )

    def _unquote(self, field: Column) -> Column:
        content = field.substr(F.lit(2), F.length(field) - 2)
        if self._escapes:
            escape = _escape_regex_char(self.escape)
            unescaped = F.regexp_replace(
                content, f"{escape}([{escape}{_escape_regex_char(self.quote)}])", "$1"
            )
        else:
            unescaped = F.replace(content, F.lit(self.quote * 2), F.lit(self.quote))
        return F.when(field.startswith(self.quote), unescaped).otherwise(field)


def is_valid_separator(separator: Column) -> Column:
    """Check whether ``separator`` is a single character other than a double quote, CR or LF."""
    return (F.length(separator) == 1) & ~separator.isin('"', "\r", "\n")


def has_bad_quoting(lines: Column) -> Column:
    """Check whether ``split_lines`` found a quote that is unterminated or closes mid-field."""
    return F.array_contains(lines, "")


def is_bad_header(column_names: Column) -> Column:
    """Check whether any column name is empty or duplicated."""
    return F.array_contains(column_names, "") | (
        F.size(F.array_distinct(column_names)) < F.size(column_names)
    )


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):X}}}"


def _pattern(template: str, separator: Column) -> Column:
    escaped = F.concat(F.lit(r"\x{"), F.hex(F.ascii(separator)), F.lit("}"))
    return F.replace(F.lit(template), F.lit(_SEP), escaped)
