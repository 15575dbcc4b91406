"""Character-by-character reference parser for CSV uploads, used to validate the Spark implementation."""

import math
import re
from dataclasses import dataclass, field
from datetime import date, datetime

import pyarrow.parquet as pq

NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")


@dataclass
class Upload:
    upload_id: int
    object_key: str
    dataset: str
    modified_at: datetime
    problem: str | None = None
    header: list[str] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    def loaded(self) -> list[dict[str, str]]:
        """Return records as dicts of non-null fields, skipping records with more fields than the header."""
        return [
            {
                name: text
                for name, text in zip(self.header, record, strict=False)
                if text not in NULL_MARKERS
            }
            for record in self.records
            if len(record) <= len(self.header)
        ]


def split(text: str, separator: str) -> list[list[str]]:
    records, fields, position = [], [], 0

    def get_newline_length() -> int:
        return next(
            (
                len(newline)
                for newline in ("\n", "\r\n")
                if text.startswith(newline, position)
            ),
            0,
        )

    def at_field_end() -> bool:
        return (
            position == len(text)
            or text[position] == separator
            or bool(get_newline_length())
        )

    while position < len(text) or fields:
        if not fields and get_newline_length():
            position += get_newline_length()
            continue
        value = ""
        if text.startswith('"', position):
            while text.startswith('"', position):
                closing_quote = text.index('"', position + 1)
                value, position = (
                    value + text[position:closing_quote],
                    closing_quote + 1,
                )
            value = value[1:]
            if not at_field_end():
                raise ValueError("text after a closing quote")
        while not at_field_end():
            value, position = value + text[position], position + 1
        fields.append(value)
        if text.startswith(separator, position):
            position += 1
        else:
            records, fields = [*records, fields], []
    return records


def open_upload(row: dict) -> Upload:
    upload = Upload(
        row["upload_id"],
        row["object_key"],
        row["dataset"],
        row["modified_at"],
        "malformed",
    )
    try:
        text = row["body"].decode(
            {"utf-8": "utf-8-sig", "latin-1": "latin-1"}[row["csv_encoding"]]
        )
        if re.fullmatch(r"(\r?\n)*", text):
            upload.problem = "empty"
        elif len(row["csv_sep"]) == 1 and row["csv_sep"] not in '"\r\n':
            header, *records = split(text, row["csv_sep"])
            if "" not in header and len(set(header)) == len(header):
                upload.problem, upload.header, upload.records = None, header, records
    except (KeyError, UnicodeDecodeError):
        upload.problem = "bad_encoding"
    except ValueError:
        pass
    return upload


def read_uploads(data_dir: str) -> list[Upload]:
    """Read and parse all uploads, ordered oldest first."""
    rows = pq.read_table(f"{data_dir}/csv_objects.parquet").to_pylist()
    return sorted(
        map(open_upload, rows),
        key=lambda upload: (upload.modified_at, upload.upload_id),
    )


def get_latest_uploads(uploads: list[Upload]) -> list[Upload]:
    return list({upload.object_key: upload for upload in uploads}.values())


def integer(text: str | None) -> int | None:
    return (
        int(text)
        if text and re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def number(text: str | None) -> float | None:
    is_numeric = text and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return float(text) if is_numeric and math.isfinite(float(text)) else None


def iso_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def compact_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        "([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})", text or ""
    )
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None
