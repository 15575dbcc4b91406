"""Read CSV files with a header. Parsing is consistent across file sizes and sources (directories or uploads).

Columns are matched by exact header name. Missing trailing fields are null. Overlong records (more fields than the
header) are dropped because their fields cannot be reliably mapped to columns. Files with a parse error
(``bad_encoding``, ``empty`` or ``malformed``) are skipped.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.columns import named, quote_identifier
from lakesmelt.operators.cleaning import (
    LINEAGE_COLUMNS,
    SOURCE_FILE,
    cast_columns,
    transform_string_columns,
)
from lakesmelt.operators.inference import infer_types
from lakesmelt.operators.joins import union_all
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.csv_lines import plain_headers, read_lines, split_into_parts
from lakesmelt.sources.literals import literal_rows, literal_value
from lakesmelt.storage import escape_glob

log = logging.getLogger(__name__)

Header = tuple[str, ...]

_HEADERS_TYPE = "array<array<string>>"
_LISTING_SCHEMA = (
    "file string, problem string, header array<string>, overlong_records bigint"
)


class HeaderStats(NamedTuple):
    """Counts of ``files`` and ``overlong_records`` for one ``header``, which is None for unreadable files."""

    header: Header | None
    files: int
    overlong_records: int


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files that have been scanned for headers and parse errors.

    ``plain`` files are read directly by Spark's native CSV reader. The rest are already parsed into ``parts``: rows
    with a ``file``, its ``problem`` and ``header``, and a chunk of its ``records``. ``blank`` lists zero-byte files.
    """

    spark: SparkSession
    dialect: CsvDialect
    tallies: Sequence[HeaderStats]
    plain: Mapping[str, Header]
    parts: DataFrame | None
    blank: Sequence[str] = ()

    @classmethod
    def of_parts(cls, parts_df: DataFrame, dialect: CsvDialect) -> Self:
        """Create an instance from materialised file parts."""
        return cls(
            parts_df.sparkSession,
            dialect,
            _collect_header_stats(parts_df),
            {},
            parts_df,
        )

    @property
    def headers(self) -> list[Header]:
        """The distinct headers of the readable files."""
        return sorted({stats.header for stats in self.tallies if stats.header})

    @property
    def unreadable_files(self) -> int:
        """The number of files with a parse error."""
        return sum(stats.files for stats in self.tallies if not stats.header)

    @property
    def overlong_records(self) -> int:
        """The number of records dropped from readable files for having too many fields."""
        return sum(stats.overlong_records for stats in self.tallies)

    def listing(self) -> DataFrame:
        """Return one row per ``file`` with either its ``problem`` or its ``header`` and ``overlong_records`` count."""
        plain_rows = [(file, None, header, 0) for file, header in self.plain.items()]
        listing_df = literal_rows(
            self.spark,
            plain_rows + [(file, "empty", None, None) for file in self.blank],
            _LISTING_SCHEMA,
        )
        return (
            listing_df
            if self.parts is None
            else listing_df.unionByName(_aggregate_by_file(self.parts))
        )

    def left_out(self) -> DataFrame:
        """Return the ``listing`` of files that are unreadable or have dropped records."""
        return (
            self.listing()
            .filter("problem IS NOT NULL OR overlong_records > 0")
            .drop("header")
        )

    def only(self, predicate: Callable[[Header], bool]) -> Self:
        """Return the readable files whose header satisfies ``predicate``."""
        matching_headers = set(filter(predicate, self.headers))
        is_match = F.col("problem").isNull() & F.array_contains(
            literal_value(list(matching_headers), _HEADERS_TYPE), F.col("header")
        )
        return replace(
            self,
            tallies=[
                stats for stats in self.tallies if stats.header in matching_headers
            ],
            plain={
                file: header
                for file, header in self.plain.items()
                if header in matching_headers
            },
            parts=None if self.parts is None else self.parts.filter(is_match),
            blank=(),
        )

    def renamed(self, rename: Callable[[Header], Header]) -> Self:
        """Return a copy with ``rename`` applied to each header."""
        header_mapping = {header: rename(header) for header in self.headers}
        old_headers, new_headers = (
            literal_value(list(headers), _HEADERS_TYPE)
            for headers in (header_mapping, header_mapping.values())
        )
        header = F.get(
            new_headers, F.array_position(old_headers, F.col("header")).cast("int") - 1
        )
        return replace(
            self,
            tallies=[
                stats._replace(header=header_mapping.get(stats.header))
                for stats in self.tallies
            ],
            plain={
                file: header_mapping[old_header]
                for file, old_header in self.plain.items()
            },
            parts=(
                None if self.parts is None else self.parts.withColumn("header", header)
            ),
        )

    def column_names(
        self, required: Sequence[str] = (), reserved: Sequence[str] = ()
    ) -> dict[str, str]:
        """Map header names to unique column names, in header order followed by any missing ``required`` names.

        Spark is case-insensitive, so a name that collides with another or with a ``reserved`` name gets a numeric suffix.
        """
        positions = sorted(
            (index, name)
            for header in self.headers
            for index, name in enumerate(header)
        )
        header_names = [name for _, name in positions]
        used_names = {name.lower() for name in (*LINEAGE_COLUMNS, *reserved)}
        columns = {}
        for name in dict.fromkeys([*required, *header_names]):
            candidates = (
                name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
            )
            columns[name] = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(columns[name].lower())
        return {name: columns[name] for name in [*header_names, *required]}

    def text(self, columns: Mapping[str, str]) -> DataFrame:
        """Read the records as string columns plus ``_source_file``. ``columns`` maps header names to column names."""

        def select_columns(
            records_df: DataFrame, get_field: Callable[[str], Column], file: Column
        ) -> DataFrame:
            values = [
                self.dialect.value(get_field(name)).alias(column)
                for name, column in columns.items()
            ]
            return records_df.select(*values, file.alias(SOURCE_FILE))

        def read_plain_files(header: Header, files: list[str]) -> DataFrame:
            reader = self.spark.read.schema(
                ", ".join(
                    f"{quote_identifier(columns[name])} string" for name in header
                )
            )
            records_df = reader.options(
                recursiveFileLookup=True, **self.dialect.spark_options()
            ).csv(to_escaped_paths(files))
            null_string = F.lit(None).cast("string")
            file = records_df.metadataColumn("_metadata")["file_path"]
            return select_columns(
                records_df,
                lambda name: named(columns[name]) if name in header else null_string,
                file,
            )

        def get_record_field(name: str) -> Column:
            return F.get("fields", F.array_position("header", name).cast("int") - 1)

        files_by_header = defaultdict(list)
        for file, header in self.plain.items():
            files_by_header[header].append(file)
        dfs = [
            read_plain_files(header, files) for header, files in files_by_header.items()
        ]
        if self.parts is not None:
            records_df = self.parts.filter("problem IS NULL").select(
                "file", "header", F.explode("records").alias("fields")
            )
            dfs.append(
                select_columns(
                    records_df.filter(F.size("fields") <= F.size("header")),
                    get_record_field,
                    F.col("file"),
                )
            )
        schema = ", ".join(
            f"{quote_identifier(column)} string"
            for column in [*columns.values(), SOURCE_FILE]
        )
        return union_all(dfs or [literal_rows(self.spark, [], schema)])


def land_csv(df: DataFrame, path: str, dialect: CsvDialect = CsvDialect()) -> None:
    """Overwrite the directory ``path`` with ``df`` as CSV, one file per task."""
    writer = transform_string_columns(df, dialect.encodable).write.mode("overwrite")
    writer.options(lineSep="\n", **dialect.spark_options()).csv(path)


def open_files(
    spark: SparkSession, paths: str | Sequence[str], dialect: CsvDialect = CsvDialect()
) -> CsvFiles:
    """Scan the lines of the files at or under ``paths`` for headers and parse errors.

    UTF-16 and UTF-32 files are not splittable on line feeds, so each is read by a single task and must be under 2 GB.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return CsvFiles(spark, dialect, [], {}, None)
    lines_df = read_lines(spark, paths, dialect)
    headers = dict(plain_headers(lines_df, dialect).collect())
    plain_files = {
        file: tuple(header) for file, header in sorted(headers.items()) if header
    }
    empty_files = sorted(
        {re.sub(r"\A(\w+):///", r"\1:/", file) for file in lines_df.inputFiles()}
        - headers.keys()
    )
    header_stats = [HeaderStats(header, 1, 0) for header in plain_files.values()] + [
        HeaderStats(None, len(empty_files), 0)
    ]
    fallback_files = sorted(headers.keys() - plain_files.keys())
    if not fallback_files:
        return CsvFiles(spark, dialect, header_stats, plain_files, None, empty_files)
    parts_df = with_overlong_records(
        split_into_parts(
            read_lines(spark, to_escaped_paths(fallback_files), dialect), dialect
        )
    )
    return CsvFiles(
        spark,
        dialect,
        header_stats + _collect_header_stats(parts_df),
        plain_files,
        parts_df,
        empty_files,
    )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    dialect: CsvDialect = CsvDialect(),
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the CSV files at ``paths``. Raise on unreadable files; drop overlong records with a warning.

    ``types`` sets explicit SQL types for some columns, e.g. to preserve leading zeros; values that fail the cast
    become null. The remaining types are inferred from all values, which requires an extra pass.
    """
    files = open_files(spark, paths, dialect)
    if not files.headers:
        raise ValueError(f"Found no header in {paths}")
    if files.unreadable_files:
        file, problem, _ = files.left_out().dropna(subset="problem").first()
        raise ValueError(
            f"{files.unreadable_files} files are unreadable, such as {file}: {problem}"
        )
    if files.overlong_records:
        log.warning("Left out %d overlong records of %s", files.overlong_records, paths)
    columns = files.column_names()
    raw_df = files.text(columns).drop(SOURCE_FILE)
    explicit_types = {
        columns[name]: data_type
        for name, data_type in (types or {}).items()
        if name in columns
    }
    inferred_types = infer_types(
        raw_df, [column for column in raw_df.columns if column not in explicit_types]
    )
    return cast_columns(raw_df, explicit_types | inferred_types, dialect.parsers)


def to_escaped_paths(file_uris: Sequence[str]) -> list[str]:
    """Convert file URIs listed by Spark to glob-escaped paths that match exactly those files."""
    return [escape_glob(unquote(uri)) for uri in file_uris]


def with_overlong_records(parts_df: DataFrame) -> DataFrame:
    """Replace each part's ``widths`` with an ``overlong_records`` count, which is null for unreadable files."""
    overlong_count = F.array_size(
        F.filter("widths", lambda field_count: field_count > F.size("header"))
    )
    return parts_df.withColumn(
        "overlong_records", F.when(F.col("problem").isNull(), overlong_count)
    ).drop("widths")


def _aggregate_by_file(parts_df: DataFrame) -> DataFrame:
    header = F.when(F.col("problem").isNull(), F.col("header")).alias("header")
    return parts_df.groupBy("file", "problem", header).agg(
        F.sum("overlong_records").alias("overlong_records")
    )


def _collect_header_stats(parts_df: DataFrame) -> list[HeaderStats]:
    totals_df = (
        _aggregate_by_file(parts_df)
        .groupBy("header")
        .agg(F.count("*"), F.zeroifnull(F.sum("overlong_records")))
    )
    return [
        HeaderStats(header and tuple(header), file_count, overlong_count)
        for header, file_count, overlong_count in totals_df.collect()
    ]
