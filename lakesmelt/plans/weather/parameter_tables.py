"""Per-parameter bronze and silver forecast tables whose schemas evolve with the source files."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.operators.cleaning import (
    LINEAGE_COLUMNS,
    drop_columns,
    parse_time_column,
)
from lakesmelt.plans.imports import (
    ImportReport,
    ImportRules,
    NothingToLoad,
    import_files,
    layer_table_name,
)
from lakesmelt.session import run_concurrently
from lakesmelt.sources.csv_files import CsvFiles, Header
from lakesmelt.sources.forecast_files import LEADING_TYPES
from lakesmelt.sources.literals import literal_value
from lakesmelt.tables.catalog import create_namespace
from lakesmelt.tables.table import Table, TableReport
from lakesmelt.workspace import collect_names

log = logging.getLogger(__name__)

# Additional columns that may look numeric but hold codes.
_TEXT_COLUMNS = {"quality": "string"}


@dataclass(frozen=True)
class ParameterRefreshResult:
    """Per-parameter reports of a refresh. ``left_out`` has a row for each file that was not fully loaded."""

    bronze: dict[str, ImportReport]
    silver: dict[str, TableReport]
    left_out: DataFrame


def refresh_parameter_tables(
    files: CsvFiles,
    catalogue: DataFrame,
    namespace: str,
    types: Mapping[str, str] | None = None,
    *,
    allow_empty: bool = False,
) -> ParameterRefreshResult:
    """Recreate the tables of each parameter found in ``files``, leaving other parameters' tables unchanged.

    A file may have any name. Its header must start with the point keys, ``Date`` and a parameter from the first
    column of the ``catalogue``, or it is skipped and reported as ``other_header``. See ``ImportRules`` for
    ``types`` and ``allow_empty``.
    """
    param_code = catalogue[0].cast("string")
    header_params = {
        parameter
        for header in files.headers
        if (parameter := _parameter_from_header(header))
    }
    parameters = sorted(
        collect_names(
            catalogue.filter(param_code.isin(header_params))
            .select(param_code)
            .distinct()
        )
    )
    if not parameters and not allow_empty:
        raise NothingToLoad(
            f"Found no forecast file of a known parameter for {namespace}"
        )

    def refresh_parameter(parameter: str) -> tuple[ImportReport, TableReport]:
        param_files = files.only(
            lambda header: _parameter_from_header(header) == parameter
        )
        col_types = {
            **_TEXT_COLUMNS,
            parameter: "double",
            **LEADING_TYPES,
            **(types or {}),
            "Date": "string",
        }
        col_types = {
            name: col_types[name]
            for name in ["Date", *param_files.column_names()]
            if name in col_types
        }
        bronze, silver = (
            Table(files.spark, f"{namespace}.{layer_table_name(layer, parameter)}")
            for layer in ("bronze", "silver")
        )
        report = import_files(
            param_files,
            bronze,
            ImportRules(col_types, drop_if_exists=True, allow_empty=allow_empty),
        )
        return report, silver.replace(
            parse_time_column(
                drop_columns(bronze.read(), LINEAGE_COLUMNS), "Date", "date"
            )
        )

    create_namespace(files.spark, namespace)
    reports = dict(
        zip(
            parameters,
            run_concurrently(files.spark, refresh_parameter, parameters),
            strict=True,
        )
    )
    skipped_count = sum(
        stats.files
        for stats in files.tallies
        if _parameter_from_header(stats.header or ()) not in parameters
    )
    if skipped_count:
        log.warning(
            "%s: left out %d files that are unreadable or have another header",
            namespace,
            skipped_count,
        )
    return ParameterRefreshResult(
        {parameter: bronze_report for parameter, (bronze_report, _) in reports.items()},
        {parameter: silver_report for parameter, (_, silver_report) in reports.items()},
        _find_load_errors(files, parameters),
    )


def _parameter_from_header(header: Header) -> str | None:
    *leading_cols, parameter = header[: len(LEADING_TYPES) + 1] or (None,)
    return parameter if leading_cols == list(LEADING_TYPES) else None


def _find_load_errors(files: CsvFiles, parameters: list[str]) -> DataFrame:
    valid_prefixes = literal_value(
        [[*LEADING_TYPES, parameter] for parameter in parameters],
        "array<array<string>>",
    )
    has_valid_header = F.array_contains(
        valid_prefixes, F.slice("header", 1, len(LEADING_TYPES) + 1)
    )
    status_df = files.listing().withColumn(
        "problem", F.coalesce("problem", F.when(~has_valid_header, "other_header"))
    )
    return status_df.filter("problem IS NOT NULL OR overlong_records > 0").drop(
        "header"
    )
