"""Row-level transformations for the raw, bronze and silver layers. None of them triggers a shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.columns import all_of, named
from lakesmelt.functions.numbers import parse_integer, parse_number, parse_whole_part
from lakesmelt.functions.text import MISSING_VALUE_MARKERS, missing_to_null
from lakesmelt.functions.times import parse_compact_time, parse_iso_date

LINEAGE_COLUMNS = INGESTED_AT, SOURCE_FILE = "_ingested_at", "_source_file"

TEXT_PARSERS: dict[str, Callable[[Column], Column]] = {
    "int": parse_whole_part,
    "bigint": parse_integer,
    "double": parse_number,
    "date": parse_iso_date,
}


def add_audit_timestamp(
    df: DataFrame, column: str, timestamp: Column | None = None
) -> DataFrame:
    """Add an audit ``column`` with the same timestamp for all rows, defaulting to the load time."""
    return df.withColumn(
        column, F.current_timestamp() if timestamp is None else timestamp
    )


def add_lineage(
    df: DataFrame, source: str | Column, timestamp: Column | None = None
) -> DataFrame:
    """Add ingestion time and source file columns. ``source`` is a constant label or a per-row expression."""
    lineage_df = add_audit_timestamp(df, INGESTED_AT, timestamp).withColumn(
        SOURCE_FILE, F.lit(source)
    )
    return lineage_df.select(
        *[named(name) for name in df.columns if name not in LINEAGE_COLUMNS],
        *LINEAGE_COLUMNS,
    )


def transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to every string column."""
    return df.withColumns(
        {name: transform(named(name)) for name, dtype in df.dtypes if dtype == "string"}
    )


def nullify_missing(
    df: DataFrame, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Replace missing-value ``markers`` with null in every string column."""
    return transform_string_columns(df, lambda column: missing_to_null(column, markers))


def drop_null_keys(
    df: DataFrame, keys: Sequence[str], missing_markers: Sequence[str] = ()
) -> DataFrame:
    """Drop rows where any key is null, NaN or one of ``missing_markers``.

    Unlike ``dropna``, this predicate can be pushed down to a Parquet scan.
    """
    dtypes = dict(df.dtypes)
    conditions = [named(key).isNotNull() for key in keys]
    conditions += [
        ~F.isnan(named(key)) for key in keys if dtypes[key] in ("float", "double")
    ]
    conditions += [
        named(key) != marker
        for key in keys
        if dtypes[key] == "string"
        for marker in missing_markers
    ]
    return df.filter(all_of(conditions))


def cast_columns(
    df: DataFrame,
    target_types: Mapping[str, str],
    parsers: Mapping[str, Callable[[Column], Column]] = TEXT_PARSERS,
) -> DataFrame:
    """Cast columns to the SQL ``target_types``. Strings are parsed strictly, and invalid values become null."""
    dtypes = dict(df.dtypes)

    def cast_column(name: str, dtype: str) -> Column:
        if dtypes[name] == "string" and dtype in parsers:
            return parsers[dtype](named(name))
        return named(name).try_cast(dtype)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in target_types.items()}
    )


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN values with per-column defaults."""
    return df.fillna(dict(defaults))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns by exact name. Raises if any is missing, since that means the source schema has changed."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise KeyError(f"Cannot drop absent columns: {', '.join(missing_columns)}")
    return df.select(*[named(name) for name in df.columns if name not in columns])


def add_date_parts(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_year`` and ``<prefix>_month`` from a date or ``yyyy-MM-dd`` string column."""
    date = (
        parse_iso_date(named(column))
        if dict(df.dtypes)[column] == "string"
        else named(column)
    )
    return df.withColumns(
        {f"{prefix}_year": F.year(date), f"{prefix}_month": F.month(date)}
    )


def parse_time_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Replace the ``yyyyMMddHHmm`` string ``source`` with a timezone-naive timestamp ``target``, placed last.

    Uses a single projection because Spark is case-insensitive: adding ``date`` and dropping ``Date`` would drop both.
    """
    other_columns = [named(name) for name in df.columns if name != source]
    return df.select(*other_columns, parse_compact_time(named(source)).alias(target))
