"""Sorting, ranking and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(columns: Sequence[str], *, nulls_last: bool = False) -> list[Column]:
    """Return ascending sort expressions for ``columns``."""
    return [
        F.asc_nulls_last(name) if nulls_last else F.asc_nulls_first(name)
        for name in columns
    ]


def sort_rows(
    df: DataFrame, columns: Sequence[str], *, nulls_last: bool = False
) -> DataFrame:
    """Sort ``df`` by ``columns`` in ascending order."""
    return df.orderBy(*ascending(columns, nulls_last=nulls_last))


def preview_rows(
    df: DataFrame, order_by: Sequence[str] | None = None, count: int = 20
) -> DataFrame:
    """Return the first ``count`` rows with their ``position``, with nulls last and by default sorted by all columns.

    Each task keeps only its own top rows, which avoids a global sort.
    """
    sort_order = ascending(order_by or df.columns, nulls_last=True)
    position = F.row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(count).select(position.alias("position"), "*")


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    Partial aggregation runs before the shuffle, so even a heavily skewed key
    contributes only one row per task.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key with their ``position``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)
