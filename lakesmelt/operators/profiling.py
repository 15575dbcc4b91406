"""Column-level data profiling."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.columns import named


def profile_columns(df: DataFrame, *, count_distinct: bool = True) -> DataFrame:
    """Return one row per column with its data type and exact row, null and distinct counts, using a single scan.

    Only the distinct counts shuffle column values. They are null if ``count_distinct`` is false.
    """
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(named(name))).alias("null_count"),
            (
                F.count_distinct(named(name))
                if count_distinct
                else F.lit(None).cast("bigint")
            ).alias("distinct_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the combined column profiles of ``tables``, labelled by ``table_name``."""
    profiles = [
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
