"""Context managers to temporarily override Spark settings and inspect the DataFrames a job writes."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def watching_writes(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``inspect`` on each DataFrame passed to a writer or ``spark.sql`` in the block, before it is written."""
    original_init = DataFrameWriter.__init__
    original_sql = SparkSession.sql

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        inspect(df)
        original_init(writer, df)

    def patched_sql(spark: SparkSession, *args, **kwargs) -> DataFrame:
        for value in kwargs.values():
            if isinstance(value, DataFrame):
                inspect(value)
        return original_sql(spark, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", patched_init)
        patch.setattr(SparkSession, "sql", patched_sql)
        yield
