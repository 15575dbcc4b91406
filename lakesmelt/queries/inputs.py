"""Readers for a data directory, which holds one ``<name>.parquet`` file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.session import read_in_small_splits
from lakesmelt.sources.datasets import SCHEMAS
from lakesmelt.sources.forecast_names import FeedNamingScheme

# Naming schemes for all forecast files in a data directory and for the subset expected every day.
FEED = FeedNamingScheme("locfc.demo")
DAILY_ISSUE = FeedNamingScheme(FEED.prefix, "1000")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from the data directory."""

    def read(session: SparkSession) -> DataFrame:
        return session.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

    return (
        FEED.declare(read_in_small_splits(spark, read))
        if name == "raw_forecasts"
        else read(spark)
    )


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the tables ``names`` from the data directory, in the given order."""
    return [read_dataset(spark, data_dir, name) for name in names]
