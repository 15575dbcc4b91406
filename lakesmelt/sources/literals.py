"""Build literal columns and small DataFrames from driver-side values, such as log entries or model centroids."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def literal_value(value: object, data_type: str | DataType) -> Column:
    """Build a literal of ``data_type`` from nested lists and dicts, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(
        F.lit(json.dumps(value, default=lambda dt: dt.isoformat())), data_type
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from ``rows``. Unlike ``createDataFrame``, this starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_value(records, ArrayType(struct_type)))
    )
