"""Shared helpers for operators on document DataFrames, which have an integer ``doc_id`` and a ``text`` column.

Both columns are nullable, and ids need not be unique. Columns added by an operator replace any with the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.operators.joins import lookup_join


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_name = unique_column_name(df, "_result")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def document_key() -> Column:
    """Build a 20-byte join key from id and text that distinguishes documents even with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(
        F.sha1(F.concat_ws(":", doc_id, F.xxhash64("text"), F.crc32("text")))
    )


def join_findings(documents: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``findings`` to documents on ``key``, returning the result and the name of its ``finding`` column.

    If their measured size is small enough, the findings are broadcast to avoid shuffling document text.
    """
    key_col = unique_column_name(documents, "_key")
    finding_col = unique_column_name(documents, "_finding")
    findings = findings.select(
        F.col("key").alias(key_col), F.col("finding").alias(finding_col)
    )
    return (
        lookup_join(
            documents.withColumn(key_col, document_key()), findings, [key_col]
        ).drop(key_col),
        finding_col,
    )
