"""Schema enforcement for writes to existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmelt.functions.columns import named

# Maps each type to the types it can be widened to without loss.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


class SchemaMismatchError(ValueError):
    """Raised when data is incompatible with a table's schema. ``columns`` maps each offending column to the reason."""

    def __init__(self, table: str, columns: dict[str, str]):
        details = "; ".join(f"{name} {reason}" for name, reason in columns.items())
        super().__init__(f"The rows do not fit {table}: {details}")
        self.columns = columns


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Reorder and cast the columns of ``df`` to ``schema``, matching by name and filling missing columns with null.

    Raises ``SchemaMismatchError`` for extra columns and for types that cannot be safely widened.
    """
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    source_types = dict(df.dtypes)
    mismatches = {}
    for name, dtype in source_types.items():
        if name not in target_types:
            mismatches[name] = "is not in the table"
        elif dtype != "void" and target_types[name] not in (
            dtype,
            *_WIDER_TYPES.get(dtype, ()),
        ):
            mismatches[name] = f"is {dtype} but stored as {target_types[name]}"
    if mismatches:
        raise SchemaMismatchError(table, mismatches)

    columns = []
    for field in schema:
        value = named(field.name) if field.name in source_types else F.lit(None)
        columns.append(
            value.cast(field.dataType).alias(field.name, metadata=field.metadata)
        )
    return df.select(*columns)
