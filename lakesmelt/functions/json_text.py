"""Strict parsing of JSON objects.

``from_json`` alone is too permissive for validation: it ignores trailing text, coerces any value to a string
if the schema asks for one, and keeps duplicate map keys. These functions handle those cases.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakesmelt.functions.columns import let

_SPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_ENTRY = rf'"{_STRING_BODY}"{_SPACE}:{_SPACE}{_NUMBER}{_SPACE}'
_OBJECT_OF_NUMBERS = (
    rf"\A{_SPACE}\{{{_SPACE}(?:{_ENTRY}(?:,{_SPACE}{_ENTRY})*+)?+\}}{_SPACE}\z"
)

_STRING_TAG = "s"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_number_entries(text: Column) -> Column:
    """Parse a JSON object of finite numbers into ``(key, value)`` entries. Return null for any other input.

    Duplicate keys keep their last value.
    """
    entries = F.map_entries(F.from_json(text, "map<string, double>"))
    return F.when(text.rlike(_OBJECT_OF_NUMBERS), let(entries, _deduplicate_if_finite))


def _deduplicate_if_finite(entries: Column) -> Column:
    all_finite = F.forall(entries, lambda entry: F.abs(entry["value"]) < math.inf)
    has_unique_keys = F.size(F.array_distinct(entries["key"])) == F.size(entries)
    return F.when(
        all_finite, F.when(has_unique_keys, entries).otherwise(_last_per_key(entries))
    )


def _last_per_key(entries: Column) -> Column:
    def add_sort_key(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("index"), entry.alias("entry")
        )

    def deduplicate_sorted(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda item, i: ~item["key"].eqNullSafe(
                F.get(sorted_entries, i + 1)["key"]
            ),
        )

    return let(F.sort_array(F.transform(entries, add_sort_key)), deduplicate_sorted)[
        "entry"
    ]


def sum_of_values(entries: Column) -> Column:
    """Sum the values of ``entries``. Return 0 for an empty array and null for null input."""
    return F.aggregate(entries, F.lit(0.0), lambda total, entry: total + entry["value"])


def parse_string_fields(text: Column, schema: StructType) -> Column:
    """Strictly parse a JSON object with a ``schema`` of strings and structs. Return null for invalid input.

    Fields that are missing or have a different JSON type are null. Duplicate fields keep their last value.

    Every string is tagged before parsing to distinguish ``"7"`` from ``7``. An untagged sentinel field is
    inserted before the final brace: the parser only reaches it if that brace closes the top-level object.
    """
    tagged = F.regexp_replace(text, rf'"({_STRING_BODY}"?)', f'"{_STRING_TAG}$1')
    with_sentinel = F.regexp_replace(tagged, rf"\}}{_SPACE}\z", ',"closed":true}')
    parsed = F.from_json(
        with_sentinel,
        _tag_schema(schema).add("closed", "boolean").add("corrupt", "string"),
        _STRICT_JSON_OPTIONS,
    )
    is_empty_object = text.rlike(rf"\A{_SPACE}\{{{_SPACE}\}}{_SPACE}\z")
    return let(
        parsed,
        lambda row: F.when(
            row["closed"] & row["corrupt"].isNull() | is_empty_object,
            _untag_fields(row, schema),
        ),
    )


def _tag_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(_STRING_TAG + name, StringType()) for name in schema.names]
    )


def _untag_fields(row: Column, schema: StructType) -> Column:
    def untag_field(field: StructField) -> Column:
        raw = row[_STRING_TAG + field.name]
        if isinstance(field.dataType, StructType):
            nested = F.from_json(raw, _tag_schema(field.dataType))
            return F.when(
                raw.startswith("{"),
                let(nested, lambda inner: _untag_fields(inner, field.dataType)),
            )
        return F.when(
            raw.startswith(_STRING_TAG), F.substr(raw, F.lit(len(_STRING_TAG) + 1))
        )

    return F.struct(*[untag_field(field).alias(field.name) for field in schema])
