"""Normalise JSON chat records into canonical turns, detecting each record's layout from its schema fingerprint.

A record's schema is the set of its leaf paths, such as ``messages[].role``, and its fingerprint is a hash of those
paths. Each fingerprint maps to a layout that declares where to find the turns. The conversion uses Spark
expressions generated from these declarations, so adding a layout requires no new conversion code.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from lakesmelt.functions.columns import let, named
from lakesmelt.llm.documents import with_struct_fields
from lakesmelt.llm.kernels import apply_kernel

_LAYOUT_MATCH_TYPE = pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
_FINGERPRINT_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class Turn:
    """A single ``role`` turn whose text is the non-empty values at ``paths``, separated by blank lines.

    The first path is required unless the turn is ``optional``. An optional turn is omitted if that path is null.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required(self) -> tuple[str, ...]:
        return () if self.optional else self.paths[:1]

    def turns(self, record: Column) -> Column:
        values = [_get_nested_field(record, path) for path in self.paths]
        text = F.concat_ws("\n\n", *(F.when(value != "", value) for value in values))
        is_omitted = values[0].isNull() & F.lit(self.optional)
        return F.when(is_omitted, F.array()).otherwise(
            F.array(_make_turn(F.lit(self.role), text))
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at ``path``. ``roles`` maps source role names to canonical ones."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def required(self) -> tuple[str, ...]:
        return self.paths

    def turns(self, record: Column) -> Column:
        role_map = F.create_map(
            *map(F.lit, chain.from_iterable(self.roles.items()))
        ).cast("map<string,string>")

        def to_turn(element: Column) -> Column:
            role = _get_nested_field(element, self.role)
            return _make_turn(
                F.coalesce(F.try_element_at(role_map, role), role),
                F.concat_ws("", _get_nested_field(element, self.text)),
            )

        return F.transform(_get_nested_field(record, self.path), to_turn)


@dataclass(frozen=True)
class Layout:
    """A named conversation format, defined by the ordered ``parts`` that supply its turns."""

    name: str
    parts: tuple[Turn | TurnList, ...]

    def paths(self) -> list[str]:
        """Return all paths that this layout reads."""
        return [path for part in self.parts for path in part.paths]

    def required(self) -> set[str]:
        """Return the paths that a record must have to match this layout."""
        return {path for part in self.parts for path in part.required()}

    def turns(self, text: Column) -> Column:
        """Parse the JSON ``text`` into canonical turns."""
        record = F.from_json(
            text, _schema_from_paths([path.split(".") for path in self.paths()])
        )
        return let(
            record,
            lambda parsed: F.concat(*(part.turns(parsed) for part in self.parts)),
        )


_SYSTEM = Turn("system", ("system",), optional=True)

LAYOUTS = (
    Layout("messages", (_SYSTEM, TurnList("messages", "role", "content"))),
    Layout("message_parts", (_SYSTEM, TurnList("messages", "role", "content[].text"))),
    Layout(
        "speakers",
        (
            _SYSTEM,
            TurnList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "completion",
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "response",
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("response",))),
    ),
    Layout(
        "question",
        (
            _SYSTEM,
            Turn("user", ("question", "context")),
            Turn("assistant", ("answer",)),
        ),
    ),
)


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, column: str = "record"
) -> DataFrame:
    """Add the schema ``fingerprint``, detected ``layout`` and canonical ``turns`` of the JSON in ``column``.

    Each turn has a ``role`` and a ``text``, with nulls replaced by empty strings. If several layouts match, the one
    with the most required paths is used, with ties broken by order in ``layouts``. Extra fields are allowed.

    Rows are converted independently and never dropped. A record that matches no layout gets a null layout and turns
    but keeps its fingerprint, so unknown schemas can be counted. If a record is null or not a JSON object, all three
    columns are null. Existing columns with these names are replaced. Empty input yields empty output.
    """
    by_specificity = sorted(layouts, key=lambda layout: -len(layout.required()))
    detector = _LayoutDetector(
        [(layout.name, layout.required(), layout.paths()) for layout in by_specificity]
    )
    detected = apply_kernel(
        records.sparkSession,
        detector,
        named(column),
        "fingerprint string, layout string",
    )
    cases = (
        F.when(detected["layout"] == layout.name, layout.turns(named(column)))
        for layout in layouts
    )
    return with_struct_fields(records, detected.withField("turns", F.coalesce(*cases)))


def collect_turns(df: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into canonical ``turns`` per ``conv_id`` and ``part``.

    Long conversations are split into parts so that no task has to collect a whole one. A null role or text is treated
    as empty, null ids form one conversation, and null turn numbers sort first. Rows with duplicate turn numbers are
    all kept, ordered by role and text. Other columns are ignored.
    """
    numbered_turn = F.struct(
        "turn", _make_turn(F.col("role"), F.coalesce("text", F.lit(""))).alias("said")
    )
    grouped = df.groupBy(
        "conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")
    )
    return grouped.agg(
        F.sort_array(F.collect_list(numbered_turn))["said"].alias("turns")
    )


def field_paths(record: dict) -> set[str]:
    """Return the paths of all scalar values in ``record``, skipping null array elements."""
    paths, stack = set(), list(record.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += ((f"{path}.{name}", child) for name, child in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", child) for child in value if child is not None)
        else:
            paths.add(path)
    return paths


class _LayoutDetector:
    """Fingerprints each record's schema and detects its layout, caching the result by fingerprint."""

    def __init__(self, layout_specs: Sequence[tuple[str, set[str], list[str]]]) -> None:
        self._demands = layout_specs
        self._layouts: dict[str, str | None] = {}

    def __call__(self, records: pa.Array) -> pa.StructArray:
        if len(self._layouts) > _FINGERPRINT_CACHE_SIZE:
            self._layouts.clear()
        return pa.array(
            map(
                self._choose, records.cast(pa.large_binary()).fill_null(b"").to_pylist()
            ),
            _LAYOUT_MATCH_TYPE,
        )

    def _choose(self, text: bytes) -> tuple[str | None, str | None]:
        try:
            record = json.loads(text)
        except (ValueError, RecursionError):
            return None, None
        if not isinstance(record, dict):
            return None, None
        paths = field_paths(record)
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self._layouts:
            self._layouts[fingerprint] = next(self._fitting(paths), None)
        return fingerprint, self._layouts[fingerprint]

    def _fitting(self, paths: set[str]) -> Iterator[str]:
        """Yield the names of layouts whose required paths are present and whose read paths have no type conflicts."""
        for name, required, read_paths in self._demands:
            if required <= paths and not any(
                _paths_conflict(path, other) for path in paths for other in read_paths
            ):
                yield name


def _paths_conflict(left: str, right: str) -> bool:
    """Return whether one path treats a field as a scalar while the other treats it as an object or array."""
    shorter, longer = sorted((left, right), key=len)
    return longer.startswith((f"{shorter}.", f"{shorter}[]"))


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), text.alias("text"))


def _get_nested_field(record: Column, path: str) -> Column:
    return reduce(
        lambda value, name: value[name.removesuffix("[]")], path.split("."), record
    )


def _schema_from_paths(paths: list[list[str]]) -> DataType:
    """Build a schema with a string field at each of ``paths``, given as lists of path segments."""
    if not all(paths):
        return StringType()
    fields = []
    for segment in dict.fromkeys(path[0] for path in paths):
        child = _schema_from_paths([path[1:] for path in paths if path[0] == segment])
        fields.append(
            StructField(
                segment.removesuffix("[]"),
                ArrayType(child) if segment.endswith("[]") else child,
            )
        )
    return StructType(fields)
