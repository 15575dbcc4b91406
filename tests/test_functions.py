"""Tests comparing column functions with Python's own parsers. All malformed inputs are synthetic."""

import json
import math
import struct
from datetime import UTC, datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmelt.functions import json_text, numbers, text, times, wkb
from tests import plain_csv as plain
from tests.awkward_data import PAYLOADS


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def generate_mutations(seeds, fragments, count):
    """Return the seed strings plus `count` variants, each made by applying one or two random edits to a seed."""
    rng = Random(3)
    samples = list(seeds)
    for _ in range(count):
        mutated = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:index]
                + rng.choice(["", *fragments])
                + mutated[index + rng.randrange(2) :]
            )
        samples.append(mutated)
    return samples


def parse_strict_json(payload):
    """Parse JSON, representing each object as a tuple of key-value pairs. Return None for invalid JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            payload,
            parse_constant=reject_constant,
            parse_int=float,
            object_pairs_hook=tuple,
        )
    except ValueError:
        return None


JSON_FRAGMENTS = [
    *"{}[]\":,\\ \n\t'01.-+eas",
    "null",
    "true",
    "NaN",
    '"a":1,',
    ',"a":"z"',
    "\\u0061",
    "/**/",
    "\x0b",
]


def test_numbers_are_parsed_strictly(apply):
    seeds = [
        "0",
        "-12.5",
        " 1.5e3 ",
        "+.5",
        "9223372036854775807",
        "-2147483648.9",
        "1e308",
        "0x1p3",
        "NaN",
    ]
    inputs = generate_mutations(seeds, [*"0189.eE+- \t\ndf,٣"], 2000)
    assert apply(numbers.parse_number, inputs) == list(map(plain.number, inputs))
    assert apply(numbers.parse_integer, inputs) == list(map(plain.integer, inputs))
    truncated = [
        None if value is None else math.trunc(value)
        for value in map(plain.number, inputs)
    ]
    assert apply(numbers.parse_whole_part, inputs) == [
        value if value is not None and -(2**31) <= value < 2**31 else None
        for value in truncated
    ]


def test_dates_and_times_are_parsed_strictly(apply):
    compact = generate_mutations(
        ["202603290230", "202402292359", "000101010000", "158210100000"],
        [*"0123469 \n-"],
        2000,
    )
    assert apply(times.parse_compact_time, compact) == list(
        map(plain.compact_time, compact)
    )
    dates = generate_mutations(
        ["2024-02-29", "0001-01-01", "1900-02-28"], [*"01239 T-"], 1000
    )
    assert apply(times.parse_iso_date, dates) == list(map(plain.iso_date, dates))


@settings(max_examples=5, deadline=None, database=None)
@given(moments=st.lists(st.datetimes(), min_size=30))
def test_event_timestamps_round_trip(apply, moments):
    moments = [*moments, datetime(2026, 3, 29, 2, 30)]
    formatted = apply(times.format_iso_utc, moments, "timestamp_ntz")
    assert formatted == [
        timestamp.replace(tzinfo=UTC).isoformat() for timestamp in moments
    ]
    assert apply(times.parse_offset_time, formatted) == moments


def test_offsets_are_converted_to_utc(apply):
    inputs = [
        f"2026-03-29T02:30:00{offset}"
        for offset in ("Z", "+02:00", "-00:30", "+24:00", "+0200", "z", "")
    ]
    expected = [datetime(2026, 3, 29, *time) for time in ((2, 30), (0, 30), (3, 0))]
    assert apply(times.parse_offset_time, inputs) == [*expected, None, None, None, None]


def test_amounts_have_two_decimals_and_no_negative_zero(apply):
    amounts = [1236.7, -0.004, -0.0, -0.006, 1234567.891, None]
    assert apply(numbers.format_amount, amounts, "double") == [
        "1236.70",
        "0.00",
        "0.00",
        "-0.01",
        "1234567.89",
        None,
    ]


def test_normalise_text_preserves_tabs(apply):
    assert apply(text.normalise_text, ["  ÄB ", "\tA", "  ", None]) == [
        "äb",
        "\ta",
        "",
        None,
    ]


def test_wkb_point_encoding_and_decoding_are_bit_exact(apply):
    rng = Random(5)
    powers = [
        sign * 2.0**exponent for exponent in range(-1074, 1024) for sign in (1, -1)
    ]
    values = [0.0, -0.0, *powers, *(math.nextafter(power, 0) for power in powers)]
    values += [
        *filter(math.isfinite, struct.unpack("<2000d", rng.randbytes(16_000))),
        math.nextafter(math.inf, 0),
    ]
    encoded = [struct.pack("<BIdd", 1, 1, value, 1_200_000.0) for value in values]
    assert (
        apply(lambda x: wkb.encode_point(x, F.lit(1_200_000.0)), values, "double")
        == encoded
    )

    big_endian = [struct.pack(">BIdd", 0, 1, value, 1_200_000.0) for value in values]
    decoded = apply(
        lambda point: wkb.bits_to_double(wkb.coordinate_bits(point)[0]),
        encoded + big_endian,
        "binary",
    )
    assert list(map(float.hex, decoded)) == list(map(float.hex, values * 2))


def test_number_entries_match_strict_json_parser(apply):
    def parse_expected(payload):
        entries = parse_strict_json(payload)
        is_valid = isinstance(entries, tuple) and all(
            type(v) is float and math.isfinite(v) for _, v in entries
        )
        return sorted(dict(entries).items()) if is_valid else None

    large_payload = (
        "{" + ",".join(f'"{number % 4000}": {number}' for number in range(5000)) + "}"
    )
    inputs = [
        *generate_mutations(
            [payload for payload in PAYLOADS if payload], JSON_FRAGMENTS, 4000
        ),
        large_payload,
    ]
    parsed = apply(json_text.parse_number_entries, inputs)
    actual = [
        entries and sorted((entry["key"], entry["value"]) for entry in entries)
        for entries in parsed
    ]
    assert actual == list(map(parse_expected, inputs))


def test_string_fields_match_strict_json_parser(apply):
    def get_string(entries, name):
        value = dict(entries).get(name)
        return value if isinstance(value, str) else None

    def parse_expected(payload):
        entries = parse_strict_json(payload)
        if not isinstance(entries, tuple):
            return None
        inner = dict(entries).get("t")
        return {
            "a": get_string(entries, "a"),
            "t": {"a": get_string(inner, "a")} if isinstance(inner, tuple) else None,
        }

    seeds = [
        '{"a": "x\\"é", "t": {"a": "1", "a": ""}}',
        '{"a": 7, "t": "{}", "u": [1.5, {"closed": "}"}]} ',
        "{}",
    ]
    inputs = generate_mutations(seeds, JSON_FRAGMENTS, 6000)
    schema = StructType.fromDDL("a string, t struct<a: string>")
    actual = apply(lambda column: json_text.parse_string_fields(column, schema), inputs)
    assert [
        (payload, row)
        for payload, row in zip(inputs, actual, strict=True)
        if row != parse_expected(payload)
    ] == []
