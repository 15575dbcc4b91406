"""A small dataset of edge-case rows.

All names, addresses, messages and files here are synthetic test data, and many are deliberately corrupted.
"""

import json
import math
import struct
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
FEBRUARY = datetime(2026, 2, 1)

NAMES = [
    "Ona Brill",
    'Tam "T" Oake',
    "Vell, Ida",
    "a\nb",
    "c\r\nd",
    "e\\",
    " ",
    "",
    None,
    "NA",
    "雲岬 😀",
    "#1;2",
]
EMAILS = [
    "a@x.test",
    " A@X.test ",
    "b@x.test",
    "É@x.test",
    "\tb@x.test",
    "no sign",
    "   ",
    "",
    None,
]
AGES = [
    "30",
    "30.7",
    "-1",
    " 47 ",
    "1e2",
    "2147483647.9",
    "2147483648",
    "unknown",
    "12d",
    "",
    None,
]
COUNTRIES = ["CH", "CH", "CH", "ch", " CH", "NA", "01", "a/b", "", None]
REVENUES = [
    "10.5",
    "10.5",
    "-3",
    "1.5e3",
    " 7 ",
    ".5",
    "5.",
    "12,50",
    "$80",
    "NaN",
    "inf",
    "1e999",
    "7\n",
    "",
    None,
]
SIGNUPS = [
    "2023-01-31",
    "2024-01-01",
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "2023-1-5",
    "",
    None,
]

PAYLOADS = [
    '{"1": 1.25, "2": -3}',
    ' {"2":\n 2.5e2 , "3": 0}\n',
    '{"1": 1, "4": 2, "1": 7}',
    '{"\\u0031": 9, " 1": 1, "é": 2, "": 3}',
    '{"5": -0.001}',
    "{}",
    '{"1": null}',
    '{"1": "2"}',
    '{"1": "x", "1": 2}',
    '{"1": true}',
    '{"1": {"2": 3}}',
    '{"1": 1e999}',
    '{"1": NaN}',
    '{"1": 2} more',
    '{"1": 2',
    "{'1': 2}",
    '[{"1": 2}]',
    "3",
    "",
    None,
]


def write_data_folder(
    output_dir: Path, tables: Mapping[str, Sequence[tuple]], like: str
) -> str:
    """Write ``tables`` as Parquet, using the schemas of the same-named tables in the directory ``like``."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet").remove_metadata()
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    runs = _make_runs(rng)
    return {
        "raw_forecasts": _make_forecasts(rng),
        "raw_points": _make_points(),
        "forecast_parameters": _make_parameters(),
        "stored_places": _make_places(),
        "raw_customers": [_make_customer(rng) for _ in range(150)] + [(None,) * 7] * 2,
        "customer_updates": [
            (
                i,
                *_make_customer(rng),
                FEBRUARY + timedelta(days=rng.randrange(6), microseconds=1),
            )
            for i in range(120)
        ],
        "order_payloads": [
            (
                i,
                rng.choice([1, 1, 2, 3, 999, None]),
                FEBRUARY + timedelta(days=rng.randrange(26, 31)),
                payload,
            )
            for i, payload in enumerate(PAYLOADS * 3)
        ],
        "flow_runs": runs,
        "topic_messages": _make_messages(rng, runs),
        "csv_objects": _make_uploads(rng),
    }


def _make_customer(rng: Random) -> tuple:
    value_pools = (
        [*range(1, 25), -5, 2**40, None],
        NAMES,
        EMAILS,
        AGES,
        COUNTRIES,
        REVENUES,
        SIGNUPS,
    )
    return tuple(rng.choice(pool) for pool in value_pools)


def make_forecast_file_name(issued_at: datetime, parameter: str) -> str:
    return f"{issued_at:%Y%m%d}/locfc.demo.{issued_at:%Y%m%d%H%M}.{parameter}.csv"


def _make_forecasts(rng: Random) -> list[tuple]:
    rows = []

    def add_rows(
        point: tuple,
        valid_at: datetime,
        issued_at: datetime,
        parameter: str,
        values: Sequence,
    ) -> None:
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            landed_at = issued_at + timedelta(
                seconds=rng.choice([-0.5, 600, 600, 3600, 3600.5, 57_600, 200_000])
            )
            rows.append(
                (
                    *point,
                    f"{valid_at:%Y%m%d%H%M}",
                    rng.choice(values),
                    make_forecast_file_name(issued_at, parameter),
                    landed_at,
                )
            )

    issue_times = [
        datetime(2026, 3, day, hour)
        for day, hour in ((26, 10), (28, 10), (28, 16), (29, 10), (30, 10))
    ]
    for issued_at in issue_times:
        for parameter in ("tmin_d", "tmax_d", "rain_d", "icon_d"):
            for point in [
                (point_id, type_id) for point_id in range(1, 7) for type_id in (1, 2)
            ]:
                for lead_days in range(-1, 3):
                    day = issued_at.replace(hour=0) + timedelta(days=lead_days)
                    add_rows(
                        point,
                        day,
                        issued_at,
                        parameter,
                        [-2.0, -0.0, 0.0, 1.5, 3.25, 4.0, 60.0, NAN, None],
                    )
    hourly_values = {
        "temp_h": [-2.0, -1.0, -1.0, 0.0, 4.0],
        "rain_h": [0.1, -0.2],
        "gust_h": [5.0, 70.0, 99.0],
    }
    for issued_at in issue_times[1:4]:
        for parameter, values in hourly_values.items():
            for point, sample_rate in (((1, 1), 1.0), ((2, 1), 0.7), ((9, 1), 0.1)):
                for minutes in [*range(0, 40 * 60, 60), 70]:
                    if rng.random() < sample_rate:
                        add_rows(
                            point,
                            issued_at + timedelta(minutes=minutes),
                            issued_at,
                            parameter,
                            values,
                        )

    issued_at = issue_times[0]
    valid_name = make_forecast_file_name(issued_at, "temp_h")
    dates = [
        "202602300000",
        "202603262400",
        "202603261060",
        "000003261000",
        " 202603261000",
        "202603261000\n",
    ]
    dates += ["20260326100", "２02603261000", "+02603261000", "NA", 'a;"b', "", None]
    rows += [(1, 1, date_str, 1.0, valid_name, issued_at) for date_str in dates]
    file_names = [
        f"{valid_name}.1",
        f"{valid_name}\n",
        valid_name.upper(),
        valid_name.replace("261000", "321000"),
        "../out.csv",
        "",
        "20260326/*",
    ]
    file_names += [
        make_forecast_file_name(issued_at, parameter)
        for parameter in ("fog_d", "Odd é+%code", "x.temp_h")
    ]
    rows += [
        (1, 1, "202603261100", 2.0, name, issued_at)
        for name in [*file_names, f"99999999{valid_name[8:]}"]
    ]
    null_keys = [(None, 1), (1, None), (None, None), (None, None)]
    rows += [
        (*point, "202603261100", 3.0, valid_name, issued_at) for point in null_keys
    ]
    return rows + [
        (1, 1, "202603261200", value, valid_name, issued_at)
        for value in (INF, -INF, NAN, -NAN, 1e30)
    ]


def _make_points() -> list[tuple]:
    easting = 2_600_000.0
    northing = 1_200_000.0
    latitude = 46.95108
    longitude = 7.43864
    return [
        (1, 1, 'Zürich; "Süd"', "0071", 500.0, easting, northing, latitude, longitude),
        (1, 1, 'Zürich; "Süd"', "0071", 500.0, easting, northing, latitude, longitude),
        (1, 2, " padded ", None, 900.0, easting, northing, latitude + 1, longitude),
        (2, 1, "NA", "", NAN, easting + 30, northing + 40, None, longitude),
        (2, 1, "moved", "1000", 700.0, easting + 9000, northing, latitude, NAN),
        (2, 2, "雲岬 😀", "N/A", INF, easting + 60, northing + 80, latitude, longitude),
        (
            3,
            1,
            "two\nlines",
            None,
            1500.0,
            easting + 60,
            northing + 130.001,
            latitude,
            longitude,
        ),
        (3, 2, None, None, 300.0, northing, easting, latitude, longitude),
        (4, 1, "no east", None, 300.0, None, northing, latitude, longitude),
        (4, 2, "endless", None, None, INF, northing, latitude, longitude),
        (5, 1, "negative", None, -20.0, -10.5, -0.25, 0.0, 0.0),
        (5, 2, "origin", None, 0.0, 0.0, 0.0, 0.0, 0.0),
        (6, 1, "remote", None, 100.0, 1e30, 5.0, latitude, longitude),
        (7, 1, "unused", None, 100.0, easting - 70, northing, latitude, longitude),
        (None, 1, "no id", None, 100.0, easting, northing, latitude, longitude),
        (None,) * 9,
    ]


def _make_parameters() -> list[tuple]:
    bounds = [
        ("temp_h", -45.0, 45.0),
        ("temp_h", -1.0, NAN),
        ("rain_h", 0.0, None),
        ("gust_h", INF, -INF),
        ("tmin_d", None, None),
        ("tmax_d", -45.0, 45.0),
        ("tmax_d", -45.0, 45.0),
        ("RAIN_D", 0.0, 1.0),
        ("Odd é+%code", None, None),
        ("snow_d", 0.0, None),
        (None, 0.0, 1.0),
    ]
    return [
        (code, "made up; for tests", "°C", 60, low, high) for code, low, high in bounds
    ]


def _make_places() -> list[tuple]:
    def encode_wkb_point(easting: float, northing: float) -> bytes:
        return struct.pack("<BIdd", 1, 1, easting, northing)

    geometries = [
        encode_wkb_point(2_600_000.0, 1_200_000.0),
        encode_wkb_point(2_599_965.0, 1_200_000.0),
        encode_wkb_point(2_600_000.25, 1_200_000.5),
        encode_wkb_point(-5e7, 3e8),
        encode_wkb_point(0.0, 0.0),
        struct.pack(">BIdd", 0, 1, 2_610_000.1, 1_190_000.7),
        struct.pack("<BIddd", 1, 1001, 1.0, 2.0, 3.0),
        struct.pack("<BIdd", 1, 2, 1.0, 2.0),
        struct.pack("<BIdd", 0, 1, 1.0, 2.0),
        struct.pack("<BIdd", 2, 1, 1.0, 2.0),
        encode_wkb_point(NAN, NAN),
        encode_wkb_point(1.0, INF),
        encode_wkb_point(1.0, 2.0)[:-1],
        encode_wkb_point(1.0, 2.0) + b"\0",
        b"",
        None,
    ]
    return [
        (i, NAMES[i % len(NAMES)], geometry) for i, geometry in enumerate(geometries)
    ]


def _make_runs(rng: Random) -> list[tuple]:
    timestamps = [
        datetime(2026, 3, 29, 2, 30),
        datetime(2026, 2, 28, 23, 55, 1, 500),
        FEBRUARY.replace(microsecond=1200),
    ]
    tables = ["t1", "t2", "t3", "t4", "t5", "t6", "T1", 'q"é', None]
    return [
        (
            flow,
            f"run {i}",
            *rng.choices([*timestamps, None], k=4),
            rng.choice(["success", "success", "success", "Success", "failed"]),
            *rng.choices(tables, k=3),
        )
        for flow in ("daily", "Daily", 'odd "é"')
        for i in range(12)
    ]


def _make_messages(rng: Random, runs: list[tuple]) -> list[tuple]:
    dates = [
        "2026-03-29T02:30:00Z",
        "2026-03-29T02:30:00.5-01:30",
        "2026-02-30T00:00:00Z",
        "2026-03-29 02:30:00Z",
    ]
    dates += [
        "2026-03-29T02:30:00",
        "2026-03-29T24:00:00Z",
        "2026-03-29T02:30:00.1234567Z",
        5,
        None,
    ]
    messages = []
    for flow, run_id, _, _, _, ended_at, _, bronze, silver, gold in rng.choices(
        runs[6:], k=45
    ):
        tables = {"bronze": bronze, "silver": silver, "gold": gold}
        body = {
            "event": "PIPELINE_COMPLETE",
            "dag_id": flow,
            "run_id": rng.choice([run_id] * 9 + ["purged"]),
            "logical_date": rng.choice(dates),
            "tables": rng.choice([tables, {"bronze": 1, "gold": gold}, "{}"]),
            "status": rng.choice(["success", "", True, None]),
            "unknown": {"dag_id": ["}"]},
        }
        delay = timedelta(
            seconds=rng.choice([-60.000001, -60, 0.25, 900, 900.000001, -3e6, 3e6])
        )
        messages.append(
            (
                (ended_at or FEBRUARY) + delay,
                json.dumps(body, ensure_ascii=rng.random() < 0.5).encode(),
            )
        )
    payload = messages[0][1]
    invalid_payloads = [
        payload[:-1],
        payload + b" {}",
        b"[" + payload + b"]",
        b"\xff" + payload,
        payload.replace(b"PIPE", b"pipe"),
        b"",
        None,
    ]
    invalid_payloads += [
        b'{"event": "PIPELINE_COMPLETE", "dag_id": "daily", "run_id": 7}',
        b"{}",
        b"null",
    ]
    messages += [(FEBRUARY, value) for value in invalid_payloads]
    rng.shuffle(messages)
    keys = [b"daily", "é".encode(), b"\xff", None]
    return [
        (i % 3, i // 3 * 2, timestamp, rng.choice(keys), value)
        for i, (timestamp, value) in enumerate(messages)
    ]


def _make_uploads(rng: Random) -> list[tuple]:
    points_header = "point_id;point_type_id;point_name;postal_code;point_height_masl"
    csvs_by_dataset = {
        "points": [
            f'{points_header}\n1;1;Zürich;0071;408.5\n+2;x;"a;""b""\r\nc";NA; 1e3 \n3;1\n4;1;n;1;2;extra\n',
            f"{points_header};district\r\n\r\n99999999999999999999;1; pad ;0001;NaN;Ost\r\n1; 1;a\rb;;inf;N/A",
            'postal_code;point_id;Point_Id;a.b `c`;_source_file\n0071;5;6;x;y\n""\n;;;;\n',
            f"{points_header}\n",
        ],
        "forecasts": [
            "point_id;point_type_id;Date;temp_h\n1;1;202603290200;2.5\n1;1;202603290200;2.5\n2;1;2026;x\n",
            'a;b;"date";rain_d;quality\n1;2;202603300000;.5;0\n1;2;202603300000\n',
            "point_id;point_type_id\n1;2\n",
        ],
        "customers": [
            'id;name;signup_date;age\n1;Ona;2024-02-29;30\n2;say "hi";NULL;30.5\n1;Ona;2024-02-29;30\n',
            '"id";name;signup_date;age\n"1";Ona;2024-02-29;30\n3;Tam;2023-02-29;\n',
            "name;id;segment\nIda;4;b\n",
            "id;name\n",
        ],
    }
    malformed_csvs = [
        "",
        "\n\r\n",
        'a;b\n"open;1\n',
        'a;b\n"shut"late;1\n',
        "a;a\n1;2\n",
        "a;\n1;2\n",
    ]
    files = []
    for dataset, parseable_csvs in csvs_by_dataset.items():
        for text in parseable_csvs * 4 + malformed_csvs:
            separator = rng.choice(";,\t|\\]^§")
            encoding = rng.choice(["utf-8", "latin-1"])
            bom = rng.choice([b"", b"\xef\xbb\xbf"]) if encoding == "utf-8" else b""
            files.append(
                (
                    dataset,
                    separator,
                    encoding,
                    bom + text.replace(";", separator).encode(encoding),
                )
            )
        bad_formats = [
            (";", "UTF-8", b"a\n"),
            (";", "utf-8", b"a\n\xfc\n"),
            (";;", "utf-8", b"a\n"),
            ("", "utf-8", b""),
        ]
        files += [(dataset, *case) for case in [*bad_formats, ('"', "utf-8", b"a\n")]]
    rng.shuffle(files)
    uploads = []
    for i, (dataset, *content) in enumerate(files):
        object_key = (
            f"org/{rng.choice([dataset, dataset, 'any'])}/{rng.randrange(7)}.csv"
        )
        uploads.append(
            (
                i,
                object_key,
                dataset,
                FEBRUARY + timedelta(days=rng.choice([0, 1, 40])),
                *content,
            )
        )
    return uploads
