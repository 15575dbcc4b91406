"""Helpers that build a synthetic raw zone of weather CSV files, laid out like a real download."""

from datetime import date
from pathlib import Path

from lakesmelt.plans.weather.points import POINT_TYPES
from lakesmelt.sources.forecast_names import FeedNamingScheme

FEED = FeedNamingScheme("valley.model-2", "0600")
FIRST_DAY = date(2026, 3, 28)
SECOND_DAY = date(2026, 3, 29)


def write_forecast_file(
    raw_dir: Path,
    issue_date: date,
    parameter: str,
    *records: str,
    ending: str = "csv",
    more_columns: str = "",
) -> None:
    path = (
        raw_dir
        / f"{issue_date:%Y%m%d}"
        / f"{FEED.prefix}.{issue_date:%Y%m%d}{FEED.issue_time}.{parameter}.{ending}"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    header = f"point_id;point_type_id;Date;{parameter}{more_columns}"
    path.write_bytes("\r\n".join([header, *records]).encode("latin-1"))


def write_raw_zone(raw_dir: Path) -> str:
    write_forecast_file(
        raw_dir, FIRST_DAY, "temp_h", "1;1;202603290200;-1.5", "2;1;pending;NA"
    )
    write_forecast_file(raw_dir, FIRST_DAY, "rain_h", "1;1;202603290200;0.5")
    write_forecast_file(
        raw_dir, FIRST_DAY, "rain_h", "1;1;202603290200;9", ending="csv.1"
    )
    write_forecast_file(raw_dir, SECOND_DAY, "temp_h", "1;1;202603300200;3")
    points = (
        f"{';'.join(POINT_TYPES)}\n1;1;Zürich;0071;408;2600000;1200000;46.95;7.44\n"
    )
    (raw_dir / "points.csv").write_text(points, "latin-1")
    (raw_dir / "parameters.csv").write_text(
        "code;unit\ntemp_h;°C\nrain_h;mm\nsnow_d;cm\n", "latin-1"
    )
    return str(raw_dir)
