"""The location dimension: forecast points in the Swiss LV95 projected coordinate system."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.columns import all_of
from lakesmelt.functions.numbers import is_finite
from lakesmelt.operators.cleaning import LINEAGE_COLUMNS, drop_columns, drop_null_keys
from lakesmelt.operators.geometry import add_point_geometry
from lakesmelt.operators.proximity import group_by_proximity

POINT_KEYS = ["point_id", "point_type_id"]
CRS = "EPSG:2056"

HEIGHT = "point_height_masl"
EAST = "point_coordinates_lv95_east"
NORTH = "point_coordinates_lv95_north"
LATITUDE = "point_coordinates_wgs84_lat"
LONGITUDE = "point_coordinates_wgs84_lon"

POINT_TYPES = {
    "point_id": "bigint",
    "point_type_id": "bigint",
    "point_name": "string",
    "postal_code": "string",
    **dict.fromkeys((HEIGHT, EAST, NORTH, LATITUDE, LONGITUDE), "double"),
}

# Bounding box of the coverage area and the projection centre, as easting and northing in metres.
_EAST_RANGE = (2_480_000, 2_840_000)
_NORTH_RANGE = (1_070_000, 1_300_000)
_CENTRE_EAST, _CENTRE_NORTH = 2_600_000, 1_200_000


def clean_points(points: DataFrame) -> DataFrame:
    """Build the silver rows by adding ``geometry`` and dropping the WGS84 and lineage columns."""
    lv95_df = drop_columns(points.drop(*LINEAGE_COLUMNS), [LATITUDE, LONGITUDE])
    return add_point_geometry(lv95_df, EAST, NORTH, CRS)


def deduplicate_points(points: DataFrame, value_cols: Mapping[str, str]) -> DataFrame:
    """Deduplicate by point key, keeping the smallest tuple whose values are all finite.

    ``value_cols`` maps output names to source columns, in order of sort priority.
    """
    valid_df = drop_null_keys(points, POINT_KEYS).filter(
        all_of(is_finite(F.col(c)) for c in value_cols.values())
    )
    values = F.struct(
        *[F.col(column).alias(name) for name, column in value_cols.items()]
    )
    return (
        valid_df.groupBy(*POINT_KEYS)
        .agg(F.min(values).alias("values"))
        .select(*POINT_KEYS, "values.*")
    )


def point_locations(points: DataFrame) -> DataFrame:
    """Return one ``east`` and ``north`` pair for each point with finite coordinates."""
    return deduplicate_points(points, {"east": EAST, "north": NORTH})


def point_heights(points: DataFrame) -> DataFrame:
    """Return one ``height`` for each point with a finite height."""
    return deduplicate_points(points, {"height": HEIGHT})


def lv95_to_wgs84(east: Column, north: Column) -> tuple[Column, Column]:
    """Convert LV95 coordinates to WGS84 longitude and latitude using the standard polynomial approximation."""
    y = (east - _CENTRE_EAST) / 1e6
    x = (north - _CENTRE_NORTH) / 1e6
    longitude = (
        2.6779094 + 4.728982 * y + 0.791484 * y * x + 0.1306 * y * x**2 - 0.0436 * y**3
    )
    latitude = (
        16.9023892
        + 3.238272 * x
        - 0.270978 * y**2
        - 0.002528 * x**2
        - 0.0447 * y**2 * x
        - 0.014 * x**3
    )
    return longitude / 0.36, latitude / 0.36


def check_coordinates(points: DataFrame, tolerance_degrees: float = 0.001) -> DataFrame:
    """Report whether each row's LV95 coordinates are within bounds and match its WGS84 coordinates."""

    def is_in_bounds(east: Column, north: Column) -> Column:
        return east.between(*_EAST_RANGE) & north.between(*_NORTH_RANGE)

    east, north, longitude, latitude = map(F.col, (EAST, NORTH, LONGITUDE, LATITUDE))
    expected_longitude, expected_latitude = lv95_to_wgs84(east, north)
    deviation = F.greatest(
        F.abs(longitude - expected_longitude), F.abs(latitude - expected_latitude)
    )
    status = (
        F.when(~(is_finite(east) & is_finite(north)), "no_position")
        .when(is_in_bounds(north, east), "swapped")
        .when(~is_in_bounds(east, north), "outside")
        .when(~(is_finite(longitude) & is_finite(latitude)), "no_degrees")
        .when(deviation > tolerance_degrees, "mismatch")
        .otherwise("ok")
    )
    return points.select(
        *POINT_KEYS, east.alias("east"), north.alias("north"), status.alias("status")
    )


def group_colocated_points(points: DataFrame, radius_metres: float = 50.0) -> DataFrame:
    """Group points into connected components, linking those within ``radius_metres`` of each other.

    Each point that has coordinates is returned with the keys of its group's first point and the group size.
    """
    return group_by_proximity(
        point_locations(points), POINT_KEYS, radius_metres
    ).select(
        *POINT_KEYS,
        *[F.col("first_member")[key].alias(f"group_{key}") for key in POINT_KEYS],
        "group_size",
    )
