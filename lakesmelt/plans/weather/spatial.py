"""Spatial analysis and GeoJSON export of the forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.numbers import grid_index
from lakesmelt.functions.times import format_iso_minute
from lakesmelt.operators.geometry import decode_points
from lakesmelt.operators.joins import lookup_join
from lakesmelt.operators.nearest import nearest_neighbours
from lakesmelt.operators.sequencing import exact_median
from lakesmelt.plans.weather.forecasts import (
    DAILY_PARAMETERS,
    get_latest_forecasts,
    join_point_attributes,
)
from lakesmelt.plans.weather.points import (
    CRS,
    EAST,
    HEIGHT,
    LATITUDE,
    LONGITUDE,
    NORTH,
    POINT_KEYS,
    deduplicate_points,
    point_locations,
)
from lakesmelt.workspace import materialise

# Temperature drop in degrees per metre of elevation in the standard atmosphere.
LAPSE_RATE = 0.0065

_LARGEST_MAPPED_COORDINATE = 1e9
_FEATURE_SCHEMA = (
    "geometry struct<coordinates: array<double>>, "
    "properties struct<point_id: bigint, point_type_id: bigint, series: array<struct<value: double>>>"
)


def decode_places(places: DataFrame) -> DataFrame:
    """Add ``east``, ``north`` and ``crs`` columns decoded from each place's ``geometry_wkb``."""
    return decode_points(places, "geometry_wkb", default_crs=CRS)


def _place_locations(places: DataFrame) -> DataFrame:
    return decode_places(places).select("place_id", "east", "north").dropna()


def find_nearest_points(places: DataFrame, points: DataFrame) -> DataFrame:
    """Find each place's nearest forecast point, with no distance limit. Non-point geometries yield nulls."""
    nearest = nearest_neighbours(
        _place_locations(places), ["place_id"], point_locations(points), POINT_KEYS, 1
    )
    return places.select("place_id").join(
        nearest.withColumnRenamed("distance", "distance_m"), "place_id", "left"
    )


def interpolate_at_places(
    places: DataFrame,
    points: DataFrame,
    feed: DataFrame,
    parameter: str = "tmax_d",
    num_neighbours: int = 4,
) -> DataFrame:
    """Estimate a parameter per place and date from the nearest points, weighted by inverse squared distance."""
    forecasts = get_latest_forecasts(feed, [parameter]).select(
        *POINT_KEYS, "date", "forecast_value"
    )
    forecasts = materialise(forecasts, "values")
    candidates = point_locations(points).join(
        forecasts.select(*POINT_KEYS).distinct(), POINT_KEYS, "left_semi"
    )
    nearest = nearest_neighbours(
        _place_locations(places), ["place_id"], candidates, POINT_KEYS, num_neighbours
    )
    weight = F.pow(F.greatest("distance", F.lit(1.0)), -2)
    return (
        lookup_join(materialise(nearest, "neighbours"), forecasts, POINT_KEYS, "inner")
        .groupBy("place_id", "date")
        .agg(
            F.count("*").alias("neighbour_count"),
            F.try_divide(F.sum(weight * F.col("forecast_value")), F.sum(weight)).alias(
                "weighted"
            ),
            F.avg("forecast_value").alias("plain"),
        )
        # Fall back to the unweighted mean when extreme distances make every weight underflow to zero.
        .select(
            "place_id",
            "date",
            "neighbour_count",
            F.coalesce("weighted", "plain").alias("estimate"),
        )
    )


def aggregate_by_grid_cell(
    feed: DataFrame, points: DataFrame, cell_metres: int = 10_000
) -> DataFrame:
    """Aggregate daily parameters by date and grid cell, keyed by its south-west corner. Each point counts once."""
    axes = ("east", "north")
    in_bounds = point_locations(points).filter(
        F.greatest(*map(F.abs, axes)) <= _LARGEST_MAPPED_COORDINATE
    )
    cells = in_bounds.select(
        *POINT_KEYS,
        *[
            (F.floor(F.col(axis) / cell_metres) * cell_metres).alias(f"cell_{axis}")
            for axis in axes
        ],
    )
    return (
        join_point_attributes(get_latest_forecasts(feed, DAILY_PARAMETERS), cells)
        .groupBy("parameter", "date", "cell_east", "cell_north")
        .agg(
            F.count("*").alias("point_count"),
            F.avg("forecast_value").alias("mean_value"),
            F.min("forecast_value").alias("min_value"),
            F.max("forecast_value").alias("max_value"),
        )
    )


def detect_spatial_outliers(
    feed: DataFrame,
    points: DataFrame,
    cell_metres: int = 20_000,
    tolerance: float = 8.0,
    min_peers: int = 3,
) -> DataFrame:
    """Flag outliers by comparing daily maxima, adjusted to sea level, with the exact median per date and grid cell."""
    locations = deduplicate_points(
        points, {"east": EAST, "north": NORTH, "height": HEIGHT}
    )
    temperatures = join_point_attributes(
        get_latest_forecasts(feed, ["tmax_d"]), locations
    ).select(
        *POINT_KEYS,
        "date",
        (F.col("forecast_value") + LAPSE_RATE * F.col("height")).alias(
            "sea_level_value"
        ),
        *[
            grid_index(F.col(axis), cell_metres).alias(f"cell_{axis}")
            for axis in ("east", "north")
        ],
    )
    temperatures = materialise(temperatures, "values")
    group_keys = ["date", "cell_east", "cell_north"]
    medians = materialise(
        exact_median(temperatures, group_keys, "sea_level_value"), "medians"
    )
    is_outlier = (F.col("group_size") >= min_peers) & (
        F.abs(F.col("sea_level_value") - F.col("median")) > tolerance
    )
    return lookup_join(temperatures, medians, group_keys).select(
        *POINT_KEYS,
        "date",
        "sea_level_value",
        F.col("group_size").alias("peer_count"),
        F.col("median").alias("peer_median"),
        is_outlier.alias("is_outlier"),
    )


def export_features(
    feed: DataFrame, points: DataFrame, path: str, parameter: str = "tmax_d"
) -> None:
    """Overwrite ``path`` with one GeoJSON line per point, containing its time series for a daily parameter."""
    entry = F.struct(
        format_iso_minute(F.col("date")).alias("date"),
        F.col("forecast_value").alias("value"),
    )
    # Forecasts are deduplicated first, so each series has one entry per forecast day.
    series = (
        get_latest_forecasts(feed, [parameter])
        .groupBy(*POINT_KEYS)
        .agg(F.sort_array(F.collect_list(entry)).alias("series"))
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")
        ).alias("geometry"),
        F.struct(*POINT_KEYS, "series").alias("properties"),
    )
    positions = deduplicate_points(points, {"lon": LONGITUDE, "lat": LATITUDE})
    series.join(positions, POINT_KEYS).select(F.to_json(feature)).write.mode(
        "overwrite"
    ).text(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read each exported GeoJSON line as ``feature``, with its point keys, coordinates and day count."""
    lines = spark.read.text(path).select(
        F.col("value").alias("feature"),
        F.from_json("value", _FEATURE_SCHEMA).alias("parsed"),
    )
    coordinates = F.col("parsed.geometry.coordinates")
    return lines.select(
        *[f"parsed.properties.{key}" for key in POINT_KEYS],
        coordinates[0].alias("lon"),
        coordinates[1].alias("lat"),
        F.size("parsed.properties.series").cast("bigint").alias("day_count"),
        "feature",
    )
