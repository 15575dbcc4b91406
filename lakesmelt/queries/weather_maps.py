"""Geospatial queries over places, points and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.plans.weather import spatial
from lakesmelt.plans.weather.points import group_colocated_points
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries.inputs import read_dataset, read_datasets
from lakesmelt.workspace import generate_temp_path

_DISTANCE = "sqrt((a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north))"


def geometry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored places, with coordinates and CRS decoded for point geometries."""
    return spatial.decode_places(read_dataset(spark, data_dir, "stored_places"))


GEOMETRY_DECODE_SQL = f"""
WITH {sql.PLACES}
SELECT place_id, place_name, east, north, CASE WHEN east IS NOT NULL THEN 'EPSG:2056' END AS crs
FROM stored_places LEFT JOIN places USING (place_id)
"""


def place_nearest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest forecast point for each stored place."""
    return spatial.find_nearest_points(
        *read_datasets(spark, data_dir, "stored_places", "raw_points")
    )


PLACE_NEAREST_POINT_SQL = f"""
WITH {sql.PLACES}, {sql.LOCATIONS}, nearest AS (
    SELECT place_id, point_id, point_type_id, {_DISTANCE} AS distance_m FROM places a, locations b
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_m, point_id, point_type_id) = 1)
SELECT place_id, point_id, point_type_id, distance_m FROM stored_places LEFT JOIN nearest USING (place_id)
"""


def place_forecast_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's daily maximum temperature by inverse distance weighting of the four nearest points."""
    input_dfs = read_datasets(
        spark, data_dir, "stored_places", "raw_points", "raw_forecasts"
    )
    return spatial.interpolate_at_places(*input_dfs)


PLACE_FORECAST_INTERPOLATION_SQL = f"""
WITH {sql.PLACES}, {sql.LOCATIONS}, {sql.CURRENT_VALUES},
maxima AS (SELECT * FROM current_values WHERE parameter = 'tmax_d'),
candidates AS (SELECT * FROM locations SEMI JOIN maxima USING (point_id, point_type_id)),
neighbours AS (
    SELECT place_id, point_id, point_type_id, {_DISTANCE} AS distance FROM places a, candidates b
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance, point_id, point_type_id) <= 4)
SELECT place_id, date, count(*) AS neighbour_count,
       sum(forecast_value / greatest(distance, 1) ^ 2) / sum(1 / greatest(distance, 1) ^ 2) AS estimate
FROM neighbours JOIN maxima USING (point_id, point_type_id) GROUP BY ALL
"""


def point_colocated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to a connected component, linking points that are at most 50 metres apart."""
    return group_colocated_points(read_dataset(spark, data_dir, "raw_points"))


POINT_COLOCATED_GROUPS_SQL = f"""
WITH RECURSIVE {sql.LOCATIONS}, spots AS (SELECT [point_id, point_type_id] AS point, east, north FROM locations),
links AS (SELECT a.point AS one, b.point AS other FROM spots a, spots b WHERE {_DISTANCE} <= 50),
reached(point, member) AS (
    SELECT point, point FROM spots UNION SELECT point, other FROM reached JOIN links ON member = one)
SELECT point[1] AS point_id, point[2] AS point_type_id, min(member)[1] AS group_point_id,
       min(member)[2] AS group_point_type_id, count(*) AS group_size
FROM reached GROUP BY point
"""


def forecast_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily forecasts by 10 km grid cell."""
    return spatial.aggregate_by_grid_cell(
        *read_datasets(spark, data_dir, "raw_forecasts", "raw_points")
    )


FORECAST_GRID_CELLS_SQL = f"""
WITH {sql.CURRENT_VALUES}, {sql.LOCATIONS}
SELECT parameter, date, floor(east / 10000)::BIGINT * 10000 AS cell_east,
       floor(north / 10000)::BIGINT * 10000 AS cell_north, count(*) AS point_count,
       avg(forecast_value) AS mean_value, min(forecast_value) AS min_value, max(forecast_value) AS max_value
FROM current_values JOIN locations USING (point_id, point_type_id)
WHERE parameter IN ('tmin_d', 'tmax_d', 'rain_d') AND abs(east) <= 1e9 AND abs(north) <= 1e9 GROUP BY ALL
"""


def forecast_spatial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily maximum temperatures that are outliers among nearby points, after adjusting for elevation."""
    return spatial.detect_spatial_outliers(
        *read_datasets(spark, data_dir, "raw_forecasts", "raw_points")
    )


FORECAST_SPATIAL_OUTLIERS_SQL = f"""
WITH {sql.CURRENT_VALUES}, {sql.POINTS}, sites AS (
    SELECT point_id, point_type_id, east, north, height FROM points WHERE is_located AND isfinite(height)
    QUALIFY row_number() OVER (PARTITION BY point_id, point_type_id ORDER BY east, north, height) = 1
), reduced AS (
    SELECT *, forecast_value + 0.0065::DOUBLE * height AS sea_level_value
    FROM current_values JOIN sites USING (point_id, point_type_id) WHERE parameter = 'tmax_d')
SELECT point_id, point_type_id, date, sea_level_value, count(*) OVER peers AS peer_count,
       median(sea_level_value) OVER peers AS peer_median,
       peer_count >= 3 AND abs(sea_level_value - peer_median) > 8 AS is_outlier
FROM reduced WINDOW peers AS (PARTITION BY date, floor(east / 20000), floor(north / 20000))
"""


def forecast_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the points and their daily maxima as newline-delimited GeoJSON, and return the written lines."""
    output_dir = generate_temp_path(spark, "features")
    spatial.export_features(
        *read_datasets(spark, data_dir, "raw_forecasts", "raw_points"), output_dir
    )
    return spatial.read_features(spark, output_dir)
