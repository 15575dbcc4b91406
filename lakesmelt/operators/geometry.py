"""Point geometry columns, encoded as WKB with the coordinate reference system (CRS) in the column metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.columns import named
from lakesmelt.functions.numbers import is_finite
from lakesmelt.functions.wkb import bits_to_double, coordinate_bits, encode_point

_CRS_TAG = "crs"


def add_point_geometry(
    df: DataFrame, x_column: str, y_column: str, crs: str, column: str = "geometry"
) -> DataFrame:
    """Add a WKB point column with ``crs`` in its metadata. The point is null unless both coordinates are finite."""
    x = named(x_column).cast("double")
    y = named(y_column).cast("double")
    point = F.when(is_finite(x) & is_finite(y), encode_point(x, y))
    return df.select("*", point.alias(column, metadata={_CRS_TAG: crs}))


def get_crs(df: DataFrame, column: str = "geometry") -> str | None:
    """Return the CRS from a geometry column's metadata, if set."""
    return df.schema[column].metadata.get(_CRS_TAG)


def geometry_as_hex(df: DataFrame, column: str = "geometry") -> DataFrame:
    """Replace a geometry column with ``<column>_hex``, for clients that cannot display binary data."""
    return df.withColumn(f"{column}_hex", F.hex(named(column))).drop(column)


def decode_points(
    df: DataFrame, column: str = "geometry", default_crs: str | None = None
) -> DataFrame:
    """Replace a geometry column with ``east``, ``north`` and ``crs``, without reprojecting.

    All three are null unless the geometry is a single 2D point with finite coordinates. ``default_crs``
    is used when the column was stored without CRS metadata.
    """
    crs = F.lit(get_crs(df, column) or default_crs).cast("string")
    x_bits, y_bits = coordinate_bits(named(column))
    x, y = F.col("_x"), F.col("_y")
    decoded = df.withColumns({"_x": x_bits, "_y": y_bits}).withColumns(
        {"_x": bits_to_double(x), "_y": bits_to_double(y)}
    )
    is_point = x.isNotNull() & y.isNotNull()
    return decoded.select(
        *[named(name) for name in df.columns if name != column],
        F.when(is_point, x).alias("east"),
        F.when(is_point, y).alias("north"),
        F.when(is_point, crs).alias("crs"),
    )
