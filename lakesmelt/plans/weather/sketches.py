"""Feed monitoring with fixed-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.numbers import is_finite
from lakesmelt.operators.cleaning import drop_null_keys
from lakesmelt.plans.weather.forecasts import filter_valid_forecasts
from lakesmelt.plans.weather.points import POINT_KEYS

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 registers: 8 kB per sketch and a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# This many counters keep the frequency error below 0.1% of the total row count.
_MAX_TRACKED_POINTS = 4000


def estimate_file_quantiles(feed: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate ``QUANTILES`` of each file's finite values."""
    value = F.col("forecast_value")
    summary = (
        feed.filter(is_finite(value))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            F.percentile_approx(
                value, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max(value).alias("max_value"),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summary.select(
        "source_file", "value_count", "min_value", *quantiles, "max_value"
    )


def coverage_summaries(feed: DataFrame) -> DataFrame:
    """Count valid rows and build a HyperLogLog sketch of their ``points`` per parameter and issue day."""
    return (
        filter_valid_forecasts(feed)
        .groupBy("parameter", F.col("issued_at").cast("date").alias("issue_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*POINT_KEYS), _HLL_PRECISION_BITS).alias(
                "points"
            ),
        )
    )


def estimate_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate distinct points per parameter and day from the sketches. A null day marks the rollup over all days."""
    return summaries.groupingSets(
        [["parameter", "issue_day"], ["parameter"]], "parameter", "issue_day"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("points")).alias("point_estimate"),
    )


def find_skewed_points(feed: DataFrame, min_fraction: float = 0.015) -> DataFrame:
    """Find points with an estimated ``min_fraction`` or more of the non-null-key rows, without shuffling by key."""
    top_k = F.call_function(
        "approx_top_k",
        F.concat_ws(" ", *POINT_KEYS),
        F.lit(int(1 / min_fraction) + 1),
        F.lit(_MAX_TRACKED_POINTS),
    )
    summary = drop_null_keys(feed, POINT_KEYS).agg(
        top_k.alias("frequent"), F.count("*").alias("total_rows")
    )
    estimates = summary.select(
        F.inline("frequent").alias("point", "row_estimate"), "total_rows"
    )
    key_columns = [
        F.split("point", " ")[index].cast("bigint").alias(key)
        for index, key in enumerate(POINT_KEYS)
    ]
    heavy_hitters = estimates.filter(
        F.col("row_estimate") >= min_fraction * F.col("total_rows")
    )
    return heavy_hitters.select(*key_columns, "row_estimate", "total_rows")


def sample_points(feed: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for about ``fraction`` of the points, sampled by a deterministic hash of key and ``seed``."""
    normalised_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *POINT_KEYS), 11) / 2.0**53
    )
    return drop_null_keys(feed, POINT_KEYS).filter(normalised_hash < fraction)
