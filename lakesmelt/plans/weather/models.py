"""Regression and clustering models fitted to the forecasts."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lakesmelt.operators.clustering import fit_clusters
from lakesmelt.operators.stored_models import store_model
from lakesmelt.plans.weather.forecasts import (
    FORECAST_KEYS,
    get_latest_forecasts,
    get_latest_per_issue,
    lead_days,
    parameter_value,
    join_point_attributes,
)
from lakesmelt.plans.weather.points import POINT_KEYS, point_heights
from lakesmelt.tables.table import Table
from lakesmelt.workspace import materialise

log = logging.getLogger(__name__)

TEMPERATURE_PARAMETERS = ("temp_h", "tmin_d", "tmax_d")
CLIMATE_FEATURES = {"mean_tmin": "tmin_d", "mean_tmax": "tmax_d", "mean_rain": "rain_d"}

# Metres from the median height. The tanh scaling is nearly linear well within this range and saturates far beyond it.
_HEIGHT_SCALE = 5000


def fit_lapse_rates(feed: DataFrame, points: DataFrame) -> DataFrame:
    """Fit a least-squares regression of forecast value on point height per temperature parameter and date."""
    value = F.col("forecast_value")
    height = F.col("height")
    slope = F.regr_slope(value, height)
    residual_variance = F.var_pop(value) - slope * F.covar_pop(value, height)
    regression_stats = {
        "sea_level_value": F.avg(value) - slope * F.avg(height),
        "change_per_100m": slope * 100,
        "rms_residual": F.sqrt(F.greatest(residual_variance, F.lit(0.0))),
    }
    can_fit = (F.count("*") >= 3) & (F.min(height) < F.max(height))
    return (
        join_point_attributes(
            get_latest_forecasts(feed, TEMPERATURE_PARAMETERS), point_heights(points)
        )
        .groupBy("parameter", "date")
        .agg(
            F.count("*").alias("point_count"),
            *[
                F.when(can_fit, expr).alias(name)
                for name, expr in regression_stats.items()
            ],
        )
    )


def build_drift_examples(
    feed: DataFrame, points: DataFrame, parameter: str = "tmax_d"
) -> DataFrame:
    """Pair each earlier forecast (``raw_value``) with the latest same-day one (``label``) and the point ``height``."""
    forecasts_df = get_latest_per_issue(feed, [parameter]).withColumn(
        "lead_days", lead_days()
    )
    same_day_issued_at = F.when(F.col("lead_days") == 0, F.col("issued_at"))
    labelled_df = forecasts_df.select(
        *POINT_KEYS,
        "date",
        "issued_at",
        "lead_days",
        F.col("forecast_value").alias("raw_value"),
        F.max_by("forecast_value", same_day_issued_at)
        .over(Window.partitionBy(*FORECAST_KEYS))
        .alias("label"),
    )
    examples_df = labelled_df.filter(
        (F.col("lead_days") > 0) & F.col("label").isNotNull()
    )
    return join_point_attributes(examples_df, point_heights(points), "left")


def train_drift_model(examples: DataFrame) -> PipelineModel:
    """Fit a model that adds ``corrected_value``. Drift is linear in lead time, height and their interaction.

    Heights are centred on the median, which is also imputed for nulls. They are then scaled with ``tanh``, which
    preserves their order while limiting the influence of outliers.
    """
    row_count, median_height = examples.agg(
        F.count("*"), F.zeroifnull(F.percentile_approx("height", 0.5))
    ).first()
    if not row_count:
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, raw_value AS corrected_value FROM __THIS__"
                )
            ]
        )
    rise_sql = f"coalesce(tanh((height - {median_height!r}D) / {_HEIGHT_SCALE}), 0)"
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {rise_sql} AS rise, {rise_sql} * lead_days AS rise_by_lead FROM __THIS__"
        ),
        VectorAssembler(
            inputCols=["lead_days", "rise", "rise_by_lead"], outputCol="features"
        ),
        LinearRegression(labelCol="drift", solver="normal", regParam=1e-6),
        SQLTransformer(
            statement="SELECT *, raw_value + prediction AS corrected_value FROM __THIS__"
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("drift", F.col("label") - F.col("raw_value"))
    )


def evaluate_correction(predictions: DataFrame) -> Row:
    """Log and return the row count and the RMSE ``before`` and ``after`` correction."""

    def rmse(column_name: str) -> Column:
        return F.sqrt(F.avg((F.col(column_name) - F.col("label")) ** 2))

    metrics = predictions.agg(
        F.count("*").alias("rows"),
        rmse("raw_value").alias("before"),
        rmse("corrected_value").alias("after"),
    ).first()
    log.info("Error of %d later forecasts: %s before and %s after correction", *metrics)
    return metrics


def correct_drift(
    feed: DataFrame, points: DataFrame, cutoff_date: date, model_folder: str
) -> DataFrame:
    """Train and save a drift model on dates before ``cutoff_date``, then correct forecasts from that date on."""
    examples_df = materialise(build_drift_examples(feed, points), "examples")
    is_training = F.col("date").cast("date") < cutoff_date
    model = train_drift_model(examples_df.filter(is_training))
    store_model(feed.sparkSession, model, model_folder)
    corrected_df = model.transform(examples_df.filter(~is_training)).select(
        *examples_df.columns, "corrected_value"
    )
    evaluate_correction(corrected_df)
    return corrected_df.drop("height")


def cluster_climate_zones(
    feed: DataFrame, centroids_table: Table, num_zones: int = 5
) -> DataFrame:
    """Cluster the points that have all daily parameters into ``num_zones`` zones, and save the centroids."""
    features_df = (
        get_latest_forecasts(feed, list(CLIMATE_FEATURES.values()))
        .groupBy(*POINT_KEYS)
        .agg(
            *[
                F.avg(parameter_value(parameter)).alias(name)
                for name, parameter in CLIMATE_FEATURES.items()
            ]
        )
    )
    features_df = materialise(features_df.dropna(), "climate")
    clusters = fit_clusters(
        features_df,
        list(CLIMATE_FEATURES),
        num_zones,
        start_order=["mean_tmax", *POINT_KEYS],
    )
    centroids_table.replace(
        clusters.as_rows(centroids_table.spark).withColumnRenamed("cluster", "zone")
    )
    return features_df.withColumn("zone", clusters.nearest()["cluster"])
