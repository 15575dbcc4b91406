"""Model-based imputation of missing revenue, as an alternative to zero-filling, which lowers the gold averages."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakesmelt.functions.numbers import signed_log
from lakesmelt.functions.times import parse_iso_date
from lakesmelt.operators.stored_models import store_model
from lakesmelt.plans.customers.layers import (
    filter_identified_customers,
    cast_customer_columns,
)
from lakesmelt.workspace import materialise

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5

# Scales for tanh, in years from the median. Features are near-linear well within the scale and saturate far beyond it.
_FEATURE_SCALES = {"age": 60, "signup_time": 10}
_NUM_HASH_FEATURES = 512
# Rows with a residual above this threshold (about a factor of seven in revenue) are down-weighted.
_HUBER_EPSILON = 2.0
# The logarithm of the largest finite double, rounded down.
_MAX_LABEL = 709


def build_revenue_examples(export: DataFrame) -> DataFrame:
    """Return the model features, ``known_revenue`` and ``role`` for each identified customer.

    The role is ``missing`` if revenue is null, ``test`` for holdout ids, and ``train`` otherwise.
    """
    role = (
        F.when(F.col("revenue").isNull(), "missing")
        .when(F.col("id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    return cast_customer_columns(filter_identified_customers(export)).select(
        "id",
        role.alias("role"),
        F.col("revenue").alias("known_revenue"),
        F.upper(F.trim("country")).alias("market"),
        F.col("age").cast("double"),
        (F.unix_date(parse_iso_date(F.col("signup_date"))) / 365.25).alias(
            "signup_time"
        ),
    )


def train_revenue_model(examples: DataFrame) -> PipelineModel:
    """Fit a pipeline on the ``train`` rows and return a model that adds ``estimated_revenue``.

    The regression is linear in signed log revenue, so effects are multiplicative and estimates reflect a typical
    customer. Outliers are not dropped or clipped: ``tanh`` limits the leverage of extreme features, and Huber
    weights limit the influence of extreme labels.
    """
    train_df = examples.filter(F.col("role") == "train").withColumn(
        "label", signed_log(F.col("known_revenue"))
    )
    row_count, *medians = train_df.agg(
        F.count("*"), *[F.percentile_approx(name, 0.5) for name in _FEATURE_SCALES]
    ).first()
    if not row_count:
        return PipelineModel([_make_column_transformer("0D AS estimated_revenue")])
    features = {"market_name": "coalesce(market, '')"}
    for (name, scale), median in zip(_FEATURE_SCALES.items(), medians, strict=True):
        features[f"{name}_level"] = (
            f"coalesce(tanh(({name} - {median or 0.0!r}D) / {scale}), 0D)"
        )
        features[f"{name}_unknown"] = f"double({name} IS NULL)"

    def make_regression(prediction_col: str, **options: str) -> LinearRegression:
        return LinearRegression(
            solver="normal", regParam=1e-6, predictionCol=prediction_col, **options
        )

    stages = [
        _make_column_transformer(
            *[f"{expr} AS {name}" for name, expr in features.items()]
        ),
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        make_regression("first_fit"),
        _make_column_transformer(
            f"{_HUBER_EPSILON} / greatest(abs(label - first_fit), {_HUBER_EPSILON}) AS weight"
        ),
        make_regression("fit", weightCol="weight"),
        _make_column_transformer(
            f"signum(fit) * expm1(least(abs(fit), {_MAX_LABEL})) AS estimated_revenue"
        ),
    ]
    fitted_stages = Pipeline(stages=stages).fit(train_df).stages
    # Drop the initial regression and weighting stages, which only compute sample weights for training.
    return PipelineModel(fitted_stages[:2] + fitted_stages[4:])


def _make_column_transformer(*expressions: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def evaluate_holdout(estimates: DataFrame) -> Row:
    """Log and return the number of ``test`` rows and their median and mean absolute error."""
    abs_error = F.abs(F.col("estimated_revenue") - F.col("known_revenue"))
    holdout_df = estimates.filter(F.col("role") == "test")
    metrics = holdout_df.agg(
        F.count("*").alias("rows"),
        F.percentile_approx(abs_error, 0.5).alias("median_error"),
        F.avg(abs_error).alias("mean_error"),
    ).first()
    log.info("Revenue error on %d held-out rows: median %s, mean %s", *metrics)
    return metrics


def estimate_revenue(export: DataFrame, model_folder: str) -> DataFrame:
    """Train the model, save it to ``model_folder``, log its holdout error and score every identified customer."""
    examples = materialise(build_revenue_examples(export), "examples")
    model = train_revenue_model(examples)
    store_model(export.sparkSession, model, model_folder)
    estimates = model.transform(examples).select(
        "id", "role", "known_revenue", "estimated_revenue"
    )
    evaluate_holdout(estimates)
    return estimates
