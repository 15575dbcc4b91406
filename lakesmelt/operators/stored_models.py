"""Versioned model storage. Each run gets its own subfolder, so a failed save cannot corrupt the previous model."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from lakesmelt import storage

_COMPLETION_MARKER = "_complete"


def store_model(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save ``model`` to a timestamped subfolder of ``folder`` and return its path."""
    path = f"{folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
    model.save(path)
    storage.make_folder(spark, f"{path}/{_COMPLETION_MARKER}")
    return path


def load_latest_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model in ``folder`` that has a completion marker."""
    for version in reversed(storage.list_names(spark, folder)):
        if storage.exists(spark, f"{folder}/{version}/{_COMPLETION_MARKER}"):
            return PipelineModel.load(f"{folder}/{version}")
    raise FileNotFoundError(f"{folder} holds no model")
