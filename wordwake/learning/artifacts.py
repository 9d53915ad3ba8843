"""Persistence for training artifacts: models and their held-out evaluation metrics."""

import logging
import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wordwake.sources.files import Folder
from wordwake.sources.tables import replace_table

_log = logging.getLogger(__name__)


def save_model(spark: SparkSession, model: PipelineModel, output: str) -> None:
    """Save a timestamped model version under ``<output>/models``, retaining earlier versions."""
    models_dir = Folder(spark, f"{output}/models")
    staging_name = f"draft-{uuid.uuid4().hex}"
    model.save(models_dir / staging_name)
    models_dir.rename(staging_name, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}")


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the most recently saved model."""
    models_dir = Folder(spark, f"{output}/models")
    if (latest := models_dir.last_match("[0-9]*")) is None:
        raise FileNotFoundError(f"no model has been saved under {models_dir.path}")
    return PipelineModel.load(models_dir / latest)


def report(metrics: DataFrame, output: str) -> None:
    """Save a single row of metrics as JSON under ``<output>/evaluation``, and log it."""
    metrics_table = replace_table(metrics, f"{output}/evaluation", "json")
    _log.info(
        "held-out results of %s: %s", output, metrics_table.read().first().asDict()
    )
