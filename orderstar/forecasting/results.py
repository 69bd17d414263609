"""Persist predictions together with their error metrics and model in a warehouse."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.measures import ratio
from orderstar.sources.warehouse import Snapshot, Update

log = logging.getLogger(__name__)


def compute_holdout_mse(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the mean squared error of the predictions and of the ``baseline`` column."""
    label = F.col(label_col).cast("double")
    return predictions.agg(
        F.count("*").alias("held_out_rows"),
        F.avg((F.col(prediction_col) - label) ** 2).alias("model_error"),
        F.avg((F.col("baseline") - label) ** 2).alias("baseline_error"),
    ).withColumn("error_ratio", ratio("model_error", "baseline_error"))


def store_predictions(
    update: Update,
    name: str,
    predictions: DataFrame,
    label_col: str,
    prediction_col: str,
) -> None:
    """Store predictions as the table ``name``, and their error metrics as ``<name>_error``."""
    update.store(name, predictions)
    update.store(
        f"{name}_error",
        compute_holdout_mse(update.read(name), label_col, prediction_col),
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, update.read(f"{name}_error").first().asDict())


def save_model(update: Update, name: str, model: PipelineModel) -> None:
    """Save the model that produced the table ``name``, so both are published together."""
    path = update.new_path(f"{name}_model")
    model.save(f"{update.root}/{path}")
    update.note(name, model=path)


def load_model(snapshot: Snapshot, name: str) -> PipelineModel:
    """Load the model that produced the table ``name``, for scoring other data."""
    return PipelineModel.load(f"{snapshot.root}/{snapshot.notes(name)['model']}")
