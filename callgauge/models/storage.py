"""Persist a trained model so that a restarted stream keeps scoring with the same model."""

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from callgauge.sources.files import FileSystem

_POINTER_FILE = "current"


def load_or_train_model(
    spark: SparkSession, root: str, train: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load the model saved under ``root``, training and saving one first if none exists.

    The pointer file is published after the model, so a partially saved model is never loaded.
    """
    fs = FileSystem(spark, root)
    if not fs.exists(f"{root}/{_POINTER_FILE}"):
        model_dir = f"model-{uuid.uuid4().hex}"
        train().save(f"{root}/{model_dir}")
        fs.publish_text(root, _POINTER_FILE, model_dir)
    return PipelineModel.load(f"{root}/{fs.read_text(f'{root}/{_POINTER_FILE}')}")
