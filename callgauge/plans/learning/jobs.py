"""Train models on calls and readings before a cutoff, and run inference on later data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.times import datetime_to_millis, utc_literal
from callgauge.models import call_outcomes
from callgauge.models.conditions import fit_condition_clusters, filter_valid_measures
from callgauge.models.forecast import next_hour_forecasts
from callgauge.models.storage import load_or_train_model
from callgauge.operators.calls import NETWORK_MEASURES
from callgauge.operators.series import compute_window_means
from callgauge.sources.scratch import resolve_output_dir
from callgauge.sources.tables import read_table, stream_files, table_path
from callgauge.streaming.endpoints import AppendStream
from callgauge.streaming.replay import run_until_drained
from callgauge.streaming.settings import StreamSettings

# Default cutoff between training and inference data.
TRAINING_CUTOFF = datetime(2019, 1, 4, tzinfo=UTC)


def call_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four network condition clusters and assign each call with valid measures to one.

    The features are the standardized logarithms of jitter, packet loss and round-trip time, so all
    three must be finite and non-negative. ``cluster`` ranges from 0 (best conditions) to 3.
    """
    measures = (
        F.col("quality")[name].cast("double").alias(name) for name in NETWORK_MEASURES
    )
    scores = read_table(spark, data_dir, "call_scores").select(
        "call_id", "scored_ms", *measures
    )
    calls = filter_valid_measures(scores, NETWORK_MEASURES)
    return calls.withColumn(
        "cluster", fit_condition_clusters(calls, NETWORK_MEASURES).nearest()
    )


def call_score_regression(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a regression model on call measures and tags, and predict scores for later calls.

    ``predicted`` provides a score for unrated calls. The whole model, including its imputed values
    and vocabulary, is fitted only on calls scored before ``training_ends``.
    """
    scores = read_table(spark, data_dir, "call_scores")
    is_training = F.col("scored_ms") < datetime_to_millis(training_ends)
    model = call_outcomes.train_score_model(scores.filter(is_training))
    predictions = call_outcomes.predict_scores(model, scores.filter(~is_training))
    return predictions.select("call_id", "scored_ms", "score", "predicted")


def call_complaint_stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_ends: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a complaint model, then use it to score a stream of later calls.

    ``probability`` lets support contact a caller before they complain. A rerun with the same
    ``output_dir`` loads the saved model and scores only new files.
    """
    work_dir = resolve_output_dir(spark, output_dir, "complaint-scoring")
    scores = read_table(spark, data_dir, "call_scores")
    is_training = F.col("scored_ms") < datetime_to_millis(training_ends)
    model = load_or_train_model(
        spark,
        f"{work_dir}/model",
        lambda: call_outcomes.train_complaint_model(scores.filter(is_training)),
    )

    path = table_path(data_dir, "call_scores")
    incoming_calls = stream_files(spark, path, scores.schema).filter(~is_training)
    predictions = call_outcomes.predict_complaints(model, incoming_calls)
    probabilities = predictions.select(
        "call_id", "scored_ms", "complaint", "probability"
    )
    settings = StreamSettings.single_delivery(path, work_dir, "complaint-scoring")
    return run_until_drained(AppendStream(probabilities, settings))


def metric_next_hour_forecast(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Fit each metric's daily seasonality and make one-hour-ahead forecasts after the cutoff.

    Each ``forecast`` uses only the time of day and earlier hours. For evaluation, the result also
    includes the ``actual`` mean and a ``baseline``, the mean of the training data.
    """
    hourly = compute_window_means(
        read_table(spark, data_dir, "call_metrics"), ["metric"], "1 hour"
    )
    return next_hour_forecasts(
        hourly, ["metric"], F.col("window_start") < utc_literal(training_ends)
    )
