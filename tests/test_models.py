"""Tests for model holdout accuracy, data leakage and robustness to edge-case input."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgauge.functions.times import datetime_to_millis
from callgauge.models.call_outcomes import predict_scores, train_score_model
from callgauge.models.conditions import fit_condition_clusters
from callgauge.models.forecast import next_hour_forecasts
from callgauge.plans.learning import jobs
from callgauge.sources.tables import read_table, table_path
from tests.support import (
    assert_rows_equal,
    at,
    get_data_dir,
    run_duckdb,
    query_sorted_groups,
    to_tuples,
)

TRAINING_CUTOFF_MS = datetime_to_millis(jobs.TRAINING_CUTOFF)
MEASURES = ["jitter_ms", "loss_pct", "rtt_ms"]


@pytest.fixture
def sample_dir():
    return get_data_dir("sf0.01")


def get_holdout_calls(data_dir, label_col):
    query = f"SELECT call_id, scored_ms, {label_col} FROM call_scores WHERE scored_ms >= {TRAINING_CUTOFF_MS}"
    return to_tuples(run_duckdb(data_dir, query))


def evaluate_clusters(result):
    """Return the fraction of rows nearest their own centroid and the unexplained variance ratio."""
    calls_pdf = result.to_pandas()
    points, labels = (
        np.log1p(calls_pdf[MEASURES].to_numpy()),
        calls_pdf.cluster.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    assert calls_pdf.groupby(MEASURES).cluster.nunique().max() == 1
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[np.arange(len(points)), labels]
    return (
        np.mean(sq_errors == sq_distances.min(axis=1)),
        sq_errors.sum() / (points**2).sum(),
    )


def test_clusters_explain_most_of_sample_variance(spark, sample_dir):
    nearest_centroid_rate, unexplained_variance = evaluate_clusters(
        jobs.call_quality_clusters(spark, sample_dir).toArrow()
    )
    assert nearest_centroid_rate >= 0.97
    assert unexplained_variance <= 0.25


def test_edge_case_calls_with_valid_measures_are_clustered(spark, awkward_dir):
    valid_predicate = " AND ".join(
        f"isfinite(quality.{name}) AND quality.{name} >= 0" for name in MEASURES
    )
    expected = run_duckdb(
        awkward_dir,
        f"SELECT call_id, scored_ms FROM call_scores WHERE {valid_predicate}",
    )
    result = jobs.call_quality_clusters(spark, awkward_dir).toArrow()
    assert_rows_equal(result.select(["call_id", "scored_ms"]), to_tuples(expected))
    assert evaluate_clusters(result)[0] >= 0.97


def test_clustering_handles_fewer_points_than_clusters_and_constant_feature(frame):
    calls_df = frame("a double, b double", [(1.0, 0.1), (1.0, 0.1), (90.0, 0.1)])
    clustered_df = calls_df.select(
        "a", fit_condition_clusters(calls_df, ["a", "b"]).nearest()
    )
    assert_rows_equal(clustered_df, [(1.0, 0), (1.0, 0), (90.0, 1)])


def test_score_model_outperforms_training_mean_baseline(spark, sample_dir):
    training_sql = f"SELECT score FROM call_scores WHERE isfinite(score) AND scored_ms < {TRAINING_CUTOFF_MS}"
    training_mean = np.mean(query_sorted_groups(sample_dir, training_sql)[()])
    calls_pdf = jobs.call_score_regression(spark, sample_dir).toArrow().to_pandas()
    calls_pdf = calls_pdf[np.isfinite(calls_pdf.score)]
    assert len(calls_pdf) >= 500
    error = np.linalg.norm(calls_pdf.score - calls_pdf.predicted)
    assert error <= 0.55 * np.linalg.norm(calls_pdf.score - training_mean)


def test_complaint_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    calls_pdf = (
        jobs.call_complaint_stream_scoring(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    has_complaint = calls_pdf.complaint.to_numpy(bool)
    probabilities = calls_pdf.probability.to_numpy()
    assert len(calls_pdf) >= 500
    assert (
        np.mean(probabilities[has_complaint, None] > probabilities[~has_complaint])
        >= 0.75
    )
    assert probabilities.mean() == pytest.approx(has_complaint.mean(), abs=0.05)


def test_edge_case_calls_are_scored_without_label_leakage(spark, awkward_dir, tmp_path):
    result = jobs.call_score_regression(spark, awkward_dir).toArrow()
    assert_rows_equal(
        result.drop_columns("predicted"), get_holdout_calls(awkward_dir, "score")
    )
    assert all(1 <= score <= 5 for score in result["predicted"].to_pylist())

    masked_score = F.when(F.col("scored_ms") < TRAINING_CUTOFF_MS, F.col("score"))
    masked_df = read_table(spark, awkward_dir, "call_scores").withColumn(
        "score", masked_score
    )
    masked_df.write.parquet(table_path(tmp_path, "call_scores"))
    masked_predictions_df = jobs.call_score_regression(spark, str(tmp_path)).drop(
        "score"
    )
    assert_rows_equal(masked_predictions_df, to_tuples(result.drop_columns("score")))


def test_restart_scores_only_new_calls_and_reuses_model(spark, awkward_dir, tmp_path):
    calls_df = read_table(spark, awkward_dir, "call_scores")
    input_path = table_path(tmp_path, "call_scores")
    calls_df.write.parquet(input_path)
    first_result = jobs.call_complaint_stream_scoring(
        spark, str(tmp_path), f"{tmp_path}/work"
    ).toArrow()
    assert_rows_equal(
        first_result.drop_columns("probability"),
        get_holdout_calls(awkward_dir, "complaint"),
    )
    assert all(
        0 <= probability <= 1 for probability in first_result["probability"].to_pylist()
    )

    calls_df.withColumn("complaint", F.lit(True)).write.mode("append").parquet(
        input_path
    )
    combined_df = jobs.call_complaint_stream_scoring(
        spark, str(tmp_path), f"{tmp_path}/work"
    )
    assert_rows_equal(
        combined_df.drop("complaint"),
        to_tuples(first_result.drop_columns("complaint")) * 2,
    )


@pytest.mark.parametrize(
    "label, score, chance", [(None, 3.0, 0.5), (1, 1.0, 1.0), (0, 1.0, 0.0)]
)
def test_models_handle_null_or_constant_labels(
    spark, awkward_dir, tmp_path, label, score, chance
):
    label_cols = {
        "score": F.lit(label).cast("double"),
        "complaint": F.lit(label).cast("boolean"),
    }
    calls_df = read_table(spark, awkward_dir, "call_scores").withColumns(label_cols)
    calls_df.write.parquet(table_path(tmp_path, "call_scores"))
    scores_df = jobs.call_score_regression(spark, str(tmp_path))
    assert to_tuples(scores_df.select("predicted").distinct()) == [(score,)]
    probabilities_df = jobs.call_complaint_stream_scoring(spark, str(tmp_path))
    assert to_tuples(probabilities_df.select("probability").distinct()) == [(chance,)]


def test_score_model_learns_rare_tag_among_many_common_tags(spark, empty_dir):
    tagged_df = spark.range(4003).selectExpr(
        "array(if(id < 4000, string(id % 1000), 'rare')) AS tags",
        "if(id < 4000, 4D, 1D) AS score",
    )
    empty_df = read_table(spark, empty_dir, "call_scores")
    calls_df = empty_df.unionByName(tagged_df, allowMissingColumns=True)
    predictions_df = (
        predict_scores(train_score_model(calls_df), calls_df)
        .groupBy("score")
        .avg("predicted")
    )
    assert dict(to_tuples(predictions_df)) == pytest.approx(
        {1.0: 1.0, 4.0: 4.0}, abs=0.1
    )


def test_forecasts_cover_all_holdout_hours_for_trained_metrics(spark, data_dir):
    expected_sql = """
        SELECT metric, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, avg(value) AS actual,
               avg(actual) FILTER (hour_start < '2019-01-04') OVER (PARTITION BY metric) AS baseline
        FROM call_metrics WHERE isfinite(value) GROUP BY metric, hour_start
        QUALIFY hour_start >= '2019-01-04' AND baseline IS NOT NULL
    """
    result = jobs.metric_next_hour_forecast(spark, data_dir).toArrow()
    assert_rows_equal(
        result.drop_columns("forecast"), to_tuples(run_duckdb(data_dir, expected_sql))
    )
    assert all(map(math.isfinite, result["forecast"].to_pylist()))


def test_forecasts_outperform_baseline(spark, sample_dir):
    forecasts_pdf = (
        jobs.metric_next_hour_forecast(spark, sample_dir).toArrow().to_pandas()
    )
    for metric in ("jitter_ms", "packet_loss_pct", "round_trip_ms", "audio_level_db"):
        metric_pdf = forecasts_pdf[forecasts_pdf.metric == metric]
        assert (
            abs(metric_pdf.actual - metric_pdf.forecast).mean()
            <= 0.85 * abs(metric_pdf.actual - metric_pdf.baseline).mean()
        )


def test_forecasts_have_no_lookahead_bias(frame):
    def get_forecasts(level_shift):
        hours = [at(f"{hour:02d}:00", day) for day in (1, 2, 3) for hour in range(24)]
        means = [
            ("m", t, t.day + t.hour / 9 + level_shift * (t >= at("12:00", 3)))
            for t in hours
        ]
        hourly_df = frame(
            "metric string, window_start timestamp_ntz, mean double", means
        )
        result_df = next_hour_forecasts(
            hourly_df, ["metric"], F.day("window_start") < 3
        )
        return [forecast for *_, forecast in sorted(to_tuples(result_df))]

    baseline = get_forecasts(0)
    shifted = get_forecasts(50)
    assert shifted[:13] == pytest.approx(baseline[:13])
    assert shifted[13] > baseline[13] + 1
