"""Tests for jobs with no exact SQL equivalent, against brute-force results on the same tables."""

from collections import Counter
from datetime import timedelta
from statistics import mean, stdev

import pyarrow.parquet as pq
import pytest

from callgauge.monitoring.tasks import COST_MEASURES
from callgauge.plans import get_all_jobs
from tests.support import (
    assert_near_rank,
    assert_rows_equal,
    run_duckdb,
    query_sorted_groups,
    to_tuples,
)

JOBS = get_all_jobs()
UPPER_PROBABILITIES = (0.5, 0.95, 0.99)


def index_by_key(result, n_key_columns):
    rows = to_tuples(result)
    by_key = {row[:n_key_columns]: row[n_key_columns:] for row in rows}
    assert len(by_key) == len(rows) > 0
    return by_key


def assert_percentiles(estimates, sorted_values, probabilities, error):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert_near_rank(estimate, sorted_values, probability, error)


def last_three_days(daily, key, day):
    days = (daily.get((key, day - timedelta(days=offset)), []) for offset in range(3))
    return sorted(value for values in days for value in values)


@pytest.mark.parametrize("settings", [{}, {"relative_error": 0.002}])
def test_score_quartiles(spark, data_dir, settings):
    scores = query_sorted_groups(
        data_dir, "SELECT score FROM call_scores WHERE NOT isnan(score)"
    )[()]
    quartiles = dict(to_tuples(JOBS["score_quartiles"](spark, data_dir, **settings)))
    assert list(quartiles) == ["p25", "p50", "p75"]
    error = settings.get("relative_error", 0.25)
    assert_percentiles(quartiles.values(), scores, (0.25, 0.5, 0.75), error)


def test_metric_tail_percentiles(spark, data_dir):
    labels = {
        "p1": 0.01,
        "p50": 0.5,
        "p90": 0.9,
        "p95": 0.95,
        "p99": 0.99,
        "p99.9": 0.999,
    }
    series = query_sorted_groups(
        data_dir,
        "SELECT metric, country_code, value FROM call_metrics WHERE NOT isnan(value)",
    )
    result = index_by_key(JOBS["metric_tail_percentiles"](spark, data_dir), 3)
    assert len(result) == len(series) * len(labels)
    for key, values in series.items():
        estimates, sample_counts = zip(*(result[*key, label] for label in labels))
        assert set(sample_counts) == {len(values)}
        assert_percentiles(estimates, values, labels.values(), 0.0001)


def test_metric_stream_percentiles(spark, data_dir):
    hourly = query_sorted_groups(
        data_dir,
        """
        SELECT metric, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, value
        FROM call_metrics WHERE NOT isnan(value)
        QUALIFY hour_start + INTERVAL 90 MINUTES <= max(event_time) OVER ()
        """,
    )
    result = index_by_key(JOBS["metric_stream_percentiles"](spark, data_dir), 2)
    assert result.keys() == hourly.keys()
    for key, (sample_count, *estimates) in result.items():
        assert sample_count == len(hourly[key])
        assert_percentiles(estimates, hourly[key], UPPER_PROBABILITIES, 0.01)


def test_call_numeric_summary(spark, data_dir):
    paths = [
        "duration_s",
        "score",
        "quality.jitter_ms",
        "quality.loss_pct",
        "quality.rtt_ms",
    ]
    paths += ["quality.post_dial_ms", "quality.packets.sent", "quality.packets.lost"]
    result = index_by_key(JOBS["call_numeric_summary"](spark, data_dir), 1)
    assert len(result) == len(paths)
    for path in paths:
        finite_sql = f"SELECT {path}::DOUBLE AS x FROM call_scores WHERE isfinite(x)"
        values = query_sorted_groups(data_dir, finite_sql)[()]
        exact_stats = len(values), values[0], mean(values), values[-1], stdev(values)
        summary = result[path.replace(".", "_"),]
        assert summary[:5] == pytest.approx(exact_stats)
        assert_percentiles(summary[5:], values, (0.25, 0.5, 0.75), 0.001)


@pytest.mark.parametrize(
    "job, group",
    [
        ("task_metric_distributions", "executor_id"),
        (
            "task_metric_timeline",
            "time_bucket(INTERVAL 10 MINUTES, epoch_ms(finish_ms))",
        ),
    ],
)
def test_task_distributions(spark, data_dir, job, group):
    measures = {name: f"metrics.{name}" for name in COST_MEASURES}
    selects = (
        f"SELECT app_name, app_id, {group}, '{name}', {x} FROM task_ends WHERE {x} IS NOT NULL"
        for name, x in (measures | {"duration_ms": "finish_ms - launch_ms"}).items()
    )
    samples = query_sorted_groups(data_dir, " UNION ALL ".join(selects))
    result = index_by_key(JOBS[job](spark, data_dir), 4)
    assert result.keys() == samples.keys()
    for key, values in samples.items():
        assert result[key][:4] == (len(values), values[0], values[-1], sum(values))
        assert_percentiles(result[key][4:], values, UPPER_PROBABILITIES, 0.01)


def test_approx_distinct_column_values(spark, data_dir):
    result = index_by_key(JOBS["approx_distinct_column_values"](spark, data_dir), 1)
    assert [name for (name,) in result] == run_duckdb(
        data_dir, "FROM call_metrics"
    ).column_names
    for (name,), (estimate, non_null) in result.items():
        counts_sql = f"SELECT count(DISTINCT {name}), count({name}) FROM call_metrics"
        [(distinct, expected_non_null)] = to_tuples(run_duckdb(data_dir, counts_sql))
        assert non_null == expected_non_null
        assert abs(estimate - distinct) <= 0.05 * distinct + 1


def test_stored_distinct_accounts_after_rerun(spark, data_dir, tmp_path):
    daily = query_sorted_groups(
        data_dir,
        """
        SELECT country_code, epoch_ms(scored_ms)::DATE, account_id
        FROM call_scores WHERE account_id IS NOT NULL
        """,
    )
    JOBS["stored_distinct_accounts"](spark, data_dir, str(tmp_path))
    result = index_by_key(
        JOBS["stored_distinct_accounts"](spark, data_dir, str(tmp_path)), 2
    )
    assert result.keys() == daily.keys()
    for key, (row_count, *estimates) in result.items():
        assert row_count == len(daily[key])
        for estimate, accounts in zip(
            estimates, (daily[key], last_three_days(daily, *key))
        ):
            assert estimate >= 1
            assert abs(estimate - len(set(accounts))) <= 0.05 * len(set(accounts)) + 2


def test_stored_percentile_summaries_after_rerun(spark, data_dir, tmp_path):
    daily = query_sorted_groups(
        data_dir,
        """
        SELECT metric, event_time::DATE, value
        FROM call_metrics WHERE event_time IS NOT NULL AND isfinite(value)
        """,
    )
    JOBS["stored_percentile_summaries"](spark, data_dir, str(tmp_path))
    result = index_by_key(
        JOBS["stored_percentile_summaries"](spark, data_dir, str(tmp_path)), 2
    )
    assert result.keys() == daily.keys()
    for key, summary in result.items():
        values = last_three_days(daily, *key)
        assert summary[:3] == (len(values), values[0], values[-1])
        assert_percentiles(summary[3:], values, (0.5, 0.95), 0.02)


def test_expand_tags_discovered(spark, data_dir, tmp_path):
    profiles = run_duckdb(data_dir, "FROM user_profiles")
    tag_counts = Counter(
        tag for *_, tags in to_tuples(profiles) for tag in set(tags or ()) - {None}
    )
    result = index_by_key(
        JOBS["expand_tags_discovered"](spark, data_dir, f"{tmp_path}/wide"), 1
    )
    wide = pq.read_table(tmp_path / "wide")

    assert_rows_equal(wide.select(profiles.column_names), to_tuples(profiles))
    assert len(
        {name.lower() for name in wide.column_names}
    ) == profiles.num_columns + len(tag_counts)
    assert len(result) == len(tag_counts)
    case_variant_counts = Counter(tag.lower() for tag in tag_counts)
    for (tag,), (name, ones, zeros) in result.items():
        assert (ones, zeros) == (tag_counts[tag], len(profiles) - tag_counts[tag])
        assert name == f"tags_{tag}" or case_variant_counts[tag.lower()] > 1
        for flag, tags in to_tuples(wide.select([name, "tags"])):
            assert flag == (tag in (tags or ()))


def test_rollup_compaction(spark, data_dir):
    expected_sql = """
        SELECT event_time::DATE, metric,
               count(DISTINCT (arrived_at::DATE, country_code,
                               time_bucket(INTERVAL 10 MINUTES, event_time))),
               count(*), 1
        FROM call_metrics WHERE event_time IS NOT NULL GROUP BY 1, 2
    """
    result = JOBS["rollup_compaction"](spark, data_dir).toArrow()
    assert_rows_equal(
        result.drop_columns("files_before"),
        to_tuples(run_duckdb(data_dir, expected_sql)),
    )
    assert max(result["files_before"].to_pylist()) > 1


def test_metric_stream_progress_after_rerun(spark, data_dir, tmp_path):
    expected_sql = """
        SELECT arrived_at::DATE AS day, count(*), date_trunc('millisecond', min(event_time)),
               date_trunc('millisecond', max(event_time)) AS newest,
               max(newest) OVER (ORDER BY day) - INTERVAL 30 MINUTES
        FROM call_metrics GROUP BY day
    """
    JOBS["metric_stream_progress"](spark, data_dir, str(tmp_path))
    result = JOBS["metric_stream_progress"](spark, data_dir, str(tmp_path)).toArrow()
    assert_rows_equal(
        result.drop_columns("processed_rate"),
        to_tuples(run_duckdb(data_dir, expected_sql)),
    )
    assert min(result["processed_rate"].to_pylist()) > 0
