"""Tests for the CLI and the streaming service's config file."""

import re
from pathlib import Path

import pytest

from callgauge.cli import main
from callgauge.plans import get_all_jobs
from callgauge.session import DEFAULT_SETTINGS, session_settings
from callgauge.streaming.service import ServiceConfig
from tests.support import at, get_data_dir, write_stream_input, to_tuples

REPOSITORY = Path(__file__).parents[1]


@pytest.fixture(autouse=True)
def shared_session(spark):
    """Share the test SparkSession with CLI commands and restore its config afterwards."""
    missing_defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, missing_defaults):
        yield


def test_list_prints_all_jobs(capsys):
    main(["list"])
    job_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert job_names == sorted(get_all_jobs())


def test_catalogue_lists_all_jobs():
    catalogue = (REPOSITORY / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == sorted(
        get_all_jobs()
    )


def test_describe_prints_job_description_and_settings(capsys):
    main(["describe", "watermark_delay_loss"])
    description = capsys.readouterr().out
    assert "watermark delays" in description and "delays_minutes=10,30," in description


@pytest.mark.parametrize(
    "job, setting, column, values",
    [
        ("score_quartiles", "probabilities=0.9,0.1", "percentile", {"p10", "p90"}),
        ("call_scores_day_scan", "days=2019-01-03", "day", {3}),
        (
            "metric_next_hour_forecast",
            "training_ends=2019-01-05",
            "day(hour_start)",
            {5},
        ),
    ],
)
def test_settings_are_passed_to_job(spark, tmp_path, job, setting, column, values):
    main(
        [
            "run",
            job,
            get_data_dir("sf0.001"),
            "--set",
            setting,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/result").selectExpr(column)
    assert {value for (value,) in to_tuples(result_df)} == values


@pytest.mark.parametrize(
    "job, option, complaint",
    [
        ("score_quartiles", "--set=colunm=score", "no setting colunm"),
        (
            "score_quartiles",
            "--set=relative_error=small",
            "relative_error: could not convert",
        ),
        ("score_quartiles", "--output-dir=somewhere", "stores nothing"),
        ("call_scores_upsert", "--set=purge=no", "purge: give true or false"),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, job, option, complaint):
    with pytest.raises(SystemExit):
        main(["run", job, get_data_dir("sf0.001"), option])
    assert complaint in capsys.readouterr().err


def test_max_tags_setting_is_passed_to_job():
    with pytest.raises(ValueError, match="more than 3 values"):
        main(
            [
                "run",
                "expand_tags_discovered",
                get_data_dir("sf0.001"),
                "--set",
                "max_tags=3",
            ]
        )


def test_run_prints_result(capsys):
    main(["run", "score_quartiles", get_data_dir("sf0.001")])
    assert "p75" in capsys.readouterr().out


def test_example_config_is_valid():
    config = ServiceConfig.from_file(REPOSITORY / "conf" / "rollups.toml")
    assert (config.stream.files_per_trigger, config.restart.max_restarts) == (1, 10)


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("[stream]\ninput_dir = 'a'\noutput_dir = 'b'", "checkpoint_dir must be set"),
        ("[stream]\nwindwo = '5 minutes'", "windwo"),
        ("[stream", "Expected"),
    ],
)
def test_invalid_config_fails_before_service_starts(tmp_path, capsys, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(["stream", f"{tmp_path}/settings.toml"])
    assert complaint in capsys.readouterr().err


def test_service_writes_rollups_and_journal_readable_by_monitors(spark, tmp_path):
    readings = [(at("12:01"), "m", 2.0), (at("12:06"), "m", 3.0)]
    write_stream_input(
        tmp_path / "inbox",
        "event_time timestamp_ntz, metric string, value double",
        readings,
    )
    (tmp_path / "settings.toml").write_text(f"""
        journal_dir = "{tmp_path}/journal"
        [stream]
        name = "from-settings"
        input_dir = "{tmp_path}/inbox"
        output_dir = "{tmp_path}/rollups"
        checkpoint_dir = "{tmp_path}/checkpoint"
        window = "5 minutes"
        watermark = "1 minute"
        files_per_trigger = "all"
        stop_when_drained = true
        """)
    main(["stream", f"{tmp_path}/settings.toml"])
    rollups_df = spark.read.parquet(f"{tmp_path}/rollups")
    assert to_tuples(rollups_df.select("window_end", "mean")) == [(at("12:05"), 2.0)]

    for _ in range(2):
        main(["collect-logs", f"{tmp_path}/journal", str(tmp_path)])
    report_df = get_all_jobs()["stream_monitor_report"](spark, str(tmp_path))
    assert to_tuples(report_df.select("stream_name", "input_rows", "starts")) == [
        ("from-settings", 2, 1)
    ]
