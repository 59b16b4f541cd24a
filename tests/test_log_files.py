"""Collecting a growing folder of event logs. All lines are made up for the tests."""

import gzip
from unittest import mock

import pytest
import zstandard
from py4j.protocol import MEMORY_COMMAND_NAME

from callgauge.session import session_settings
from callgauge.sources.files import FileSystem
from callgauge.sources.log_files import ingest_log_lines, with_positions
from tests.support import to_tuples

COMPRESSORS = {".gz": gzip.compress, ".zstd": zstandard.compress}


@pytest.fixture
def write_log(tmp_path):
    def write(name, *lines):
        path = tmp_path / "the logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(f"{line}\n" for line in lines).encode()
        path.write_bytes(COMPRESSORS.get(path.suffix, bytes)(content))
        return path

    return write


@pytest.fixture
def collect(spark, tmp_path):
    """Ingest the logs and return each log's lines in order, asserting positions are contiguous."""

    def collect_lines_by_log():
        lines_df = ingest_log_lines(spark, f"{tmp_path}/the logs/", f"{tmp_path}/lines")
        lines_by_log = {}
        for log, _, line, _, position in sorted(to_tuples(with_positions(lines_df))):
            lines_by_log.setdefault(log, []).append(line)
            assert position == len(lines_by_log[log])
        return lines_by_log

    return collect_lines_by_log


def test_line_order_is_preserved_across_splits_and_rolled_files(
    spark, tmp_path, write_log, collect
):
    lines = [str(i) for i in range(1200)]
    write_log("single", *lines)
    for part in range(12):
        write_log(
            f"rolled/events_{part + 1}_app.zstd", *lines[part * 100 : (part + 1) * 100]
        )
    # Every file, compressed or not, exceeds this partition size.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        ingest_log_lines(spark, f"{tmp_path}/the logs", f"{tmp_path}/lines")
    assert collect() == {"single": lines, "rolled": lines}


def test_ingest_appends_only_new_files(write_log, collect):
    special_name = "a+b %41 [1]*{é}"
    edge_case_lines = ["", " ", "same", "same", '{"cut']
    write_log(f"{special_name}.gz", *edge_case_lines)
    write_log("site/rolled/events_2_app", "second")
    assert collect() == {special_name: edge_case_lines, "site/rolled": ["second"]}

    write_log("site/rolled/events_2_app", "this is never read")
    write_log("site/rolled/events_1_app.zstd", "first")
    for _ in range(2):
        assert collect() == {
            special_name: edge_case_lines,
            "site/rolled": ["first", "second"],
        }


def test_in_progress_files_are_skipped_until_complete(write_log, collect):
    log_file = write_log("single.inprogress", "a")
    status_file = write_log("rolled/appstatus_x.inprogress")
    write_log("rolled/events_9_x", "b")
    write_log("rolled/events_10_x", "c")
    assert collect() == {"rolled": ["b"]}
    for path in (log_file, status_file):
        path.rename(path.with_suffix(""))
    assert collect() == {"single": ["a"], "rolled": ["b", "c"]}


def test_interrupted_ingest_has_no_effect(write_log, collect, monkeypatch):
    write_log("log", "a")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "move", lambda *_: 1 / 0)
        collect()
    assert collect() == {"log": ["a"]}


@pytest.mark.parametrize("name", ["log.lz4", "log.snappy", "rolled/events_1_x.lzf"])
def test_unsupported_compression_codec_is_rejected(write_log, collect, name):
    write_log(name, "a")
    with pytest.raises(ValueError, match="not supported"):
        collect()


def test_file_listing_excludes_hidden_files_and_includes_empty_files(
    write_log, collect
):
    for name in ("_draft", ".log.crc", "_day=1/log", "_metadata", "rolled/_x=1"):
        write_log(name, "hidden")
    write_log("rolled/appstatus_x.inprogress")
    write_log("rolled/events_1_x", "a")
    write_log("rolled/events_2_x")
    assert collect() == {"rolled": ["a"]}


def test_small_log_files_are_coalesced_into_few_tasks(
    spark, tmp_path, write_log, collect
):
    lines_by_log = {f"log-{i}": [str(i)] for i in range(300)}
    for log, lines in lines_by_log.items():
        write_log(f"{log}/events_1_app.zstd", *lines)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "small-logs")
    try:
        lines_df = ingest_log_lines(spark, f"{tmp_path}/the logs", f"{tmp_path}/lines")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small-logs"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= 2 * sc.defaultParallelism
    assert len(lines_df.inputFiles()) == 1
    assert collect() == lines_by_log


def test_file_discovery_avoids_per_file_jvm_calls(spark, tmp_path, write_log):
    client = spark.sparkContext._gateway._gateway_client

    def count_jvm_calls_on_rerun(num_logs):
        for i in range(num_logs):
            write_log(f"log-{i}", "a")
        ingest_log_lines(spark, f"{tmp_path}/the logs", f"{tmp_path}/lines-{num_logs}")
        with mock.patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            ingest_log_lines(
                spark, f"{tmp_path}/the logs", f"{tmp_path}/lines-{num_logs}"
            )
        # Exclude Py4J memory commands, which the garbage collector can send at any time.
        return sum(
            not call.args[0].startswith(MEMORY_COMMAND_NAME)
            for call in send_spy.call_args_list
        )

    single_file_calls = count_jvm_calls_on_rerun(1)
    multi_file_calls = count_jvm_calls_on_rerun(100)
    assert 0 < multi_file_calls <= single_file_calls
