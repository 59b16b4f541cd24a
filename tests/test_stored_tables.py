"""Tests for table storage under reruns, failures and out-of-order loads."""

from datetime import date
from itertools import permutations, product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from callgauge.functions.times import DAY_MS, date_of_millis
from callgauge.operators import rollup_store
from callgauge.operators.current_scores import CurrentScores
from callgauge.operators.maintenance import compact
from callgauge.plans.rollups.jobs import metric_rollup_backfill, rollup_compaction
from callgauge.plans.streams.jobs import metric_rollup_replay
from callgauge.session import session_settings
from callgauge.sources import scratch
from callgauge.sources.day_folders import (
    DAY_PARTITION_COLUMNS,
    read_day_partitions,
    overwrite_day_partitions,
)
from callgauge.sources.files import FileSystem
from callgauge.sources.folder_swap import overwrite_partitions
from callgauge.sources.tables import (
    read_repartitioned,
    read_table,
    table_path,
    write_table,
)
from callgauge.sources.versioned import LoadId, VersionedTable
from tests.support import (
    assert_rows_equal,
    at,
    write_stream_input,
    physical_plan,
    to_tuples,
)

NUMBERS_SCHEMA = "n int, part string"
SCORES_SCHEMA = (
    "call_id bigint, scored_ms bigint, score double, start_ms bigint, note string"
)
READINGS_SCHEMA = (
    "event_time timestamp_ntz, metric string, country_code string, value double, "
    "arrived_at timestamp_ntz"
)
# The second day's batch contains a late record for a window on the first day.
THREE_BATCH_ROWS = [
    (at("12:01", 1), "m", "MX", 1.0, at("12:05", 1)),
    (at("12:02", 1), "m", "MX", None, at("12:05", 1)),
    (at("12:03", 1), "m", "MX", 5.0, at("09:00", 2)),
    (at("08:00", 3), "m", "MX", 7.0, at("09:00", 3)),
]


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: VersionedTable(spark, str(tmp_path), ["part"], **options)


def test_append_is_idempotent_per_load_id(frame, open_table):
    df = frame(NUMBERS_SCHEMA, [(1, "a/b=c%"), (2, None)])
    for load_id in (
        LoadId("monday"),
        LoadId("monday"),
        LoadId("feed", 1),
        LoadId("feed", 0),
    ):
        open_table().append(df, load_id)
    assert_rows_equal(open_table().read(), to_tuples(df) * 2)
    assert open_table().partitions == {("a/b=c%",), (None,)}


def test_reads_have_snapshot_isolation(frame, open_table):
    open_table().replace(frame(NUMBERS_SCHEMA, [(1, "a"), (2, "b")]))
    snapshot_df = open_table().read()
    open_table().rebuild(frame(NUMBERS_SCHEMA, [(3, "b")]))
    assert_rows_equal(snapshot_df, [(1, "a"), (2, "b")])
    assert_rows_equal(open_table().read(), [(1, "a"), (3, "b")])
    assert [Path(folder).name for folder in open_table().superseded_folders()] == [
        "part=b"
    ]


def test_concurrent_writer_cannot_overwrite_commit(frame, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.replace(frame(NUMBERS_SCHEMA, [(1, "a")]))
    with pytest.raises(FileExistsError):
        second_writer.replace(frame(NUMBERS_SCHEMA, [(2, "a")]))
    assert to_tuples(open_table().read()) == [(1, "a")]


def test_compaction_recovers_from_crash_and_skips_compact_partitions(
    frame, open_table, fail_commit
):
    rows = [(0, "tidy"), *((n, "scattered") for n in range(1, 6))]
    for row in rows:
        open_table().append(frame(NUMBERS_SCHEMA, [row]), LoadId("rows", row[0]))
    already_compact_files = open_table().read([("tidy",)]).inputFiles()

    fail_commit(len(rows) + 1)
    with pytest.raises(OSError):
        compact(open_table(rows_per_file=3))
    assert_rows_equal(open_table().read(), rows)

    compact(open_table(rows_per_file=3))
    assert_rows_equal(open_table().read(), rows)
    assert len(open_table().read([("scattered",)]).inputFiles()) == 2
    assert open_table().read([("tidy",)]).inputFiles() == already_compact_files


def test_read_repartitions_only_single_small_file(spark, tmp_path):
    rows = [(n, "a") for n in range(1000)]
    write_stream_input(tmp_path / "folder.parquet", "id bigint, name string", rows)
    (tmp_path / "file.parquet").hardlink_to(tmp_path / "folder.parquet" / "0.parquet")
    file_df, dir_df = (
        read_repartitioned(spark, str(tmp_path), name, "id")
        for name in ("file", "folder")
    )
    assert "Exchange" in physical_plan(file_df) and "Exchange" not in physical_plan(
        dir_df
    )
    assert_rows_equal(file_df, rows)


def test_write_table_does_not_overwrite_existing_path(frame, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        write_table(frame(NUMBERS_SCHEMA, [(1, "a")]), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "kept"


def test_day_partition_overwrite_is_lossless_and_idempotent(
    spark, awkward_dir, tmp_path
):
    calls_df = read_table(spark, awkward_dir, "call_scores")
    for _ in range(2):
        overwrite_day_partitions(
            calls_df, date_of_millis(F.col("start_ms")), str(tmp_path)
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).drop(*DAY_PARTITION_COLUMNS),
        to_tuples(calls_df),
    )
    files = read_day_partitions(
        spark, str(tmp_path), [date(2019, 1, 2), date(2030, 1, 1)]
    ).inputFiles()
    assert files and all("/year=2019/month=1/day=2/" in file for file in files)


def test_reads_externally_written_day_partitions(spark, frame, tmp_path):
    df = frame(
        "n int, year int, month int, day int", [(1, 2019, 1, 2), (2, 2019, 1, 3)]
    )
    df.write.partitionBy(*DAY_PARTITION_COLUMNS).parquet(f"{tmp_path}/calls")
    assert to_tuples(
        read_day_partitions(spark, f"{tmp_path}/calls", [date(2019, 1, 3)])
    ) == [(2, 2019, 1, 3)]
    assert (
        to_tuples(read_day_partitions(spark, f"{tmp_path}/calls", [date(2019, 1, 4)]))
        == []
    )


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_upsert_is_order_independent_and_idempotent(spark, frame, tmp_path, order):
    batches = [
        [(1, 5, 4.0, 0, "first"), (2, 5, 3.0, 0, "only"), (3, 5, 1.0, 0, "first")],
        [(1, DAY_MS, 2.0, 0, "second"), (3, DAY_MS, None, None, None)],
        [(1, 2 * DAY_MS, 1.0, 0, "third"), (1, 2 * DAY_MS, None, 9, "unscored")],
    ]
    current_scores = CurrentScores(spark, str(tmp_path))
    for index in [*order, order[1]]:
        current_scores.upsert(frame(SCORES_SCHEMA, batches[index]))
    assert_rows_equal(
        current_scores.read(), [batches[2][0], batches[0][1], batches[1][1]]
    )


def test_interrupted_upsert_can_be_retried_and_purged(
    spark, frame, tmp_path, fail_commit
):
    rows = [(1, ms, 3.0, 0, None) for ms in (-(2**62), 0, 2**62)] + [
        (2, 0, 1.0, 0, "kept")
    ]
    fail_commit(4)
    with pytest.raises(OSError):
        CurrentScores(spark, str(tmp_path)).upsert(frame(SCORES_SCHEMA, rows))
    current_scores = CurrentScores(spark, str(tmp_path))
    assert_rows_equal(current_scores.read(), [rows[1], rows[3]])

    current_scores.upsert(frame(SCORES_SCHEMA, rows))
    current_scores.purge()
    assert_rows_equal(current_scores.read(), rows[2:])
    assert VersionedTable(spark, str(tmp_path)).read().count() == 2


def test_backfill_overwrites_only_affected_day_partitions(spark, frame, tmp_path):
    for rows in (THREE_BATCH_ROWS, [(at("06:00"), "", "MX", 2.0, at("06:05"))]):
        rollup_store.backfill(frame(READINGS_SCHEMA, rows), str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path)).select(
        "metric", "window_start", "total"
    )
    assert_rows_equal(stored_df, [("", at("06:00", 1), 1), ("m", at("08:00", 3), 1)])


@pytest.mark.parametrize("moves_before_the_crash", range(6))
def test_next_write_rolls_back_or_completes_interrupted_partition_overwrite(
    spark, frame, tmp_path, monkeypatch, moves_before_the_crash
):
    def write_rows(*rows):
        overwrite_partitions(
            frame(NUMBERS_SCHEMA, rows), str(tmp_path), ["part"], depth=1
        )

    original_move = FileSystem.move
    allowed_moves = iter(range(moves_before_the_crash))
    write_rows((1, "a"), (1, "b"))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            FileSystem,
            "move",
            lambda *args: (next(allowed_moves), original_move(*args)),
        )
        write_rows((2, "a"), (2, "b"))
    write_rows((3, "c"))
    version = 2 if moves_before_the_crash else 1
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [(version, "a"), (version, "b"), (3, "c")]
    )


def test_stream_output_is_read_only_and_corrected_by_separate_backfill(
    spark, frame, tmp_path
):
    watermark_row = (at("13:00", 1), "m", "MX", 9.0, at("13:00", 1))
    write_stream_input(
        table_path(tmp_path, "call_metrics"),
        READINGS_SCHEMA,
        [*THREE_BATCH_ROWS, watermark_row],
    )
    metric_rollup_replay(spark, str(tmp_path), f"{tmp_path}/stream")
    for job, subdir in product(
        (metric_rollup_backfill, rollup_compaction), ("", "/output")
    ):
        with pytest.raises(ValueError, match="output of a stream"):
            job(spark, str(tmp_path), f"{tmp_path}/stream{subdir}")

    backfill_dir = f"{tmp_path}/rebuilt"
    for readings, noon_total in (([], 2), ([*THREE_BATCH_ROWS[:3], watermark_row], 3)):
        rollup_store.backfill(frame(READINGS_SCHEMA, readings), backfill_dir)
        corrected_df = rollup_store.read_corrected(
            spark, f"{tmp_path}/stream/output", backfill_dir
        )
        assert_rows_equal(
            corrected_df["window_start", "total"],
            [(at("12:00"), noon_total), (at("13:00"), 1)],
        )
    assert spark.read.parquet(backfill_dir).dtypes == corrected_df.dtypes


def test_merge_resumes_and_rewrites_only_affected_partitions(
    spark, frame, tmp_path, fail_commit
):
    readings_df = frame(READINGS_SCHEMA, THREE_BATCH_ROWS)
    table_dir = str(tmp_path)
    fail_commit(4)
    with pytest.raises(OSError):
        rollup_store.merge_deliveries(readings_df, table_dir)
    first_day_files = set(VersionedTable(spark, table_dir).read().inputFiles())

    expected = [
        ("m", "MX", at("12:00", 1), 1.0, 3.0, 5.0, 3, 2, 2, date(2019, 1, 2)),
        ("m", "MX", at("08:00", 3), 7.0, 7.0, 7.0, 1, 1, 1, date(2019, 1, 3)),
    ]
    for _ in range(2):
        merged_df = rollup_store.merge_deliveries(readings_df, table_dir)
        assert_rows_equal(merged_df, expected)
    assert first_day_files and first_day_files < set(merged_df.inputFiles())


def test_temp_dir_is_created_in_shared_dir_and_cleanup_keeps_other_files(
    spark, tmp_path
):
    (tmp_path / "keep.txt").touch()
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs):
        with session_settings(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            with scratch.temporary_folder(spark, "work") as temp_dir:
                assert Path(temp_dir).is_dir() and Path(temp_dir).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        scratch.get_shared_dir(spark)
