"""Record streaming query events in the Spark event log format."""

import json
import logging
import threading
import uuid
from datetime import UTC, datetime
from itertools import count
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from callgauge.operators.event_clock import unshift_progress_times
from callgauge.sources.files import FileSystem

log = logging.getLogger(__name__)

_EVENT_PREFIX = "org.apache.spark.sql.streaming.StreamingQueryListener$"
_FLUSH_TIMEOUT_SECONDS = 120


class StreamJournal(StreamingQueryListener):
    """Context manager that logs the start, progress and termination events of a named stream.

    The journal is a rolling event log in a new directory under ``root``. ``read_log_lines`` and
    all stream monitors can read it while the stream runs, even with Spark's event log disabled.
    With ``on_event_clock``, event times are shifted back to their original values before logging.
    This is for streams that use ``shift_and_watermark``, as this library's streams do.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stream_name: str,
        on_event_clock: bool = True,
    ):
        self.folder = f"{root}/journal-{uuid.uuid4().hex}"
        self._session = spark
        self._stream_name = stream_name
        self._on_event_clock = on_event_clock
        self._files = FileSystem(spark, root)
        self._numbers = count(1)
        self._open_runs: set[uuid.UUID] = set()
        self._run_closed = threading.Condition()

    def __enter__(self) -> Self:
        sc = self._session.sparkContext
        app_info = {
            "App Name": sc.appName,
            "App ID": sc.applicationId,
            "Timestamp": sc.startTime,
        }
        self._write("SparkListenerApplicationStart", app_info)
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *exc_info) -> None:
        # Spark delivers events on another thread. Wait for termination, each run's final event.
        with self._run_closed:
            all_terminated = self._run_closed.wait_for(
                lambda: not self._open_runs, _FLUSH_TIMEOUT_SECONDS
            )
        self._session.streams.removeListener(self)
        if not all_terminated:
            raise TimeoutError(f"the journal never heard {self._stream_name} terminate")

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._stream_name:
            self._open_runs.add(event.runId)
            details = {"name": event.name, "timestamp": event.timestamp}
            self._write_query_event(event, details)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId in self._open_runs:
            log.info(
                "%s batch %d: %d rows",
                progress.name,
                progress.batchId,
                progress.numInputRows,
            )
            report = json.loads(progress.json)
            if self._on_event_clock and "eventTime" in report:
                report["eventTime"] = unshift_progress_times(report["eventTime"])
            self._write(f"{_EVENT_PREFIX}QueryProgressEvent", {"progress": report})

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId in self._open_runs:
            now = (
                datetime.now(UTC)
                .isoformat(timespec="milliseconds")
                .replace("+00:00", "Z")
            )
            self._write_query_event(
                event, {"exception": event.exception, "timestamp": now}
            )
            with self._run_closed:
                self._open_runs.discard(event.runId)
                self._run_closed.notify_all()

    def _write_query_event(
        self, event: QueryStartedEvent | QueryTerminatedEvent, details: dict
    ) -> None:
        id_fields = {"id": str(event.id), "runId": str(event.runId)}
        self._write(_EVENT_PREFIX + type(event).__name__, id_fields | details)

    def _write(self, event_type: str, fields: dict) -> None:
        line = json.dumps({"Event": event_type, **fields})
        self._files.publish_text(
            self.folder, f"events_{next(self._numbers)}_journal", line + "\n"
        )
