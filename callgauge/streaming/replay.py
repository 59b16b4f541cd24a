"""Replay stored data through a stream to process a backlog or test against historical data."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callgauge.sources.deliveries import (
    Deliveries,
    daily_deliveries,
    find_undelivered_rows,
)
from callgauge.sources.files import FileSystem
from callgauge.streaming.endpoints import Stream
from callgauge.streaming.settings import RollupSettings
from callgauge.streaming.supervisor import DEFAULT_POLICY, RestartPolicy, supervise

# Factory that builds a new stream for each start or restart.
StreamBuilder = Callable[[SparkSession, RollupSettings], Stream]

_INBOX = "inbox"


def run_until_drained(
    stream: Stream, policy: RestartPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run a ``stop_when_drained`` stream, restarting it on failure, and return its output."""
    supervise(stream.start, policy=policy)
    return stream.emitted()


def replay_daily(
    df: DataFrame, day: Column, build_stream: StreamBuilder, work_dir: str, name: str
) -> DataFrame:
    """Replay ``df`` through a supervised stream one ``day`` at a time and return the output.

    Only rows already delivered to ``work_dir`` are skipped. Like any streaming checkpoint
    location, ``work_dir`` must be on a file system with atomic renames.
    """
    with stage_pending_deliveries(df, day, work_dir) as deliveries:
        return replay(deliveries, build_stream, work_dir, name)


def stage_pending_deliveries(
    df: DataFrame, day: Column, work_dir: str
) -> AbstractContextManager[Deliveries]:
    """Stage the rows of ``df`` not yet delivered to ``work_dir`` as daily deliveries."""
    return daily_deliveries(
        find_undelivered_rows(df, day, f"{work_dir}/{_INBOX}"), day, work_dir
    )


def replay(
    deliveries: Deliveries,
    build_stream: StreamBuilder,
    work_dir: str,
    name: str,
    policy: RestartPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Process deliveries sequentially through a supervised stream, one batch per delivery."""
    spark = deliveries.spark
    input_dir = f"{work_dir}/{_INBOX}"
    settings = RollupSettings.single_delivery(input_dir, work_dir, name)
    settings = replace(settings, stop_when_drained=False, timed_trigger=False)
    FileSystem(spark, work_dir).make_folder(input_dir)

    def process_deliveries(queries: Sequence[StreamingQuery]) -> None:
        [query] = queries
        # After a failure, finish the previous delivery before adding the next one.
        query.processAllAvailable()
        while query.isActive and deliveries.land_next(input_dir):
            query.processAllAvailable()
        if error := query.exception():
            raise error

    supervise(
        lambda: build_stream(spark, settings).start(),
        policy=policy,
        attend=process_deliveries,
    )
    return build_stream(spark, settings).emitted()
