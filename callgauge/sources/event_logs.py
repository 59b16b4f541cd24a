"""Parse Spark event log lines into typed events."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from callgauge.sources.scratch import temporary_folder
from callgauge.sources.tables import write_table

# The fields used by the monitors, named as in Spark's event logs. "Event" is a variant so that
# its JSON type can be checked; rates are strings because they can be "NaN".
EVENT_SCHEMA = """
    Event variant,
    `App Name` string, `App ID` string, Timestamp bigint,
    `Executor ID` string, `Removed Reason` string,
    `Executor Info` struct<Host: string, `Total Cores`: int>,
    `Stage ID` bigint, `Stage Attempt ID` int, `Task Type` string,
    `Task End Reason` struct<
        Reason: string, `Class Name`: string, `Full Stack Trace`: string, Description: string,
        Message: string, `Loss Reason`: string, `Kill Reason`: string, `Executor ID`: string,
        `Exit Caused By App`: boolean, `Job ID`: bigint, `Attempt Number`: bigint>,
    `Task Info` struct<
        `Task ID`: bigint, Index: int, Attempt: int, `Executor ID`: string, Host: string,
        `Launch Time`: bigint, `Finish Time`: bigint, Failed: boolean>,
    `Task Metrics` struct<
        `Executor CPU Time`: bigint, `Executor Run Time`: bigint, `JVM GC Time`: bigint,
        `Disk Bytes Spilled`: bigint, `Memory Bytes Spilled`: bigint,
        `Peak Execution Memory`: bigint, `Result Size`: bigint,
        `Executor Deserialize Time`: bigint, `Executor Deserialize CPU Time`: bigint,
        `Result Serialization Time`: bigint,
        `Input Metrics`: struct<`Records Read`: bigint, `Bytes Read`: bigint>,
        `Output Metrics`: struct<`Records Written`: bigint, `Bytes Written`: bigint>>,
    executionId bigint, time bigint, description string,
    id string, runId string, name string, timestamp string, exception string,
    progress struct<
        id: string, runId: string, name: string, timestamp: string, batchId: bigint,
        durationMs: struct<
            triggerExecution: bigint, addBatch: bigint, queryPlanning: bigint, walCommit: bigint>,
        eventTime: struct<min: string, avg: string, max: string, watermark: string>,
        stateOperators: array<struct<
            numRowsTotal: bigint, numRowsUpdated: bigint, numRowsDroppedByWatermark: bigint>>,
        sources: array<struct<
            description: string, startOffset: string, endOffset: string, numInputRows: bigint,
            inputRowsPerSecond: string, processedRowsPerSecond: string>>,
        sink: struct<description: string>,
        observedMetrics: map<string, map<string, string>>>
"""

# Maps each monitoring feed to the "Event" name suffixes routed to it.
FEEDS = {
    "applications": ("ApplicationStart", "ApplicationEnd"),
    "task_ends": ("TaskEnd",),
    "executor_changes": ("ExecutorAdded", "ExecutorRemoved"),
    "sql_events": ("SQLExecutionStart", "SQLExecutionEnd"),
    "stream_progress": ("QueryProgressEvent",),
    "stream_lifecycle": ("QueryStartedEvent", "QueryTerminatedEvent"),
}
OTHER = "other"
QUARANTINE = "quarantine"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "stumbled",
}


def feed_prefilter(feeds: Iterable[str]) -> Column:
    """Build a cheap predicate on ``line`` to skip parsing lines that cannot belong to ``feeds``."""
    suffixes = [suffix for feed in feeds for suffix in FEEDS[feed]]
    # JSON can encode any character as a Unicode escape, so lines containing one are always parsed.
    return reduce(or_, (F.col("line").contains(text) for text in [*suffixes, "\\u"]))


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse each line once into ``event_name``, an ``event`` struct and a ``feed`` name.

    ``event_kind`` is the event name without its package and outer class.
    A line is valid if it is exactly one JSON object whose "Event" is a string. Invalid lines
    have a null kind, are routed to the quarantine feed and keep their raw text in ``line``.
    """
    # ``from_json`` ignores anything after the first complete value. Wrap the line in an array that
    # ends with a sentinel, so trailing content either fails the parse or displaces the sentinel.
    # The sentinel is random per call, so no input line can spoof it.
    sentinel = uuid.uuid4().hex
    wrapped_json = F.concat(
        F.lit('{"values":['), "line", F.lit(f',{{"name":"{sentinel}"}}]}}')
    )
    # The permissive parser tolerates type mismatches, but also some malformed JSON. Reparse the few
    # lines flagged as corrupt without the typed fields, so that only syntax errors are flagged.
    untyped = F.from_json(
        wrapped_json,
        _envelope_schema(StructType().add("name", "string")),
        _JSON_OPTIONS,
    )

    def unwrap_event(envelope: Column) -> Column:
        values = envelope["values"]
        is_single_value = (F.size(values) == 2) & (F.get(values, 1)["name"] == sentinel)
        is_well_formed = envelope["stumbled"].isNull() | untyped["stumbled"].isNull()
        return F.when(is_single_value & is_well_formed, F.get(values, 0))

    # The generator blocks predicate pushdown, so downstream filters cannot repeat the parse.
    values = F.transform(F.array(_parse_typed(wrapped_json)), unwrap_event)
    parsed_df = lines.withColumn("value", F.explode_outer(values))
    event = F.col("value")
    is_valid = F.schema_of_variant(event["Event"]) == "STRING"
    events_df = parsed_df.withColumn(
        "event_name", F.when(is_valid, event["Event"].cast("string"))
    )

    name = F.col("event_name")
    feed = F.when(name.isNull(), QUARANTINE)
    for feed_name, suffixes in FEEDS.items():
        feed = feed.when(reduce(or_, map(name.endswith, suffixes)), feed_name)
    return events_df.select(
        "log_dir",
        "line_no",
        name,
        F.substring_index(F.substring_index(name, ".", -1), "$", -1).alias(
            "event_kind"
        ),
        F.when(name.isNotNull(), event.dropFields("Event")).alias("event"),
        F.when(name.isNull(), F.col("line")).alias("line"),
        feed.otherwise(OTHER).alias("feed"),
    )


def _envelope_schema(event_schema: StructType) -> StructType:
    """Return a schema with a ``values`` array and the corrupt-record column ``stumbled``."""
    return StructType().add("values", ArrayType(event_schema)).add("stumbled", "string")


def _parse_typed(wrapped_json: Column) -> Column:
    schema = StructType.fromDDL(EVENT_SCHEMA)
    # Spark SQL is case-insensitive, so rename "Timestamp" to avoid colliding with "timestamp".
    renamed_schema = StructType(
        [
            StructField("time_ms", f.dataType) if f.name == "Timestamp" else f
            for f in schema
        ]
    )
    return F.from_json(wrapped_json, _envelope_schema(schema), _JSON_OPTIONS).cast(
        _envelope_schema(renamed_schema)
    )


@contextmanager
def staged_events(lines: DataFrame) -> Iterator[DataFrame]:
    """Stage the parsed events as Parquet partitioned by feed, and delete them on exit.

    JSON is parsed once; downstream steps read only the partitions and fields they need.
    """
    with temporary_folder(lines.sparkSession, "events") as temp_dir:
        yield write_table(parse_events(lines), f"{temp_dir}/parsed", ["feed"])
