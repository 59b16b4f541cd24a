"""Read and write WARC archives of web pages, deduplicating identical payloads on write."""

from hashlib import sha1
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from callgauge.functions.columns import column
from callgauge.llm.frames import (
    skew_safe_join,
    bytes_or_empty,
    text_or_empty,
    workspace,
)
from callgauge.llm.tasks import Batches, map_batches
from callgauge.llm.warc_records import Record, gzip_member, parse_archive
from callgauge.sources.files import FileSystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_EPOCH = "1970-01-01 00:00:00"
_RECORDS_PER_BATCH = 1024
_RECORD_SCHEMA = (
    "archive string, offset bigint, length bigint, record_id string, record_type string, "
    "url string, date string, page_id string, refers_to string, stated_digest string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 1000,
    records_per_archive: int = 5000,
    compression_level: int = 3,
) -> None:
    """Write one record per row to ``.warc.gz`` archives in a new directory, ``output_dir``.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response and the rest as revisits of it; smaller payloads are all responses.
    ``captured_at`` gives each row's UTC timestamp. Output goes through Spark's file writer, so a
    task that runs twice commits only one file, on any file system.

    Null HTML defaults to an empty payload, a null or empty URL to ``about:blank``, and a null
    timestamp to the epoch. Whitespace in URLs is percent-encoded. Null ids sort lowest, and ties
    go to the largest record id. Duplicate rows produce duplicate records. Pages are never
    truncated, other columns are ignored, and empty input produces no records.
    """

    def compress_records(batches: Batches) -> Batches:
        for batch in batches:
            # Strip the trailing zero byte; the writer restores it as the line separator.
            members = [
                gzip_member(r.as_buffer(), compression_level)[:-1]
                for r in batch["record"]
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    captures = _build_captures(pages, captured_at, id_column, url_column, html_column)
    with workspace(pages.sparkSession, "warc") as materialize:
        capture = F.struct("page_id", "record_id", "url", "date")
        originals = (
            captures.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max(capture).alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        records = skew_safe_join(
            captures, materialize(originals), "digest", "left"
        ).select(_serialize_record())
        members = map_batches(records, compress_records, "member binary")
        writer = members.select(F.col("member").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_archive).text(
            output_dir, "none", lineSep="\0"
        )
    fs = FileSystem(pages.sparkSession, output_dir)
    for name in fs.names_in(output_dir):
        fs.move(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the uncompressed or gzipped archives under ``path``, returning one row per record.

    ``archive``, ``offset`` and ``length`` locate a record, and ``refers_to`` is the ``record_id``
    that a revisit references. ``payload_digest`` (hex SHA-1) and ``payload_bytes`` are computed
    from the stored payload, so they are null for revisits; ``stated_digest`` comes from the header.
    Each task holds one archive at a time. A corrupt archive fails the job with an error naming it.
    """
    row_type = to_arrow_type(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_archives(batches: Batches) -> Batches:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    for records in batched(
                        parse_archive(content.as_py()), _RECORDS_PER_BATCH
                    ):
                        rows = [
                            _record_to_row(archive, record, with_payloads)
                            for record in records
                        ]
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                except ValueError as error:
                    raise ValueError(f"{archive}: {error}") from error

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    records = map_batches(
        files.select("path", "content"), parse_archives, _RECORD_SCHEMA
    )
    casts = {
        "date": F.col("date").try_cast("timestamp_ntz"),
        "page_id": F.col("page_id").try_cast("bigint"),
    }
    records = records.withColumns(casts).withColumnRenamed("date", "captured_at")
    return records if with_payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's payload columns from the referenced response, if present.

    Also adds ``original_page_id``, that response's page id. ``records`` is scanned three times.
    """
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original_page_id"),
        *payload_columns,
    )
    is_revisit = (
        F.col("record_type").eqNullSafe("revisit") & F.col("refers_to").isNotNull()
    )
    revisits = records.where(is_revisit)
    resolved = skew_safe_join(
        revisits, responses.dropDuplicates(["refers_to"]), "refers_to", "left"
    )
    return resolved.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def _build_captures(
    pages: DataFrame,
    captured_at: Column,
    id_column: str,
    url_column: str,
    html_column: str,
) -> DataFrame:
    url = F.coalesce(
        F.nullif(text_or_empty(url_column), F.lit("")), F.lit("about:blank")
    )
    for char in "\t\n\r ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    timestamp = F.coalesce(
        captured_at.cast("timestamp_ntz").cast("string"), F.lit(_EPOCH)
    )
    captures = pages.select(
        column(id_column).cast("bigint").alias("page_id"),
        url.alias("url"),
        F.concat(F.replace(timestamp, F.lit(" "), F.lit("T")), F.lit("Z")).alias(
            "date"
        ),
        bytes_or_empty(html_column).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    # Use a name-based UUID so that record ids are deterministic across reruns.
    name_hash = F.sha1(F.concat_ws(" ", "page_id", "url", "date", "digest"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return captures.withColumn(
        "record_id",
        F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>"),
    )


def _serialize_record() -> Column:
    """Serialize a capture as a WARC record, omitting header fields with null values."""
    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    is_revisit = original.isNotNull()
    http_header = F.concat(
        F.lit(_HTTP_HEADER_PREFIX), F.length("payload"), F.lit("\r\n\r\n")
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    headers = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return F.concat(headers.cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record")


def _record_to_row(archive: str, record: Record, with_payload: bool) -> tuple:
    names = (
        "record-id",
        "type",
        "target-uri",
        "date",
        "page-id",
        "refers-to",
        "payload-digest",
    )
    header_values = [record.fields.get(f"warc-{name}") for name in names]
    payload_values = (None, None, None)
    if record.fields.get("warc-type") != "revisit":
        payload = record.payload
        payload_values = (
            sha1(payload).hexdigest(),
            len(payload),
            payload if with_payload else None,
        )
    return archive, record.offset, record.length, *header_values, *payload_values
