"""Tests for lossless WARC round trips and the globally sorted capture index."""

import gzip
import hashlib
from collections import Counter
from datetime import datetime, timedelta
from importlib.resources import files
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callgauge.llm import jobs
from callgauge.llm.capture_index import build_capture_index, url_key
from callgauge.llm.loser_tree import merge_runs
from callgauge.llm.warc import read_archives, resolve_revisits, write_archives
from callgauge.llm.warc_records import gzip_member, parse_archive
from tests.support import assert_matches_sql, assert_rows_equal, get_data_dir, to_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string, seen timestamp_ntz"
NOON = datetime(2019, 1, 1, 12)
RECORD = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    "content",
    [RECORD * 2, gzip.compress(RECORD) * 2, gzip.compress(RECORD * 2)],
    ids=len,
)
def test_parses_third_party_archives(content):
    assert [(r.fields["note"], r.payload) for r in parse_archive(content)] == [
        ("a b", b"hi")
    ] * 2


# These inputs are deliberately corrupted.
@pytest.mark.parametrize(
    "content",
    [RECORD[:-1], RECORD + b"junk", gzip.compress(RECORD)[:-3], b"\x1f\x8bjunk" * 9],
)
def test_rejects_corrupt_archives(content):
    with pytest.raises(ValueError, match="byte"):
        list(parse_archive(content))


@pytest.mark.parametrize("size", [0, 2**24 - 1, 2**24])
def test_gzip_member_of_any_size_ends_with_zero_byte(size):
    member = gzip_member(b"x" * size, 1)
    assert member.endswith(b"\0") and gzip.decompress(member) == b"x" * size


def test_url_key_canonicalizes_urls(frame):
    keys = {
        "HTTPS://me@WWW.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "http://[::1]/?": "[::1])/",
        "No URL": "no url",
        None: "",
    }
    urls = frame("url string", [(url,) for url in keys])
    assert_rows_equal(urls.select("url", url_key(F.col("url"))), keys.items())


def test_edge_case_pages_round_trip(spark, frame, tmp_path):
    large = "é" * 500
    small = "x" * 999
    embedded_warc = f"\0\r\n\r\n{RECORD.decode()}" * 20_000
    htmls = [large, large, large, small, small, None, "", embedded_warc]
    rows = [(n, f"http://example.com/{n}", html, NOON) for n, html in enumerate(htmls)]
    rows += [
        rows[2],
        (None, None, large, None),
        (8, "http://example.com/a b\r\nX: y", "", NOON),
    ]
    pages = frame(PAGE_SCHEMA, rows).withColumn("payload", F.lit(0))
    archive_dir = f"{tmp_path}/archives"
    write_archives(pages, archive_dir, F.col("seen"), records_per_archive=2)

    def build_expected_row(page_id, _, html, captured_at):
        payload = (html or "").encode()
        original_id = 2 if html == large and page_id != 2 else None
        digest = hashlib.sha1(payload).hexdigest()
        record_type = "revisit" if original_id else "response"
        return (
            page_id,
            captured_at or datetime(1970, 1, 1),
            record_type,
            original_id,
            payload,
            digest,
            len(payload),
        )

    records = resolve_revisits(read_archives(spark, archive_dir))
    columns = "page_id captured_at record_type original_page_id payload payload_digest payload_bytes"
    assert_rows_equal(
        records.select(*columns.split()), [build_expected_row(*row) for row in rows]
    )
    for archive, offset, length, url in to_tuples(
        records["archive", "offset", "length", "url"]
    ):
        member = Path(archive.removeprefix("file:")).read_bytes()[
            offset : offset + length
        ]
        assert archive.endswith(".warc.gz")
        assert gzip.decompress(member).startswith(b"WARC/1.1\r\nWARC-Type: re")
        assert url.startswith(
            ("http://example.com/", "about:blank")
        ) and url.split() == [url]


def test_capture_numbering_continues_across_runs_and_ranges(
    spark, frame, tmp_path, many_partitions
):
    sites = ["hot", "hot", "é", "z", "a"]
    rows = [
        (
            n,
            f"http://{sites[n % 5]}.org/",
            "",
            NOON + timedelta(microseconds=n * 7 % 40),
        )
        for n in range(200)
    ]
    write_archives(
        frame(PAGE_SCHEMA, rows).repartition(6), f"{tmp_path}/archives", F.col("seen")
    )
    records = read_archives(spark, f"{tmp_path}/archives", with_payloads=False)
    index = build_capture_index(
        records.withColumn("url_key", F.lit(0)), captures_per_merge=20
    )

    expected, capture_counts = [], Counter()
    by_url_and_time = sorted(rows, key=lambda row: (row[1], row[3], row[0]))
    for position, (page_id, url, *_) in enumerate(by_url_and_time, 1):
        capture_counts[url] += 1
        expected.append((page_id, position, capture_counts[url]))
    assert_rows_equal(
        index.select("page_id", "index_position", "capture_number"), expected
    )


def test_job_handles_empty_input(spark, frame, tmp_path):
    frame(PAGE_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert to_tuples(jobs.archived_pages(spark, str(tmp_path))) == []


def test_job_matches_reference_sql(spark, tmp_path):
    pages = spark.read.parquet(f"{get_data_dir('sf0.01')}/pages.parquet")
    duplicates = pages.filter("page_id % 3 = 0").withColumn(
        "page_id", -F.col("page_id") - 1
    )
    pages.union(duplicates).write.parquet(f"{tmp_path}/pages.parquet")
    result = jobs.archived_pages(spark, str(tmp_path))
    sql = files("callgauge.llm").joinpath("page_record_types.sql").read_text()
    assert_matches_sql(result.select(*result.columns[:5]), str(tmp_path), sql)
