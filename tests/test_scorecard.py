"""Test that scorecard subtotals are exact without shuffling every row for each grouping level."""

import math
from random import Random

import pytest

from callgauge.plans import get_reference_sql
from callgauge.plans.calls.jobs import call_quality_scorecard
from callgauge.session import session_settings
from callgauge.sources.tables import table_path
from tests.support import assert_matches_sql, write_stream_input, recorded_stages

CALLS_SCHEMA = (
    "country_code string, carrier string, client struct<network: struct<kind: string>>, "
    "account_id bigint, score double, complaint boolean"
)
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def assert_exact_scorecard(spark, data_dir, calls):
    write_stream_input(table_path(data_dir, "call_scores"), CALLS_SCHEMA, calls)
    result = call_quality_scorecard(spark, str(data_dir))
    assert_matches_sql(result, str(data_dir), get_reference_sql(call_quality_scorecard))


def client(kind):
    return {"network": {"kind": kind}}


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_all_grouping_levels_handle_null_empty_and_duplicate_values(
    spark, tmp_path, limit
):
    rng, keys = Random(6), [None, "", "a", "A"]
    choices = [
        *(keys, keys, [None, {"network": None}, *map(client, keys)]),
        [None, *range(-1, 9)],
        [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -2.5, 1.0, 4.0, 4.0001],
        [None, True, False],
    ]
    calls = [tuple(map(rng.choice, choices)) for _ in range(300)]
    null_rows = [(None,) * 6, ("no account or score", None, None, None, None, None)]
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert_exact_scorecard(spark, tmp_path, calls + calls[:50] + null_rows)


def test_shuffles_fewer_than_one_row_per_call_per_grouping_level(spark, tmp_path):
    rng = Random(7)
    keys = ["busy"] * 12 + list("abcde")
    choices = [keys, keys, list(map(client, keys)), range(10_000)]
    calls = [
        (*map(rng.choice, choices), rng.uniform(3, 4), False) for _ in range(24_000)
    ]
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "16k"}), recorded_stages(
        spark
    ) as stages:
        assert_exact_scorecard(spark, tmp_path, calls)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 8 * len(calls)
