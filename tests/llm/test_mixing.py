"""Tests for source mixing by weighted fair queueing: targets, scheduling order and edge cases."""

import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from callgauge.llm import defaults, jobs
from callgauge.llm.frames import workspace
from callgauge.llm.mixing import MixConfig, mix_sources, plan_mix
from callgauge.llm.ordering import with_running_totals
from tests.llm.support import read_sample_rows
from tests.support import assert_rows_equal, get_data_dir, to_tuples

DOC_SCHEMA = "doc_id bigint, text string, source string"


def reference_mixing_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if targets[name] > 3 * sizes[name]
            }
        ):
            return capped | targets
        capped |= newly_capped


def test_running_totals_span_range_partitions(spark, many_partitions):
    df = spark.range(500).repartition(3)
    with workspace(spark, "totals") as materialize:
        totals_df = with_running_totals(
            df, [F.desc("id")], {"total": F.col("id")}, materialize
        )
        assert_rows_equal(
            totals_df, zip(range(499, -1, -1), accumulate(range(499, -1, -1)))
        )


def test_samples_are_ordered_by_virtual_finish_time(frame, many_partitions):
    rows = [(n, "word " * 10, "abc"[n % 3]) for n in range(12)]
    plan_df = plan_mix(frame(DOC_SCHEMA, rows), defaults.default_mix_config())
    samples = sorted(
        to_tuples(plan_df.select(F.explode("word_offsets"), "source", "key.id"))
    )
    # With weights 1, 2 and 3, a finishes at 10, 20; b at 5, 10, ...; c at 3.3, 6.7, 10, ...
    assert "".join(source for _, source, _ in samples) == "cbcabc" * 2
    assert [offset for offset, *_ in samples] == list(range(0, 120, 10))
    source_c_ids = [doc_id for _, source, doc_id in samples if source == "c"]
    assert (
        sorted(source_c_ids[:4]) == [2, 5, 8, 11]
        and source_c_ids[4:] == source_c_ids[:2]
    )


def test_handles_edge_case_rows_and_exhausted_sources(frame, many_partitions):
    rows = [(n, "a\tb\x0bc\xa0d", "large") for n in range(300)] + [
        (None, "twin words", "é")
    ] * 40
    rows += [
        (1, None, "Z"),
        (2, " ", "Z"),
        (3, "w " * 18, "😀"),
        (4, "lone", None),
        (4, "", "￿"),
    ]
    docs = frame(DOC_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in ("size", "key", "times")}
    )
    plan_rows = to_tuples(plan_mix(docs, defaults.default_mix_config()))
    sizes = {"large": 900, "é": 80, "Z": 0, "😀": 18, None: 1, "￿": 0}
    targets = reference_mixing_targets(sizes)
    sampled_words = Counter()
    assert len(plan_rows) == len(rows)
    for _, source, size, source_size, _, target, offsets in plan_rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert len(offsets) <= (3 if size else 0)
        sampled_words[source] += size * len(offsets)
    assert all(
        abs(sampled_words[source] - target) < 3 for source, target in targets.items()
    )

    mixed_df = mix_sources(docs.repartition(5), defaults.default_mix_config())
    assert mixed_df.columns == docs.columns
    expected = [
        (key["id"], source) for key, source, *_, offsets in plan_rows for _ in offsets
    ]
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected)


def test_applies_custom_source_weights_and_reduced_budget(frame):
    rows = [
        (n, "word", source) for n in range(40) for source in ("code", "spam", "web")
    ]
    rows.append((40, "word " * 100_000, "unlisted"))
    weight = F.create_map(*map(F.lit, ("code", 3, "web", 1, "spam", -1)))[
        F.col("source")
    ]
    mixed_df = mix_sources(
        frame(DOC_SCHEMA, rows), MixConfig(weight, 40.5 / 100_120, max_epochs=1)
    )
    assert_rows_equal(mixed_df.groupBy("source").count(), [("code", 30), ("web", 10)])


def test_empty_input_returns_no_rows(frame):
    assert (
        to_tuples(mix_sources(frame(DOC_SCHEMA, []), defaults.default_mix_config()))
        == []
    )


def test_source_mix_job_meets_targets_after_shuffle_loss(spark, vanishing_shuffles):
    docs = read_sample_rows("documents", "sf0.01")
    word_counts = {
        doc["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
        for doc in docs
    }
    rows_by_source = defaultdict(list)
    for *row, source in to_tuples(jobs.source_mix(spark, get_data_dir("sf0.01"))):
        rows_by_source[source].append(row)
    totals = {
        source: sum(word_counts[row[0]] for row in rows)
        for source, rows in rows_by_source.items()
    }
    assert sum(map(len, rows_by_source.values())) == len(docs)
    for source, target in reference_mixing_targets(totals).items():
        rows = rows_by_source[source]
        for doc_id, *metrics, sampled_words in rows:
            assert metrics == [
                word_counts[doc_id],
                totals[source],
                pytest.approx(target),
            ]
            assert sampled_words in [
                epochs * word_counts[doc_id] for epochs in range(4)
            ]
        assert abs(sum(row[-1] for row in rows) - target) <= max(row[1] for row in rows)
