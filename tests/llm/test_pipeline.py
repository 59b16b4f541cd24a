"""End-to-end corpus pipeline tests, checking each stage's output against its input."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callgauge.llm import defaults
from tests.llm.support import TEXT_SCHEMA, read_sample_rows
from tests.support import get_data_dir, to_tuples

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
EDGE_CASE_TEXTS = [(1, None), (2, ""), (2, ""), (3, " ")]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline on the sample data and return the output rows by stage name."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, get_data_dir("sf0.01"), str(output_dir))
    return {
        name: pq.read_table(output_dir / f"{name}.parquet").to_pylist()
        for name in STAGE_NAMES
    }


def texts_by_doc_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_intermediate_stages_preserve_columns(stages):
    assert all(
        stages[name][0].keys() == read_sample_rows("documents")[0].keys()
        for name in STAGE_NAMES[:-1]
    )


def test_quality_filter_agrees_with_labels(stages):
    retained = texts_by_doc_id(stages["quality"])
    outcomes = Counter(
        (r["quality"], r["doc_id"] in retained)
        for r in read_sample_rows("labels", "sf0.01")
    )
    assert outcomes[1, False] + outcomes[0, True] <= 2 and outcomes[0, False] > 50


def test_deduplication_keeps_lowest_doc_id(stages):
    before = texts_by_doc_id(stages["quality"])
    after = texts_by_doc_id(stages["near_duplicates"])
    assert after.items() < before.items()
    assert (
        len(stages["near_duplicates"])
        == len(set(after.values()))
        < len(set(before.values()))
    )
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(before.items(), reverse=True)
    }
    assert all(min_id_by_text[text] == doc_id for doc_id, text in after.items())


def test_pii_stage_replaces_all_email_addresses(stages):
    before = texts_by_doc_id(stages["near_duplicates"])
    emails = set(re.findall(r"\S+@\S+", " ".join(before.values())))
    assert emails and texts_by_doc_id(stages["pii"]).keys() == before.keys()
    for row in stages["pii"]:
        assert emails.isdisjoint(row["text"].split()) and row["n_chars"] == len(
            row["text"]
        )


def test_mixing_downsamples_and_upsamples_documents(stages):
    assert (
        texts_by_doc_id(stages["mixing"]).items()
        < texts_by_doc_id(stages["pii"]).items()
    )
    assert max(Counter(row["doc_id"] for row in stages["mixing"]).values()) in (2, 3)
    before, after = (
        sum(len(r["text"].split()) for r in stages[s]) for s in ("pii", "mixing")
    )
    assert 0.98 * before < after <= before


def test_bpe_tokens_decode_to_mixing_output(spark, stages):
    ids = pa.array([row["token_ids"] for row in stages["bpe"]], pa.list_(pa.int32()))
    decoded = defaults.load_default_vocabulary(spark).decode(ids).to_pylist()
    assert sorted(decoded) == sorted(row["text"].encode() for row in stages["mixing"])
    assert all(
        r["decodes_exactly"] and r["n_tokens"] == len(r["token_ids"])
        for r in stages["bpe"]
    )


@pytest.mark.parametrize("count", [0, 6])
def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, frame, count):
    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    clean_text = "\n".join(
        doc["text"]
        for doc in read_sample_rows("documents")
        if labels.get(doc["doc_id"])
    )
    rows = [(None, clean_text, None, None, None)] * 2 + [
        (*row, "en", None, 0) for row in EDGE_CASE_TEXTS
    ]
    colliding_columns = dict.fromkeys(
        ["quality_score", "pii_spans", "key", "decoded"], F.lit(7)
    )
    schema = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"
    docs = frame(schema, rows[:count]).withColumns(colliding_columns)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, get_data_dir("sf0.001")).checkpoint()
    result = docs.select("doc_id", *colliding_columns, "decodes_exactly")
    assert to_tuples(result) == [(None, 7, 7, 7, 7, True)][:count]
