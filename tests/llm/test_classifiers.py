"""Tests for the quality classifier and toxicity classifier chain on holdout and edge-case data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callgauge.llm import jobs
from callgauge.llm.arrays import lengths_to_offsets
from callgauge.llm.features import Indicators, style_grams, vocabulary_grams
from callgauge.llm.learning import (
    TrainingExamples,
    SampleLimits,
    log_count_ratios,
    sample_examples,
)
from callgauge.llm.quality import fit_quality_model, fit_linear_svm, score_quality
from callgauge.llm.toxicity import (
    fit_toxicity_chain,
    out_of_fold_probabilities,
    score_toxicity,
)
from tests.llm.support import TEXT_SCHEMA, generate_text, read_sample_rows
from tests.support import assert_rows_equal, get_data_dir, physical_plan, to_tuples

EDGE_CASE_TEXTS = [
    (None, None),
    (1, ""),
    (1, ""),
    (2, " \n"),
    (3, generate_text(100_000, 1)),
]


def indicators(rows):
    return Indicators(
        lengths_to_offsets([*map(len, rows)]),
        np.array([f for row in rows for f in row]),
    )


def get_holdout_predictions(result, label_col):
    """Return (label, prediction) pairs for the labeled holdout documents."""
    labels = {
        row["doc_id"]: row[label_col] for row in read_sample_rows("labels", "sf0.1")
    }
    assert len(result) == len(read_sample_rows("documents", "sf0.1"))
    for doc_id, is_holdout, score, *_ in result:
        assert (
            is_holdout == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
            and 0 <= score <= 1
        )
    return [(labels[row[0]], row[3]) for row in result if row[1] and row[0] in labels]


def recall(predictions, label):
    return predictions.count((label, label)) / sum(
        actual == label for actual, _ in predictions
    )


@pytest.mark.parametrize("grams", [style_grams, vocabulary_grams])
def test_features_are_independent_of_other_texts_in_batch(grams):
    texts = ["so so", "so So!", "", "...", "É"]
    batched = Indicators.of(pa.array(texts), grams).to_arrow().to_pylist()
    assert batched == [
        Indicators.of(pa.array([text]), grams).features.tolist() for text in texts
    ]


def test_log_count_ratios_keep_only_significant_features():
    features = indicators(
        [[0, 2]] * 30 + [[1, 2]] * 10 + [[1, 2]] * 38 + [[1, 2, 3]] * 2
    )
    is_positive = np.arange(80) < 40
    expected = [np.log(61), np.log(21 / 81), 0, 0]
    assert log_count_ratios(features, is_positive, ~is_positive)[:4] == pytest.approx(
        expected
    )


def test_linear_svm_puts_separable_classes_on_margin():
    features = indicators([[0]] * 30 + [[1]] * 20)
    is_positive = np.arange(50) < 30
    svm = fit_linear_svm(features, is_positive, np.ones(50, bool), cost=10)
    assert svm.margins(features) == pytest.approx(
        np.where(is_positive, 1, -1), abs=0.06
    )


def test_sampling_respects_limits_and_deduplicates_labeled_ids(frame):
    docs = frame(
        TEXT_SCHEMA, [(n % 50, f"text {n}") for n in range(100)] + [(None, "no id")]
    )
    label_rows = [(n, n % 2) for n in range(10, 80)] * 2 + [
        (None, 1),
        (1, None),
        (2, 7),
    ]
    labels_df = frame("doc_id bigint, mark int", label_rows)
    # Each text has six features: two words, their bigram, two word shapes and their bigram.
    expected_counts = {
        SampleLimits(): 40,
        SampleLimits(rows=25): 25,
        SampleLimits(features=65): 10,
    }
    for limits, expected in expected_counts.items():
        examples = sample_examples(
            docs, labels_df, ["mark"], style_grams, limits, "doc_id", "text"
        )
        assert len(examples.indicators) == len(examples.labels) == expected


def test_quality_recall_on_holdout_set(spark):
    result = to_tuples(jobs.quality_scores(spark, get_data_dir("sf0.1")))
    assert all(predicted == (score >= 0.3) for *_, score, predicted in result)
    predictions = get_holdout_predictions(result, "quality")
    assert recall(predictions, 1) > 0.99 and recall(predictions, 0) > 0.97


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    sf_dir = get_data_dir("sf0.001")
    (tmp_path / "documents.parquet").symlink_to(f"{sf_dir}/documents.parquet")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_scores = to_tuples(jobs.quality_scores(spark, sf_dir))
    assert_rows_equal(jobs.quality_scores(spark, str(tmp_path)), baseline_scores)


@pytest.mark.parametrize(
    "marks, share", [([], 0.5), ([(1, 1), (2, 1), (3, None)], 0.75)]
)
def test_edge_case_scores_are_constant_with_fewer_than_two_classes(frame, marks, share):
    docs = frame(TEXT_SCHEMA, EDGE_CASE_TEXTS).withColumns(
        {"quality_score": F.lit(9), "toxicity": F.lit(9)}
    )
    labels_df = frame("doc_id bigint, quality int", marks)
    model = fit_quality_model(docs, labels_df)
    chain = fit_toxicity_chain(docs, labels_df, ["quality"])
    scored_df = score_toxicity(score_quality(docs, model), chain)
    [(quality, probability)] = set(
        rows := to_tuples(scored_df.select("quality_score", "toxicity.quality"))
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) and quality == pytest.approx(
        share, abs=0.02
    )
    assert probability > 0.9 if marks else probability == 0.5
    assert "Exchange" not in physical_plan(scored_df)
    assert to_tuples(score_toxicity(score_quality(docs.limit(0), model), chain)) == []


def test_toxicity_recall_on_holdout_set(spark):
    predictions = get_holdout_predictions(
        to_tuples(jobs.toxicity_scores(spark, get_data_dir("sf0.1"))), "toxic"
    )
    assert recall(predictions, 1) > 0.85 and recall(predictions, 0) > 0.99


def test_classifier_chain_uses_earlier_category_predictions(frame):
    # The insults are synthetic. Threat labels exist only for texts with the first insult or none.
    insults = ["grumph", "blarg", "snorkle", None, None, None]
    docs = [(n, f"{generate_text(12, n)} {insults[n % 6] or ''}") for n in range(600)]
    label_rows = [
        (n, int(n % 6 < 3), None if n % 6 in (1, 2) else int(n % 6 == 0))
        for n in range(600)
    ]
    docs = frame(TEXT_SCHEMA, docs)
    labels_df = frame("doc_id bigint, insult int, threat int", label_rows)
    unseen_texts = pa.array(
        [f"{generate_text(5000, 601)} BLARG!", generate_text(12, 602)]
    )

    chained = (
        fit_toxicity_chain(docs, labels_df, ["insult", "threat"])
        .chances(unseen_texts)
        .to_pylist()
    )
    standalone = (
        fit_toxicity_chain(docs, labels_df, ["threat"])
        .chances(unseen_texts)
        .to_pylist()
    )
    assert (
        chained[0]["insult"] > 0.9
        and chained[0]["threat"] > 0.9
        and standalone[0]["threat"] < 0.1
    )
    assert max(chained[1].values()) < 0.1


def test_out_of_fold_probabilities_ignore_own_fold_labels():
    rng = random.Random(0)
    labels = np.array([rng.randrange(2) for _ in range(200)])
    examples = TrainingExamples(
        indicators([[label] for label in labels]), labels[:, None], np.arange(200) % 5
    )
    in_first_fold = examples.folds == 0
    baseline_probs, flipped_probs = (
        out_of_fold_probabilities(examples, np.zeros((200, 0)), targets, penalty=1.0)
        for targets in (labels, np.where(in_first_fold, 1 - labels, labels))
    )
    assert (
        baseline_probs[in_first_fold].tolist() == flipped_probs[in_first_fold].tolist()
    )
    assert np.abs(baseline_probs - flipped_probs)[~in_first_fold].min() > 0.01
