"""Score document quality with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Binary n-gram features are scaled by the log-count ratios of the two classes and normalized to
roughly unit length. A linear SVM is trained on them by dual coordinate descent (Hsieh et al.,
2008). Platt scaling, fitted on out-of-fold margins, converts margins to probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callgauge.llm.features import Indicators, style_grams
from callgauge.llm.frames import text_or_empty
from callgauge.llm.learning import (
    NUM_FOLDS,
    SampleLimits,
    fit_logistic,
    log_count_ratios,
    sample_examples,
    sigmoid,
)
from callgauge.llm.tasks import make_sliced_udf

_MAX_SWEEPS = 100
_TOLERANCE = 0.05


@dataclass(frozen=True)
class SupportVectorModel:
    """A linear SVM: per-feature log-count ratios and weights, plus a bias term."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, indicators: Indicators) -> np.ndarray:
        """Return each row's margin; positive values predict label 1."""
        contributions = (
            self.ratios[indicators.features] * self.weights[indicators.features]
        )
        dot_products = np.bincount(indicators.rows, contributions, len(indicators))
        return dot_products / _smoothed_row_norms(indicators, self.ratios) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size (16 MB) is determined by the number of hashed features."""

    machine: SupportVectorModel
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        margins = self.machine.margins(
            Indicators.of(texts, style_grams, self.machine.ratios != 0)
        )
        return pa.array(sigmoid(self.slope * margins + self.intercept))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    cost: float = 1.0,
    sample_limits: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a text classifier for ``label_column`` (0 or 1) on a bounded sample of labelled rows.

    ``cost`` trades off hinge loss against L2 regularization. Null ids and labels are dropped and
    duplicate ids count once; see ``sample_examples``. If no feature separates the classes, every
    text gets the smoothed prior of label 1, which is 0.5 if there are no examples.
    """
    examples = sample_examples(
        docs, labels, [label_column], style_grams, sample_limits, id_column, text_column
    )
    indicators = examples.indicators
    is_positive = examples.labels[:, 0] == 1
    margins = np.zeros(len(is_positive))
    for fold in range(NUM_FOLDS):
        holdout_mask = examples.folds == fold
        svm = fit_linear_svm(indicators, is_positive, ~holdout_mask, cost)
        margins[holdout_mask] = svm.margins(
            indicators.subset(holdout_mask, svm.ratios != 0)
        )
    svm = fit_linear_svm(indicators, is_positive, np.ones(len(is_positive), bool), cost)
    return QualityModel(svm, *_calibrate(margins, is_positive))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "quality_score",
) -> DataFrame:
    """Add or overwrite ``score_column`` with a quality score from 0 to 1, without a shuffle.

    The score depends only on the full, untruncated text, so identical texts get identical scores.
    Duplicate rows are preserved, null text is scored as empty, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_sliced_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.scores(texts), "double"
    )
    return docs.withColumn(score_column, score_udf(text_or_empty(text_column)))


def fit_linear_svm(
    indicators: Indicators, is_positive: np.ndarray, train_mask: np.ndarray, cost: float
) -> SupportVectorModel:
    """Minimize the hinge loss on the rows in ``train_mask`` by dual coordinate descent.

    Each step optimizes one row's dual variable within [0, ``cost``] and updates the weights along
    that row. Each sweep skips rows whose dual variable is already optimal.
    """
    ratios = log_count_ratios(
        indicators, train_mask & is_positive, train_mask & ~is_positive
    )
    train = indicators.subset(train_mask, ratios != 0)
    signs = np.where(is_positive[train_mask], 1.0, -1.0)
    values = ratios[train.features] / _smoothed_row_norms(train, ratios)[train.rows]
    hessian_diag = np.bincount(train.rows, values**2, len(train)) + 1
    duals = np.zeros(len(train))
    weights = np.zeros_like(ratios)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_SWEEPS):
        margins = (
            np.bincount(train.rows, values * weights[train.features], len(train)) + bias
        )
        gradients = signs * margins - 1
        is_active = np.where(gradients < 0, duals < cost, duals > 0)
        if np.abs(gradients[is_active]).max(initial=0) < _TOLERANCE:
            break
        for row in rng.permutation(np.flatnonzero(is_active)):
            row_slice = slice(train.offsets[row], train.offsets[row + 1])
            features = train.features[row_slice]
            row_values = values[row_slice]
            gradient = signs[row] * (weights[features] @ row_values + bias) - 1
            new_dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (new_dual - duals[row]) * signs[row]:
                weights[features] += step * row_values
                duals[row], bias = new_dual, bias + step
    return SupportVectorModel(ratios, weights, bias)


def _smoothed_row_norms(indicators: Indicators, ratios: np.ndarray) -> np.ndarray:
    """Return sqrt(1 + squared L2 norm) per scaled row; the 1 avoids amplifying weak evidence."""
    squares = ratios[indicators.features] ** 2
    return np.sqrt(1 + np.bincount(indicators.rows, squares, len(indicators)))


def _calibrate(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with smoothed targets and return its slope and intercept."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    slope, intercept = fit_logistic(
        inputs.dot, inputs.T.dot, targets, np.array([0.1, 1e-6])
    )
    return float(slope), float(intercept)
