"""Score documents for several categories of toxicity with a classifier chain (Read et al., 2011).

Categories are predicted sequentially. Each uses a logistic regression on the text's n-grams and
the probabilities of all previous categories. Training uses out-of-fold probabilities to avoid
leakage: in-sample predictions would look more reliable to later models than they are on new texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from callgauge.llm.features import Indicators, vocabulary_grams
from callgauge.llm.frames import text_or_empty
from callgauge.llm.learning import (
    NUM_FOLDS,
    TrainingExamples,
    SampleLimits,
    fit_logistic,
    log_count_ratios,
    sample_examples,
    sigmoid,
)
from callgauge.llm.tasks import make_sliced_udf

# The few dense features need very little regularization.
_CHAIN_PENALTY = 0.01


@dataclass(frozen=True)
class CategoryModel:
    """One category's feature weights and chain weights (previous categories, then intercept)."""

    weights: np.ndarray
    chain_weights: np.ndarray

    def chances(self, indicators: Indicators, previous_probs: np.ndarray) -> np.ndarray:
        """Predict each row's probability, given one probability column per previous category."""
        chain_logits = previous_probs @ self.chain_weights[:-1] + self.chain_weights[-1]
        return sigmoid(indicators.dot(self.weights) + chain_logits)


@dataclass(frozen=True)
class ToxicityChain:
    """One fitted model per category, in chain order. Each takes 8 MB, set by the feature count."""

    links: dict[str, CategoryModel]

    @cached_property
    def _used(self) -> np.ndarray:
        return np.any([model.weights != 0 for model in self.links.values()], axis=0)

    def chances(self, texts: pa.Array) -> pa.Array:
        """Return a struct of per-category probabilities for each text."""
        indicators = Indicators.of(texts, vocabulary_grams, self._used)
        probs = np.zeros((len(texts), 0))
        for model in self.links.values():
            probs = np.column_stack([probs, model.chances(indicators, probs)])
        return pa.StructArray.from_arrays(list(probs.T), list(self.links))


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    penalty: float = 3.0,
    sample: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityChain:
    """Fit a chain for ``categories``, 0/1 columns of ``labels``, on a bounded ``sample`` of rows.

    List first the categories that are easy to classify and help predict the others. A row with a
    null label for one category is still used to train the rest. Null ids are dropped and duplicate
    ids count once; see ``sample_examples``. A single-class category predicts close to that class
    for all texts, and a category with no labels predicts 0.5.
    """
    if not categories or len(set(categories)) < len(categories):
        raise ValueError("name at least one category, and each once")
    examples = sample_examples(
        docs, labels, categories, vocabulary_grams, sample, id_column, text_column
    )
    models = {}
    previous_probs = np.zeros((len(examples.folds), 0))
    for category, targets in zip(categories, examples.labels.T):
        models[category] = _fit_category_model(
            examples.indicators, previous_probs, targets, penalty
        )
        if len(models) < len(categories):
            probs = out_of_fold_probabilities(
                examples, previous_probs, targets, penalty
            )
            previous_probs = np.column_stack([previous_probs, probs])
    return ToxicityChain(models)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``toxicity`` column, a struct of per-category probabilities.

    Scores depend only on the full, untruncated text, so identical texts get identical scores.
    Duplicate rows are preserved, null text is scored as an empty string, and empty input gives
    empty output. No shuffle is required.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(chain)
    schema = StructType(
        [StructField(name, DoubleType()) for name in chain.links]
    ).toDDL()
    score_udf = make_sliced_udf(
        docs.sparkSession, lambda texts: broadcast.value.chances(texts), schema
    )
    return docs.withColumn("toxicity", score_udf(text_or_empty(text_column)))


def out_of_fold_probabilities(
    examples: TrainingExamples,
    previous_probs: np.ndarray,
    targets: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Predict each example's category probability with its fold's labels held out of training."""
    probs = np.zeros(len(targets))
    for fold in range(NUM_FOLDS):
        held_out = examples.folds == fold
        model = _fit_category_model(
            examples.indicators,
            previous_probs,
            np.where(held_out, -1, targets),
            penalty,
        )
        fold_indicators = examples.indicators.subset(held_out, model.weights != 0)
        probs[held_out] = model.chances(fold_indicators, previous_probs[held_out])
    return probs


def _fit_category_model(
    indicators: Indicators,
    previous_probs: np.ndarray,
    targets: np.ndarray,
    penalty: float,
) -> CategoryModel:
    """Fit one category's model on the labelled rows.

    Only features positively associated with the category are used, so that harmless text cannot
    outweigh an insult. Each is scaled by its log-count ratio to favor the most discriminative ones.
    """
    ratios = np.maximum(log_count_ratios(indicators, targets == 1, targets == 0), 0)
    labelled = targets >= 0
    selected = np.flatnonzero(ratios)
    sparse = indicators.subset(labelled, ratios > 0)
    sparse = Indicators(sparse.offsets, np.searchsorted(selected, sparse.features))
    scales = ratios[selected]
    dense = np.column_stack([previous_probs[labelled], np.ones(len(sparse))])

    def matvec(weights: np.ndarray) -> np.ndarray:
        return (
            sparse.dot(scales * weights[: len(selected)])
            + dense @ weights[len(selected) :]
        )

    def rmatvec(errors: np.ndarray) -> np.ndarray:
        sums = np.bincount(sparse.features, errors[sparse.rows], len(selected))
        return np.append(scales * sums, errors @ dense)

    penalties = np.append(
        np.full(len(selected), penalty), np.full(dense.shape[1], _CHAIN_PENALTY)
    )
    coefficients = fit_logistic(matvec, rmatvec, targets[labelled], penalties)
    weights = np.zeros_like(ratios)
    weights[selected] = scales * coefficients[: len(selected)]
    return CategoryModel(weights, coefficients[len(selected) :])
