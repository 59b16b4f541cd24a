"""Shared classifier utilities: training data sampling, feature statistics, logistic regression."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import column
from callgauge.llm.features import NgramExtractor, Indicators
from callgauge.llm.frames import text_or_empty
from callgauge.llm.tasks import make_sliced_udf
from callgauge.sources.scratch import checkpoint

NUM_FOLDS = 5

# A feature is selected only if its G statistic is significant at p < 0.001.
_MIN_CHI_SQUARED = 10.83
_NEWTON_STEPS, _CONJUGATE_STEPS = 30, 30


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the labelled ``rows`` and total ``features`` in a training sample.

    The feature limit, about 100 MB, only matters for long texts, where it reduces the row count.
    """

    rows: int = 12_000
    features: int = 25_000_000


@dataclass(frozen=True)
class TrainingExamples:
    """Training data: feature ``indicators``, one ``labels`` column per label name, and ``folds``.

    A label is 1, 0, or -1 if it is unknown.
    """

    indicators: Indicators
    labels: np.ndarray
    folds: np.ndarray


def is_held_out(id_column: str = "doc_id") -> Column:
    """Flag a deterministic 20% of the ids as the test set. Null ids are never held out."""
    return (F.crc32(column(id_column).cast("string")) % 5).eqNullSafe(0)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    extractor: NgramExtractor,
    limits: SampleLimits,
    id_column: str,
    text_column: str,
) -> TrainingExamples:
    """Sample labelled documents in id hash order and extract their features.

    The sampled ids are broadcast to avoid shuffling the corpus, and the executors featurize the
    full texts. Labels other than 0 and 1 are unknown. Ids are deduplicated by taking the maximum
    label and text. Identical texts share a fold to prevent leakage during cross-validation.
    """
    ids = column(id_column).alias("id")
    label_exprs = [column(name).cast("double") for name in label_columns]
    label_exprs = [
        F.when(label.isin(0, 1), label).otherwise(-1).cast("int")
        for label in label_exprs
    ]
    sample = (
        labels.groupBy(ids)
        .agg(F.array(*map(F.max, label_exprs)).alias("labels"))
        .filter(F.array_max("labels") >= 0)
        .join(docs.select(ids).distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(limits.rows)
    )
    texts = docs.select(ids, text_or_empty(text_column).alias("text")).join(
        F.broadcast(sample), "id"
    )

    def extract_features(text_batch: pa.Array) -> pa.Array:
        return Indicators.of(text_batch, extractor).to_arrow()

    features = make_sliced_udf(docs.sparkSession, extract_features, "array<int>")(
        "text"
    )
    id_hash = F.xxhash64("id")
    fold = F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS))
    examples = checkpoint(
        texts.groupBy("id", "labels")
        .agg(F.max("text").alias("text"))
        .select(
            id_hash.alias("lot"),
            "labels",
            fold.alias("fold"),
            features.alias("features"),
        )
    )
    sizes = (
        examples.selectExpr("lot", "size(features) AS size").toArrow().sort_by("lot")
    )
    if (
        over_limit := sizes["lot"]
        .filter(np.cumsum(sizes["size"]) > limits.features)
        .to_pylist()
    ):
        examples = examples.filter(F.col("lot") < over_limit[0])
    table = examples.toArrow().sort_by("lot")
    return TrainingExamples(
        Indicators.from_arrow(table["features"].combine_chunks()),
        table["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(label_columns)),
        table["fold"].to_numpy(),
    )


def log_count_ratios(
    indicators: Indicators, positive_mask: np.ndarray, negative_mask: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each feature's rate in positive rows to its rate in negative rows.

    Both rates are smoothed by adding 1 / total rows. Features that fail the G-test get 0, since a
    million features yield many spurious correlations. All features get 0 if either class is empty.
    """
    class_sizes = np.array([[positive_mask.sum()], [negative_mask.sum()]])
    counts = np.stack(
        [indicators.holders(positive_mask), indicators.holders(negative_mask)]
    )
    ratios = np.zeros(counts.shape[1])
    if class_sizes.all():
        candidates = np.flatnonzero(counts.sum(axis=0) > 1)
        observed = np.stack(
            [counts[:, candidates], class_sizes - counts[:, candidates]]
        )
        expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
        lift = np.divide(
            observed, expected, np.ones(expected.shape), where=observed > 0
        )
        log_lift = np.log(lift)
        significant = candidates[
            2 * (observed * log_lift).sum(axis=(0, 1)) >= _MIN_CHI_SQUARED
        ]
        rates = counts[:, significant] / class_sizes + 1 / class_sizes.sum()
        ratios[significant] = np.log(rates[0] / rates[1])
    return ratios


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    matvec: Callable[[np.ndarray], np.ndarray],
    rmatvec: Callable[[np.ndarray], np.ndarray],
    targets: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights with per-weight L2 penalties, using Newton's method.

    The design matrix is given implicitly by ``matvec`` (``X @ v``) and ``rmatvec`` (``X.T @ v``).
    """

    def loss(weights: np.ndarray) -> float:
        margins = matvec(weights)
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalties @ weights**2 / 2
        )

    def hessian_matvec(curvatures: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return rmatvec(curvatures * matvec(vector)) + penalties * vector

    weights = np.zeros(len(penalties))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(matvec(weights))
        gradient = rmatvec(probs - targets) + penalties * weights
        step = _conjugate_gradients(
            partial(hessian_matvec, probs * (1 - probs)), gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite matrix."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    error = residual @ residual
    tolerance = 1e-4 * error
    for _ in range(_CONJUGATE_STEPS):
        if error <= tolerance:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        error, previous_error = residual @ residual, error
        direction = residual + error / previous_error * direction
    return solution
