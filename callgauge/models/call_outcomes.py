"""Predict a call's score and complaint probability from its measurements.

Each model is a single Spark ML pipeline over raw call scores, so its imputation values and
vocabulary are fitted, saved and applied together with its weights.
"""

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.numbers import clamp, is_finite
from callgauge.sources.scratch import cached

WORST_SCORE, BEST_SCORE = 1.0, 5.0
NEUTRAL_SCORE = 3.0
NEUTRAL_PROBABILITY = 0.5

MEASURES = (
    "quality.jitter_ms",
    "quality.loss_pct",
    "quality.rtt_ms",
    "quality.post_dial_ms",
    "duration_s",
)
ARRAY_FEATURES = ("tags", "sip_codes")
CATEGORICAL_FEATURES = (
    "client.platform",
    "client.network.kind",
    "client.network.relayed",
    "call_direction",
)

# Raise Spark's vocabulary limit so every tag, code and category seen in training gets a weight.
_MAX_VOCAB_SIZE = 2**31 - 1
# The medians used for imputation have a relative rank error of at most 0.001.
_MEDIAN_ACCURACY = 1000


def train_score_model(calls: DataFrame) -> PipelineModel:
    """Fit a ridge regression to the calls that have a finite ``score``."""
    labelled = calls.filter(is_finite("score")).withColumn(
        "label", _clamp_score(F.col("score"))
    )
    return _train(labelled, LinearRegression(regParam=1e-3, solver="l-bfgs", tol=1e-5))


def predict_scores(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Add a ``predicted`` score from 1 to 5 to ``calls``; an untrained model predicts 3."""
    scored = model.transform(calls)
    prediction = F.col("prediction") if model.stages else F.lit(NEUTRAL_SCORE)
    return scored.select(*calls.columns, _clamp_score(prediction).alias("predicted"))


def train_complaint_model(calls: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the calls that have a non-null ``complaint``."""
    labelled = calls.withColumn("label", F.col("complaint").cast("double")).dropna(
        subset="label"
    )
    return _train(
        labelled, LogisticRegression(regParam=0.02, family="binomial", tol=1e-5)
    )


def predict_complaints(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Add the complaint ``probability`` to batch or streaming ``calls``; 0.5 if untrained."""
    scored = model.transform(calls)
    probability = (
        vector_to_array("probability")[1]
        if model.stages
        else F.lit(NEUTRAL_PROBABILITY)
    )
    return scored.select(*calls.columns, probability.alias("probability"))


def _clamp_score(score: Column) -> Column:
    return clamp(score, WORST_SCORE, BEST_SCORE)


def _train(labelled: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit the preprocessing stages, then the estimator. Empty input gives an empty pipeline."""
    log_features = _log_feature_exprs()
    extractor = _add_columns_stage(log_features | {"marks": _categorical_tokens_expr()})
    with cached(
        extractor.transform(labelled).select(*log_features, "marks", "label")
    ) as training:
        median_exprs = (
            F.percentile_approx(name, 0.5, _MEDIAN_ACCURACY) for name in log_features
        )
        row_count, *medians = training.agg(F.count("*"), *median_exprs).first()
        if not row_count:
            return PipelineModel([])
        numeric_features = _filled(dict(zip(log_features, medians)))
        vectorizer = CountVectorizer(
            inputCol="marks", outputCol="flags", binary=True, vocabSize=_MAX_VOCAB_SIZE
        )
        feature_stages = [
            _add_columns_stage(numeric_features),
            vectorizer.fit(training),
            VectorAssembler(
                inputCols=[*numeric_features, "flags"], outputCol="features"
            ),
        ]
        model = estimator.fit(PipelineModel(feature_stages).transform(training))
    return PipelineModel([extractor, *feature_stages, model])


def _add_columns_stage(expressions: dict[str, str]) -> SQLTransformer:
    """Build a stage that adds columns, using SQL so that it can be saved with the model."""
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _log_feature_exprs() -> dict[str, str]:
    """Build log1p SQL to compress each measure's long tail; null if negative or non-finite."""
    log_template = "if({0} >= 0 AND {0} < double('inf'), log1p({0}), NULL)"
    return {
        f"log_{path.replace('.', '_')}": log_template.format(path) for path in MEASURES
    }


def _categorical_tokens_expr() -> str:
    """Build SQL merging array and categorical features into a list of tokens like ``tags=echo``."""
    exprs = [
        f"transform(coalesce({path}, array()), x -> concat('{path}=', x))"
        for path in ARRAY_FEATURES
    ]
    exprs += [
        f"array(concat_ws('=', '{path}', string({path})))"
        for path in CATEGORICAL_FEATURES
    ]
    return f"array_compact(concat({', '.join(exprs)}))"


def _filled(medians: dict[str, float | None]) -> dict[str, str]:
    """Build SQL for median imputation and a missing-value indicator per numeric feature."""
    expressions = {}
    for name, median in medians.items():
        expressions[f"{name}_filled"] = f"coalesce({name}, {median or 0.0}D)"
        expressions[f"{name}_absent"] = f"double({name} IS NULL)"
    return expressions
