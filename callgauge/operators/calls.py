"""Transform nested call scores into metric records and model features for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import explode_rows, column
from callgauge.functions.numbers import finite_or_null, is_finite
from callgauge.functions.times import from_epoch_millis, hour_of_millis
from callgauge.operators.nested import expand_array
from callgauge.operators.percentiles import exact_percentiles
from callgauge.sources.metric_files import METRIC_SCHEMA

NETWORK_MEASURES = ("jitter_ms", "loss_pct", "rtt_ms")
QUALITY_MEASURES = (*NETWORK_MEASURES, "post_dial_ms")
PROBLEM_TAGS = ("choppy", "echo", "silence", "dropped")


def _unpivot_finite_measures(scores: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot ``quality`` fields into ``metric`` and ``value``, keeping only finite values."""
    stacked = explode_rows(
        {"metric": F.lit(name), "value": F.col("quality")[name].cast("double")}
        for name in measures
    )
    return scores.select("*", stacked).filter(is_finite("value"))


def build_metric_records(
    scores: DataFrame, measures: Sequence[str] = QUALITY_MEASURES
) -> DataFrame:
    """Build one metric record per finite quality measure of each call with a valid start time."""
    start_time = from_epoch_millis(F.col("start_ms"))
    calls = scores.withColumns(
        {"event_time": start_time, "uuid": F.col("call_id").cast("string")}
    )
    records = _unpivot_finite_measures(
        calls.filter(F.col("event_time").isNotNull()), measures
    )
    return records.select(*METRIC_SCHEMA.names)


def build_feature_table(
    scores: DataFrame,
    measures: Sequence[str] = NETWORK_MEASURES,
    tags: Sequence[str] = PROBLEM_TAGS,
) -> DataFrame:
    """Build one flat row per score record: hour of day, measures, tag flags and the score.

    Missing or non-finite values are imputed with the exact median of the measure's finite values,
    or 0 if there are none. ``filled`` counts the imputed values in each row.
    """
    median_df = exact_percentiles(
        _unpivot_finite_measures(scores, measures), "value", [0.5], ["metric"]
    )
    medians = {row.metric: row.p50 for row in median_df.collect()}
    finite_measures = {
        name: finite_or_null(F.col("quality")[name]) for name in measures
    }
    imputed = scores.select(
        "call_id",
        "scored_ms",
        hour_of_millis(F.col("start_ms")).alias("start_hour"),
        *(
            F.coalesce(value, F.lit(medians.get(name, 0.0))).alias(f"quality_{name}")
            for name, value in finite_measures.items()
        ),
        sum(value.isNull().cast("int") for value in finite_measures.values()).alias(
            "filled"
        ),
        "tags",
        "score",
    )
    features = expand_array(imputed, "tags", tags).drop("tags")
    return features.select(
        *(column(name) for name in features.columns if name != "score"), "score"
    )
