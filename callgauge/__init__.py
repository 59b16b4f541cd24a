"""Profile, roll up and monitor call-quality data with Spark, in batch and streaming jobs."""

from callgauge.functions.numbers import nearest_long
from callgauge.functions.times import from_epoch_millis
from callgauge.operators.nested import expand_array, flatten, flatten_struct
from callgauge.operators.percentiles import exact_percentiles, percentiles
from callgauge.operators.profile import (
    approx_distinct_values,
    column_profile,
    distinct_values,
    missing_values,
)
from callgauge.operators.rollup import metric_rollup
from callgauge.session import build_session

__all__ = [
    "approx_distinct_values",
    "build_session",
    "column_profile",
    "distinct_values",
    "exact_percentiles",
    "expand_array",
    "flatten",
    "flatten_struct",
    "from_epoch_millis",
    "metric_rollup",
    "missing_values",
    "nearest_long",
    "percentiles",
]
