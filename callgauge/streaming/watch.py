"""Streaming call quality monitoring: tail percentiles, alerts and poor-quality episodes."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.functions.numbers import is_finite
from callgauge.functions.times import parse_duration, epoch_micros, from_epoch_micros
from callgauge.operators.event_clock import shift_and_watermark, unshift_time
from callgauge.operators.lookup import Lookup
from callgauge.operators.percentiles import approx_percentile_columns, exact_percentiles
from callgauge.operators.rollup import SERIES_KEYS, WATERMARK, aggregate_windows
from callgauge.session import session_settings
from callgauge.streaming.endpoints import AppendStream
from callgauge.streaming.settings import StreamSettings


def compute_window_percentiles(
    readings: DataFrame,
    keys: Sequence[str] = ("metric",),
    window: str = "1 hour",
    probabilities: Iterable[float] = (0.5, 0.95, 0.99),
    relative_error: float = 0.01,
    watermark: str = WATERMARK,
) -> DataFrame:
    """Compute ``samples`` and approximate percentiles per key and window, using sketches as state."""
    aggregates = {
        "samples": F.count("*"),
        **approx_percentile_columns("value", probabilities, relative_error),
    }
    valid_df = readings.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return aggregate_windows(valid_df, aggregates, keys, window, watermark=watermark)


def compute_alert_thresholds(
    history: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    probability: float = 0.99,
    min_samples: int = 10,
) -> DataFrame:
    """Return the count and exact percentile of finite values for each series with enough samples."""
    percentiles = exact_percentiles(
        history.filter(is_finite("value")), "value", [probability], keys
    )
    return percentiles.toDF(*keys, "samples", "threshold").filter(
        F.col("samples") >= min_samples
    )


def detect_alerts(
    readings: DataFrame, thresholds: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return finite readings above their series' ``threshold``. Stateless, so late data is kept."""
    finite_df = readings.filter(is_finite("value"))
    joined_df = Lookup(thresholds, keys, weight="samples").attach_to(finite_df)
    return joined_df.filter(F.col("value") > F.col("threshold")).drop("samples")


class EpisodeStream(AppendStream):
    """Sessionizes readings within ``gap`` of each other into episodes, emitted once closed.

    An episode closes when the latest event time is ``gap`` plus ``watermark`` past its last reading.
    Spark truncates watermarks to milliseconds, so the delay is reduced by 1 ms. ``emitted`` filters
    out episodes written early as a result, until the latest event time reaches the exact cutoff.
    """

    def __init__(
        self,
        bad_readings: DataFrame,
        settings: StreamSettings,
        keys: Sequence[str] = ("country_code",),
        gap: str = "10 minutes",
        watermark: str = WATERMARK,
    ):
        self._patience = parse_duration(watermark)
        self._gap = parse_duration(gap)
        delay_ms = max(self._patience // timedelta(milliseconds=1) - 1, 0)
        episodes = (
            shift_and_watermark(bad_readings, f"{delay_ms} milliseconds")
            .groupBy(*keys, F.session_window("event_time", gap))
            .agg(
                unshift_time(F.min("event_time")).alias("first_time"),
                unshift_time(F.max("event_time")).alias("last_time"),
                F.count("*").alias("readings"),
                F.avg("value").alias("mean"),
                F.max("value").alias("max"),
            )
        )
        super().__init__(episodes.drop("session_window"), settings)

    def emitted(self) -> DataFrame:
        output_df = super().emitted()
        if output_df.isEmpty():
            return output_df
        # The latest reading belongs to an open episode, so read its time from the state store.
        with session_settings(self.spark, self._session_settings()):
            state_df = self.spark.read.format("statestore").load(
                self.settings.checkpoint_dir
            )
            max_event_time = unshift_time(F.max("value.session_window.end")) - self._gap
            [cutoff_micros] = state_df.agg(
                epoch_micros(max_event_time - self._patience - self._gap)
            ).first()
        return output_df.filter(
            F.col("last_time") <= from_epoch_micros(F.lit(cutoff_micros))
        )
