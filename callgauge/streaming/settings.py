"""Stream settings, validated at construction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from callgauge.operators.rollup import SERIES_KEYS, WATERMARK, WINDOW


def _require_non_empty_strings(settings: object, *names: str) -> None:
    for name in names:
        value = getattr(settings, name)
        if not isinstance(value, str) or not value.strip():
            raise ValueError(f"{name} must be set and cannot be empty")


def _require_positive_int(settings: object, name: str) -> None:
    value = getattr(settings, name)
    if not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1")


@dataclass(frozen=True, kw_only=True)
class StreamSettings:
    """Input, output, checkpoint and trigger settings for a stream.

    Attributes:
        files_per_trigger: Maximum number of files per batch; ``None`` reads all available files.
        trigger_interval: Time between batches when ``timed_trigger`` is enabled. Otherwise,
            a batch starts as soon as input is available.
        stop_when_drained: Process all available files, ignoring the trigger interval, then stop.
        state_partitions: Number of state store partitions, fixed by a checkpoint's first run.
            ``None`` uses ``spark.sql.shuffle.partitions``, or the default parallelism if unset.
        file_columns: Maps metric fields to their column names in the input files, where different.
    """

    input_dir: str = ""
    output_dir: str = ""
    checkpoint_dir: str = ""
    name: str = "metric-rollups"
    files_per_trigger: int | None = 1
    timed_trigger: bool = True
    trigger_interval: str = "5 minutes"
    stop_when_drained: bool = False
    state_partitions: int | None = None
    file_columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_non_empty_strings(
            self,
            "input_dir",
            "output_dir",
            "checkpoint_dir",
            "name",
            "trigger_interval",
        )
        for name in ("files_per_trigger", "state_partitions"):
            if getattr(self, name) is not None:
                _require_positive_int(self, name)

    @classmethod
    def single_delivery(
        cls, input_dir: str, work_dir: str, name: str, **kwargs
    ) -> Self:
        """Create settings to process all available files in one batch under ``work_dir`` and stop."""
        return cls(
            input_dir=input_dir,
            output_dir=f"{work_dir}/output",
            checkpoint_dir=f"{work_dir}/checkpoint",
            name=name,
            files_per_trigger=None,
            stop_when_drained=True,
            **kwargs,
        )


@dataclass(frozen=True, kw_only=True)
class RollupSettings(StreamSettings):
    """Stream settings with grouping, windowing and output options for rollups.

    Attributes:
        keys: Grouping columns that identify a series. Must include ``metric``.
        slide: Time between window starts, for sliding windows.
        watermark: How far the latest event time must be past a window's end to close it.
        files_per_folder: Maximum number of files, and therefore write tasks, per date and metric
            in each batch. Increase it if a metric has millions of series.
    """

    keys: Sequence[str] = SERIES_KEYS
    window: str = WINDOW
    slide: str | None = None
    watermark: str = WATERMARK
    files_per_folder: int = 1

    def __post_init__(self) -> None:
        super().__post_init__()
        _require_non_empty_strings(self, "window", "watermark")
        _require_positive_int(self, "files_per_folder")
        if "metric" not in self.keys:
            raise ValueError(
                "keys must include metric, by which the output is laid out"
            )
