"""Long-running rollup service with file-based config, event logging and automatic restarts."""

import tomllib
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

from pyspark.sql import SparkSession

from callgauge.streaming.journal import StreamJournal
from callgauge.streaming.rollups import rollup_stream
from callgauge.streaming.settings import RollupSettings
from callgauge.streaming.supervisor import DEFAULT_POLICY, RestartPolicy, supervise


@dataclass(frozen=True, kw_only=True)
class ServiceConfig:
    """All that the service needs; ``conf/rollups.toml`` shows every setting."""

    stream: RollupSettings
    restart: RestartPolicy = DEFAULT_POLICY
    app_name: str = "metric-rollups"
    journal_dir: str | None = None
    spark: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a TOML config file, rejecting unknown or invalid settings to catch typos."""
        raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        stream_config = raw_config.pop("stream", {})
        restart_config = raw_config.pop("restart", {})
        if stream_config.get("files_per_trigger") == "all":
            stream_config["files_per_trigger"] = None
        try:
            policy = RestartPolicy(**restart_config)
            return cls(
                stream=RollupSettings(**stream_config), restart=policy, **raw_config
            )
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from error


def run_service(spark: SparkSession, config: ServiceConfig) -> int:
    """Run the rollup stream until it stops cleanly and return the number of restarts."""
    journal = nullcontext()
    if config.journal_dir:
        journal = StreamJournal(spark, config.journal_dir, config.stream.name)
    with journal:
        return supervise(
            rollup_stream(spark, config.stream).start, policy=config.restart
        )
