from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from callgauge.session import session_settings


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Split small inputs across multiple partitions and Arrow batches to simulate a large table."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, settings):
        yield
