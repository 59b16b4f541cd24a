"""A small Spark application that writes a real event log to the directory in its first argument.

It writes 100 numbers and streams them twice: first with an injected failure, then without.
"""

import sys
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession


def main(log_dir: str, work_dir: str) -> None:
    spark = (
        SparkSession.builder.master("local[2]")
        .appName("logged-application")
        .config("spark.ui.enabled", "false")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", log_dir)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    spark.range(100, numPartitions=3).write.parquet(f"{work_dir}/numbers")
    numbers = (
        spark.readStream.schema("id bigint").parquet(f"{work_dir}/numbers").coalesce(1)
    )
    for df in (numbers.selectExpr("raise_error('made-up failure 42')"), numbers):
        writer = (
            df.writeStream.format("noop")
            .queryName("numbers")
            .trigger(availableNow=True)
        )
        with suppress(StreamingQueryException):
            writer.start(checkpointLocation=f"{work_dir}/checkpoint").awaitTermination()
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
