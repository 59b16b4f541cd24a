"""Run Python functions on Arrow batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm.arrays import run_start_indices
from callgauge.sources.files import FileSystem
from callgauge.sources.scratch import get_shared_dir

Batches = Iterator[pa.RecordBatch]

# Target slice size, in bytes or list elements, to bound per-task memory usage.
_SLICE_SIZE = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and limit the Arrow batch size unless already configured.

    The setting is not restored, because most operators are lazy and read it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_SIZE)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, once per application."""
    sc = spark.sparkContext
    # If the package is not a directory, it was loaded from an archive Spark already distributes.
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    shared_dir = get_shared_dir(spark)
    filename = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    FileSystem(spark, shared_dir).publish_bytes(shared_dir, filename, buffer.getvalue())
    sc.addPyFile(f"{shared_dir}/{filename}")
    _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session to run this package's code and apply ``func`` with ``mapInArrow``."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable, result_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to Arrow arrays.

    The UDF is marked non-deterministic only so that Spark evaluates it once per row, instead of
    inlining it into every filter and projection that uses its result.
    """
    prepare_session(spark)
    return F.arrow_udf(func, result_type).asNondeterministic()


def make_sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes non-null strings or lists one slice at a time.

    Output can be several times larger than input, so it is streamed rather than buffered per batch.
    """

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _split_into_slices(batch))

    return make_arrow_udf(spark, map_slices, result_type)


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into consecutive ranges, each exceeding ``limit`` by at most its last item."""
    return pairwise(
        [*run_start_indices((np.cumsum(sizes) - sizes) // limit).tolist(), len(sizes)]
    )


def apply_in_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to slices of whole, non-null ``texts`` and concatenate the results."""
    return pa.concat_arrays(
        [func(chunk) for chunk in _split_into_slices(texts) or [texts]]
    )


def _split_into_slices(values: pa.Array) -> list[pa.Array]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    bounds = slice_bounds(length_func(values).to_numpy(), _SLICE_SIZE)
    return [values[start:stop] for start, stop in bounds]


def rebatch_by_group(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by the numeric column ``key`` so that no group spans multiple batches.

    Yields each batch with its group offsets: the start of each group, then the end of the last.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = run_start_indices(batch[key].to_numpy())
        pending = [batch.slice(starts[-1])]
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
    for batch in pending:
        yield batch, np.array([0, len(batch)])
