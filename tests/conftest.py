import threading
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from callgauge.session import session_settings
from callgauge.sources.files import FileSystem
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import arrow_table, get_data_dir

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_NUM_EXECUTOR_LOSSES = 8
_EXECUTOR_LOSS_INTERVAL_SECONDS = 0.5


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession with a half-hour UTC offset and DST to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("callgauge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        # Tests that drop shuffle output need more stage retries than Spark allows by default.
        .config("spark.stage.maxConsecutiveAttempts", "20")
        # The suite has many short tests, so it runs fastest with the JVM's C1 compiler.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema string and a list of rows."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture
def fail_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Return a function that makes a given commit version fail once, after its data is written."""
    original_publish = FileSystem.publish_text
    pending_failures = set()

    def publish_or_fail(fs: FileSystem, directory: str, name: str, text: str) -> None:
        if name in pending_failures:
            pending_failures.remove(name)
            raise OSError("failure made up for the test")
        original_publish(fs, directory, name, text)

    monkeypatch.setattr(FileSystem, "publish_text", publish_or_fail)
    return lambda version: pending_failures.add(f"{version:010d}.json")


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate lookup tables too large to broadcast."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def vanishing_shuffles(spark: SparkSession, no_broadcasts: None) -> Iterator[None]:
    """Simulate repeated executor loss by dropping all shuffle output, forcing tasks to rerun."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(_NUM_EXECUTOR_LOSSES):
            if stop_event.wait(_EXECUTOR_LOSS_INTERVAL_SECONDS):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the sample data directory, or the edge-case one with auto-broadcast disabled."""
    if request.param == "sample":
        return get_data_dir("sf0.01")
    request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue("awkward_dir")
