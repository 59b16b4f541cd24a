"""List directories and manage small marker files on any file system that Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from callgauge.session import session_settings

_HIDDEN_PREFIXES = ("_", ".")
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def load_files(spark: SparkSession, file_format: str, patterns: list[str]) -> DataFrame:
    """Recursively load files from a potentially large list of glob ``patterns``."""
    # Cap listing parallelism: by default, Spark launches one task per file or directory to list.
    with session_settings(
        spark,
        {_LISTING_PARALLELISM_KEY: str(2 * spark.sparkContext.defaultParallelism)},
    ):
        return spark.read.load(patterns, file_format, recursiveFileLookup=True)


class FileSystem:
    """Wrapper for the Hadoop file system of ``path``: HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as "hdfs" or "file"."""
        return self._fs.getUri().getScheme()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of the file at ``path``."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, excluding those hidden from Spark."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def paths_below(self, directory: str, depth: int) -> list[str]:
        """Return the relative paths of non-hidden entries ``depth`` levels under ``directory``."""
        paths = [""]
        for _ in range(depth):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self.names_in(directory + path)
            ]
        return [path.lstrip("/") for path in paths]

    def files_below(self, directory: str) -> list[str]:
        """Recursively list the non-hidden files under ``directory`` as sorted relative paths."""
        files_df = load_files(self._spark, "binaryFile", [escape_glob(directory)])
        # A scan would skip empty files, and PySpark's inputFiles makes one JVM call per file.
        string_utils = self._spark._jvm.org.apache.hadoop.util.StringUtils
        uris = string_utils.join("\n", files_df._jdf.inputFiles()).splitlines()
        prefix = f"{self.absolute(directory)}/"
        paths = (unquote(urlsplit(uri).path).removeprefix(prefix) for uri in uris)
        return sorted(
            path
            for path in paths
            if not any(name.startswith(_HIDDEN_PREFIXES) for name in path.split("/"))
        )

    def uri(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, which resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def absolute(self, path: str) -> str:
        """Return ``path`` as an absolute path, without a scheme or trailing slash."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath().rstrip("/")

    def refuse_stream_output(self, directory: str) -> None:
        """Raise if ``directory`` is a streaming sink: readers see only what the stream commits."""
        if any(
            self.exists(f"{path}/_spark_metadata")
            for path in (directory, f"{directory}/output")
        ):
            raise ValueError(
                f"{directory} holds the output of a stream, which only that stream may change; "
                "backfill into another folder, and read both with read_corrected"
            )

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path(directory)):
            raise OSError(f"cannot create {directory}")

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising instead of overwriting an existing target."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, directory: str, name: str, text: str) -> None:
        """Atomically write ``text`` to a new UTF-8 file."""
        self.publish_bytes(directory, name, text.encode())

    def publish_bytes(self, directory: str, name: str, content: bytes) -> None:
        """Atomically write ``content`` to a new file."""
        temp_path = f"{directory}/_{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, f"{directory}/{name}")

    @contextmanager
    def temporary_folder(self, parent: str, label: str) -> Iterator[str]:
        """Create a uniquely named directory in ``parent``, and delete it on exit."""
        temp_dir = f"{parent}/{label}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
