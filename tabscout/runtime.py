"""Spark session helpers: shared storage, checkpointing, bounded collects and concurrent jobs."""

import gc
import io
import re
import socket
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, suppress
from functools import cache, cached_property
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 12
RECORDS_PER_RUN = 1024

_STATE_ON_DISK = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ARCHIVE = f"{__package__}.zip"
_IDS_PER_PARTITION = 1 << 33
_REUSED_BYTES = 31 << 20
_SHIP_PACKAGE_LOCK = threading.Lock()
_CONFIG_LOCK = threading.RLock()


def build_session(
    name: str = "tabscout", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project's default config, extended or overridden by ``settings``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.stateStore.providerClass": _STATE_ON_DISK,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": "/tmp",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tabscout-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{__package__}/{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path from ``new_shared_path`` and delete it recursively on exit."""
    temp_dir = new_shared_path(spark)
    try:
        yield temp_dir
    finally:
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip file, once per application, so that executors don't need it installed."""

    def add_sources(
        archive: zipfile.ZipFile, directory: Traversable, prefix: str
    ) -> None:
        for entry in directory.iterdir():
            if entry.is_dir():
                add_sources(archive, entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    with _SHIP_PACKAGE_LOCK:
        if not any(
            name.endswith(f"/{_ARCHIVE}") for name in spark.sparkContext.listFiles
        ):
            buffer = io.BytesIO()
            archive_path = f"{new_shared_path(spark)}/{_ARCHIVE}"
            with zipfile.ZipFile(buffer, "w") as archive:
                add_sources(archive, resources.files(__package__), __package__)
            create_file(spark, archive_path, buffer.getvalue())
            spark.sparkContext.addPyFile(archive_path)


@cache
def settle_worker() -> None:
    """Reduce recurring garbage collection and memory allocation overhead in a Python worker.

    Freezing existing objects stops the collector from rescanning imported modules after every task. Allocating and
    freeing one large array stops the allocator from returning smaller temporary arrays to the OS after every step.
    """
    gc.collect()
    # Cache the sockets first, because gc.get_objects() doesn't return frozen objects.
    _connections()
    gc.freeze()
    np.empty(_REUSED_BYTES, np.uint8)


def promptly[T](partition: T) -> T:
    """Enable ``TCP_NODELAY`` and ``TCP_QUICKACK`` on the worker's sockets and return ``partition`` unchanged.

    Otherwise the end of the input stalls on Linux's 40 ms delayed ACK, which exceeds a short task's compute time.
    Sessions that use Unix domain sockets, such as those from ``build_session``, are not affected.
    """
    for connection in _connections():
        with suppress(OSError, AttributeError):
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, True)
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, True)
    return partition


@cache
def _connections() -> WeakSet[socket.socket]:
    return WeakSet(obj for obj in gc.get_objects() if type(obj) is socket.socket)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so that the result survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_clean_shuffles(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and delete its shuffle files, which otherwise stay on disk until garbage collection."""
    checkpointed = materialize(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half idle; otherwise return it unchanged.

    Only non-empty partitions count, since a file with a single row group is read by one task however it is split.
    The check reads no columns and stops as soon as it has found enough partitions.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    min_partitions = n_cores // 2 + 1
    first_rows = scan.select().where(
        F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    )
    return (
        scan
        if len(first_rows.take(min_partitions)) == min_partitions
        else scan.repartition(n_cores)
    )


def repartition_records(records: DataFrame) -> DataFrame:
    """Repartition file records in chunks of consecutive rows, so that a large file is spread across tasks."""
    chunk_id = F.expr(f"row_id div {RECORDS_PER_RUN}")
    return records.repartition(
        get_parallelism(records.sparkSession), "dataset_id", chunk_id
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, as a local relation whose size the optimizer knows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a NumPy matrix. Numeric nulls become NaN."""
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile[T](
    spark: SparkSession, action: Callable[[], T]
) -> Iterator[Callable[[], T]]:
    """Run a Spark action in a background thread and yield a function that waits for its result.

    Any exception from the action is raised on exit, even if the result was never requested.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        try:
            yield future.result
        finally:
            future.result()


class locked_cached_property(cached_property):
    """A thread-safe ``cached_property`` that is computed only once under concurrent access."""

    def __get__(self, instance: object, owner: type | None = None) -> object:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.RLock()):
            return super().__get__(instance, owner)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, holding a lock so that no other thread restores it mid-use."""
    with _CONFIG_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def format_failure_reason(error: Exception) -> str:
    """Summarize an exception in one line for use in a report."""
    cause = getattr(error, "java_exception", None)
    message = (str(error) if cause is None else cause.toString()).strip() or type(
        error
    ).__name__
    task_error_match = re.search(
        r"^[\w.]+(Error|Exception): .*", message.partition("Traceback")[2], re.MULTILINE
    )
    return task_error_match[0] if task_error_match else message.splitlines()[0]
