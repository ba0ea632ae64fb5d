"""Spark session utilities for shared scratch storage, checkpointing and size estimation."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import ParamSpec, TypeVar
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
P = ParamSpec("P")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Holds a thread's innermost scratch scope. Child threads inherit it as a Spark local property.
_SCOPE_PROPERTY = "couchvote.scratchScope"

# None of the settings below affect results. This group can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Defaults tuned for skewed joins and large streaming state. Cluster config takes precedence.
SESSION_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, which ``settings`` may override."""
    builder = SparkSession.builder.appName("couchvote")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    existing_conf = spark.conf.getAll
    for name, value in SESSION_SETTINGS.items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only a local session without that
    setting falls back to a temporary directory, which is deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="couchvote-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared directory."""
    return output or f"{get_shared_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def configure_checkpoint_dir(spark: SparkSession) -> None:
    """Configure Spark to write checkpoints to the shared directory."""
    shared_dir = get_shared_dir(spark)
    current_dir = spark.sparkContext.getCheckpointDir()
    if current_dir is None or urlparse(shared_dir).path not in current_dir:
        spark.sparkContext.setCheckpointDir(shared_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating its lineage."""
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    if scope := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        return f"{scope}/{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(
        spark, path := resolve_output_dir(spark, None)
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(
    rows: DataFrame, split_by: str | None = None, **options: str
) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so later joins are planned with the actual size.

    ``split_by`` names a partition column, so each partition can be read and sized separately.
    The table is written to a ``new_scratch_path``, and ``options`` are passed to the writer.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.options(**options).parquet(path, mode="append", partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _use_scratch_scope(spark: SparkSession, scope: str | None) -> Iterator[None]:
    sc = spark.sparkContext
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    # Spark ML's tuners share one set of local properties across threads, so clone it first.
    sc._jsc.sc().setLocalProperties(sc._jsc.sc().getLocalProperties().clone())
    sc.setLocalProperty(_SCOPE_PROPERTY, scope)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete the tables materialized inside a ``with`` block when it exits.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    parent_scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = resolve_output_dir(spark, None)

    def materialize_in_parent(
        rows: DataFrame, split_by: str | None = None, **options: str
    ) -> DataFrame:
        with _use_scratch_scope(spark, parent_scope):
            return materialize(rows, split_by, **options)

    try:
        with _use_scratch_scope(spark, scope_dir):
            yield materialize_in_parent
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def frees_scratch(operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete intermediate tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with scratch_scope(df.sparkSession) as materialize_in_parent:
            return materialize_in_parent(operator(*args, **kwargs))

    return wrapper


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Like ``resolve_hadoop_path``, but return a PyArrow file system for use on executors.

    ``uri`` must include a scheme. Locally mounted files are memory-mapped.
    """
    if uri.startswith("file:"):
        path = "/" + uri.removeprefix("file:").lstrip("/")
        return pyarrow.fs.LocalFileSystem(use_mmap=True), path
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_materialized_files(df: DataFrame) -> list[str]:
    """Return the sorted file URIs of a materialized table, for use with ``open_parquet``."""
    return sorted(map(unquote, df.inputFiles()))


def open_parquet(uri: str) -> pq.ParquetFile:
    """Open a Parquet file in the shared directory from an executor."""
    file_system, path = resolve_arrow_path(uri)
    return pq.ParquetFile(path, filesystem=file_system)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in parallel threads to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def trigger_executor_gc(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors to release heap used by earlier jobs.

    Otherwise, a JVM retains the heap it allocated for a large aggregation, even when the Python
    workers of a later step need that memory.
    """
    n_slots = spark.sparkContext.defaultParallelism
    slots_df = spark.range(n_slots, numPartitions=n_slots)
    slots_df.selectExpr("reflect('java.lang.System', 'gc')").collect()


def cleanup_shuffle_files(materialized_df: DataFrame) -> None:
    """Trigger cleanup of the shuffle files behind ``materialized_df``, unless it is broadcastable.

    Spark retains them until the next driver GC, which may never happen during a long fit.
    """
    if not is_broadcastable(materialized_df):
        materialized_df.sparkSession._jvm.java.lang.System.gc()


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage that must not be coalesced by size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    if rows.isStreaming:
        return False
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    if is_broadcastable(rows):
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it starts no Python task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
