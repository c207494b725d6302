"""Helpers for any Hadoop-compatible file system, and scratch space that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from tenderlake.functions.sizes import total_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_size_observations: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for a path, using the session's configuration."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getFileStatus(jvm_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which Spark can read from any working directory."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI with its scheme, so that executors resolve it as Spark does."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toUri().toASCIIString()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@cache
def _create_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tenderlake-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, which must be set except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return f"{(shared_dir or _create_local_scratch_dir()).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to the shared directory and read them back, in `spark` or their own session.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the copy is
    Parquet, so later steps benefit from column pruning and the planner has size statistics.
    The copy is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    observation = Observation()
    rows.observe(observation, total_bytes(rows.schema)).write.parquet(path)
    file_system, jvm_path = hadoop_path(spark, path)
    if scope := _scope.get():
        scope.callback(file_system.delete, jvm_path, True)
    else:
        file_system.deleteOnExit(jvm_path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _size_observations[materialized] = observation
    return materialized


def get_decoded_size(rows: DataFrame) -> int:
    """Return the `total_bytes` of `rows`, reusing the metric from `materialize` if available."""
    if observation := _size_observations.get(rows):
        # Unlike `get`, this does not block forever if a busy driver has dropped the metrics event.
        metrics = observation._jo.getRowOrEmpty()
        if metrics.isDefined() and metrics.get().length():
            return metrics.get().getLong(0)
    return rows.agg(total_bytes(rows.schema)).first()[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the copies that `materialize` wrote inside this block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
