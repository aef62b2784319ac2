"""Utilities for directories and scratch tables on the cluster's shared file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from botsift.errors import BotsiftError

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_fs_and_path(context: SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists on any file system that Spark can read."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toString()


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, pattern)
    return fs.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def get_is_dir_by_path(spark: SparkSession, pattern: str) -> dict[str, bool]:
    """Map each matching path to whether it is a directory, trying a literal match before globbing."""
    matches = _glob(spark, literally(pattern)) or _glob(spark, pattern)
    return {status.getPath().toString(): status.isDirectory() for status in matches}


def literally(path: str) -> str:
    """Escape glob metacharacters so that the result matches only ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    fs.create(hadoop_path, False).close()


def get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` holds anything but earlier Spark output."""
    spark = rows.sparkSession
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    num_visible, num_part_files = (
        len(_glob(spark, f"{path}/{pattern}")) for pattern in ("[^_]*", "part-*")
    )
    if fs.isFile(hadoop_path) or num_visible > num_part_files:
        raise BotsiftError(
            f"{path} holds something other than the part files of a result"
        )
    return rows.write.mode("overwrite")


def is_local(spark: SparkSession) -> bool:
    """Check whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise BotsiftError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="botsift-"))
    return context.getCheckpointDir()


@cache
def _create_scratch_root(context: SparkContext, shared_folder: str) -> str:
    """Create a per-application scratch directory that is deleted when Spark exits."""
    scratch_root = f"{shared_folder}/botsift-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(context, scratch_root)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, session-scoped scratch path under the shared checkpoint directory."""
    parent_dir = _scratch_scope.get() or _create_scratch_root(
        spark.sparkContext, _shared_folder(spark)
    )
    return f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit so they don't pile up in long-running streams."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs, hadoop_path = _get_fs_and_path(spark.sparkContext, scope_dir)
        fs.delete(hadoop_path, True)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large if no statistics are available."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Compute ``rows`` once into a scratch table that survives executor loss, and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
