"""Spark runtime utilities: shared storage, bounded collects and concurrent job submission."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# An input split of this size holds a few million rows of a daily snapshot.
SMALL_SPLIT_BYTES = 16 << 20

Item = TypeVar("Item")
Result = TypeVar("Result")

# Checkpoint directories created by ``materialize`` in the innermost ``removing_steps`` block.
_job_checkpoints: ContextVar[list[str]] = ContextVar("own_steps")

# Per-session stack of split sizes to restore as active ``small_splits`` blocks exit, oldest first.
_previous_split_sizes: dict[SparkSession, list[str]] = {}
_splits_lock = threading.Lock()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fundlake-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{_local_folder().name}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's directory in shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/fundlake-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage as Parquet and read it back.

    The checkpoint survives executor loss and gives Spark accurate size statistics for planning broadcast joins.
    """
    path = new_folder(df.sparkSession, "step")
    df.write.parquet(path, mode="errorifexists")
    _job_checkpoints.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def removing_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that ``materialize`` wrote in this block. Jobs in other threads are unaffected.

    Jobs that write tables clean up their own checkpoints. For a job that returns a DataFrame, wrap both the call
    and the code that consumes it, because the result cannot be read after the block exits.
    """
    checkpoint_paths: list[str] = []
    token = _job_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _job_checkpoints.reset(token)
        for path in checkpoint_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint a job's result in the caller's cleanup scope, then delete the job's intermediate checkpoints."""
    caller_context = copy_context()
    with removing_steps(spark):
        return caller_context.run(materialize, job())


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the session's input split size, restoring it when the last overlapping block exits.

    A map task buffers its rows in memory when the shuffle has more than 200 partitions. A default-sized split of
    highly compressed data expands to gigabytes and spills to disk.
    """
    with _splits_lock:
        _previous_split_sizes.setdefault(spark, []).append(
            spark.conf.get(SPLIT_SETTING)
        )
        current_split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        spark.conf.set(SPLIT_SETTING, min(current_split_bytes, SMALL_SPLIT_BYTES))
    try:
        yield
    finally:
        with _splits_lock:
            spark.conf.set(SPLIT_SETTING, _previous_split_sizes[spark].pop())
            if not _previous_split_sizes[spark]:
                del _previous_split_sizes[spark]


def collect_distinct_values(df: DataFrame, column: str, limit: int) -> list | None:
    """Collect a column's distinct values, or return None if there are more than ``limit``."""
    rows = df.select(column).distinct().take(limit + 1)
    return [row[0] for row in rows] if len(rows) <= limit else None


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that Spark can evaluate without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit Spark jobs for independent items concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
