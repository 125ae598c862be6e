"""Partitioning helpers that balance rows across tasks, files and commits.

Spark sizes tasks by bytes, which works for large inputs but leaves most cores idle on medium-sized, highly
compressed ones. These adjustments add no overhead for large inputs.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.runtime import materialize

# Input size thresholds: the minimum that justifies a task's overhead; Spark's smallest file split, read by a single
# task; and the bytes per core below which there are too few row groups and shuffle partitions to saturate the cluster.
MIN_TASK_BYTES = 128 << 10
SINGLE_TASK_BYTES = 4 << 20
BUSY_CORE_BYTES = 32 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_at_most_rows(df: DataFrame, rows: int) -> bool:
    """Check that ``df`` has at most ``rows`` rows, skipping the count if the plan guarantees it (e.g. with a limit)."""
    plan_max_rows = df._jdf.queryExecution().optimizedPlan().maxRows()
    return (
        plan_max_rows.isDefined() and plan_max_rows.get() <= rows
    ) or df.count() <= rows


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def _estimate_task_count(df: DataFrame, size: int) -> int:
    return min(core_count(df), math.ceil(size / MIN_TASK_BYTES))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def spread(df: DataFrame) -> DataFrame:
    """Repartition a medium-sized input across the available cores before expensive per-row work."""
    size = estimate_size_bytes(df)
    if MIN_TASK_BYTES < size < core_count(df) * BUSY_CORE_BYTES:
        return df.repartition(_estimate_task_count(df, size))
    return df


def cluster_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by output partition to reduce the file count, splitting large partitions across tasks.

    Small writes are dominated by opening files, so they are hash partitioned across all cores. Medium-sized writes
    are range partitioned into equal row counts. That requires a sampling pass, so large writes and nondeterministic
    rows that cannot be recomputed, such as model responses, are rebalanced by shuffle size instead.
    """
    size = estimate_size_bytes(rows)
    cores = core_count(rows)
    if size <= SINGLE_TASK_BYTES:
        return rows.repartition(cores, partition_col)
    if (
        size < cores * BUSY_CORE_BYTES
        and rows._jdf.queryExecution().optimizedPlan().deterministic()
    ):
        return rows.repartitionByRange(
            cores, partition_col, F.xxhash64(*map(_quote_identifier, rows.columns))
        )
    return rows.hint("rebalance", partition_col)


def split_into_commit_batches(rows: DataFrame, commit_bytes: int) -> list[DataFrame]:
    """Split rows into batches to be committed separately. Each batch reads only its own files.

    One commit costs as much as processing ``commit_bytes``. The batch count grows with the square root of the input
    size, so both commit overhead and the work lost to an interruption shrink as a fraction of the total.
    """
    if estimate_size_bytes(rows) <= commit_bytes:
        return [rows]
    staged = materialize(rows)
    paths = sorted(staged.inputFiles())
    num_batches = min(
        math.ceil(math.sqrt(estimate_size_bytes(staged) / commit_bytes)), len(paths)
    )
    return [
        rows.sparkSession.read.schema(staged.schema).parquet(*paths[i::num_batches])
        for i in range(num_batches)
    ]
