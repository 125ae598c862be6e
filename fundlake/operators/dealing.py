"""Repartitioning by row count, so that one shuffle serves both a reduction and a partitioned write.

Daily snapshots take a few bytes per row on disk and fifty times that in a sort, so partitions based on file size
spill. Here each partition has a bounded row count regardless of input size, and contains only a few groups.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.balancing import core_count

# Target maximum number of values (rows times columns) per task, and the size below which a group is not split.
TASK_VALUES = 8_000_000
MIN_SPLIT_VALUES = 800_000

# Each group's rows are counted in this many hash buckets to detect hot keys.
NUM_COUNT_BUCKETS = 256

TASK_COLUMN = "_task"

# Returns one row per key with the same columns. Must be safe to reapply to its own output.
Reduction = Callable[[DataFrame, Sequence[str]], DataFrame]


def shuffle_to_tasks(
    rows: DataFrame, group: Column, keys: Sequence[str], allocation: pa.Table
) -> DataFrame:
    """Hash-partition each ``_group`` in ``allocation`` by key across ``_tasks`` partitions, starting at ``_first``.

    The partition ID is added as ``TASK_COLUMN``.
    """
    num_partitions = (
        allocation["_first"].to_numpy() + allocation["_tasks"].to_numpy()
    ).max(initial=1)
    allocation_df = F.broadcast(rows.sparkSession.createDataFrame(allocation))
    partition_id = (F.col("_first") + F.pmod(F.xxhash64(*keys), "_tasks")).cast("int")
    assigned_df = rows.join(allocation_df, group == F.col("_group"), "left").withColumn(
        TASK_COLUMN, F.coalesce(partition_id, F.lit(0))
    )
    return assigned_df.drop(*allocation.column_names).repartitionById(
        int(num_partitions), TASK_COLUMN
    )


def count_groups(rows: DataFrame, group: Column, keys: Sequence[str]) -> pa.Table:
    """Return the row count (``rows``) and largest hash bucket size (``fullest``) for each ``_group``."""
    bucket_counts_df = rows.groupBy(
        group.alias("_group"), F.pmod(F.xxhash64(*keys), F.lit(NUM_COUNT_BUCKETS))
    ).count()
    return (
        bucket_counts_df.groupBy("_group")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("fullest"))
        .toArrow()
    )


def is_skewed(rows: DataFrame, counted: pa.Table) -> bool:
    """Return whether the counts suggest that a single key exceeds the target number of rows per task."""
    excess_rows = (
        counted["fullest"].to_numpy() - counted["rows"].to_numpy() / NUM_COUNT_BUCKETS
    )
    return bool((excess_rows > math.ceil(TASK_VALUES / len(rows.columns))).any())


def _allocate_tasks(rows: DataFrame, counted: pa.Table) -> pa.Table:
    """Return the first partition ID (``_first``) and partition count (``_tasks``) for each group."""
    counted = counted.sort_by("_group")
    num_columns = len(rows.columns)
    sizes = counted["rows"].to_numpy()
    max_rows = math.ceil(TASK_VALUES / num_columns)
    rows_per_task = min(math.ceil(sizes.sum() / core_count(rows)) or 1, max_rows)
    task_counts = np.ceil(
        sizes / min(max(rows_per_task, MIN_SPLIT_VALUES / num_columns), max_rows)
    ).astype(np.int64)
    return pa.table(
        {
            "_group": counted["_group"],
            "_first": (sizes.cumsum() - sizes) // rows_per_task,
            "_tasks": task_counts,
        }
    )


def repartition_balanced(
    rows: DataFrame, group: Column, keys: Sequence[str]
) -> DataFrame:
    """Shuffle rows into partitions of bounded size, combining small groups and splitting large ones by key.

    The input is counted first, so it should be materialized. One row per group is collected to the driver, which
    suits low-cardinality groups such as dates.
    """
    return shuffle_to_tasks(
        rows, group, keys, _allocate_tasks(rows, count_groups(rows, group, keys))
    ).drop(TASK_COLUMN)


def repartition_and_reduce(
    rows: DataFrame,
    group: Column,
    keys: Sequence[str],
    reduce_fn: Reduction,
    counted: pa.Table | None = None,
) -> DataFrame:
    """Repartition like ``repartition_balanced``, then reduce to one row per key. The keys must determine the group.

    If a hot key would overload a task, the rows are also pre-aggregated before repartitioning. Pass an existing
    ``count_groups`` result as ``counted`` to avoid recomputing it.
    """
    counted = count_groups(rows, group, keys) if counted is None else counted
    input_df = reduce_fn(rows, keys) if is_skewed(rows, counted) else rows
    partitioned_df = shuffle_to_tasks(
        input_df, group, keys, _allocate_tasks(rows, counted)
    )
    return reduce_fn(partitioned_df, [*keys, TASK_COLUMN]).drop(TASK_COLUMN)
