"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
    period: Column | None = None,
) -> DataFrame:
    """Add to each left row the value columns of the latest right row with the same key at or before its time.

    ``forward`` matches the earliest row at or after that time instead, and ``strict`` excludes exact time
    matches. Join keys and times must be non-null, and ``right`` must have at most one row per key and time.

    Both sides are unioned into one timeline per key, which avoids generating row pairs. If a key may have too
    many rows for one task, pass ``period``, a coarser bucket of ``time_col`` such as its hour. Each period then
    becomes its own window partition, with one summary row carried over from the periods scanned before it.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    right_records = right.select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_mark")
    )
    timeline = left.unionByName(right_records, allowMissingColumns=True)
    partition_cols = list(keys)
    if period is not None:
        timeline = timeline.withColumn("_period", period)
        partition_cols.append("_period")

    sort_order = F.desc if forward else F.asc
    is_left = F.col("_mark").isNull()
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(sort_order(time_col), is_left.desc() if strict else is_left.asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = timeline.withColumn(
        "_match", F.last("_mark", ignorenulls=True).over(running_window)
    ).where(is_left)

    if period is not None:
        prior_periods = (
            Window.partitionBy(*keys)
            .orderBy(sort_order("_period"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = (
            timeline.groupBy(*partition_cols)
            .agg((F.min if forward else F.max)("_mark").alias("_edge"))
            .select(
                *partition_cols,
                F.last("_edge", ignorenulls=True)
                .over(prior_periods)
                .alias("_inherited"),
            )
        )
        matched = matched.join(carryover, partition_cols).withColumn(
            "_match", F.coalesce("_match", "_inherited")
        )
    return matched.select(*left.columns, *(f"_match.{name}" for name in value_cols))
