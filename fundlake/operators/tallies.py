"""Reusable row counts, computed from stored data or observed during a write.

The counts have one record per value of a string key column: ``rows`` is the number of rows with no null key, and
``fullest`` is the approximate size of their largest hash bucket. They can replace the scan done by ``count_groups``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.dealing import NUM_COUNT_BUCKETS
from fundlake.runtime import literal_rows

# Maximum distinct values that can be counted during a write. Higher cardinalities need a separate scan.
MAX_OBSERVED_VALUES = 10_000

# Spark's sketch is exact until it tracks this many values. Beyond that, the rows it omits outweigh any overcount
# in the top tenth that it reports, so counts that sum to the total row count are exact.
MAX_TRACKED_VALUES = 10 * MAX_OBSERVED_VALUES


def _with_hash_bucket(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys_not_null = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    return rows.withColumn(
        "_bucket",
        F.when(keys_not_null, F.pmod(F.xxhash64(*keys), F.lit(NUM_COUNT_BUCKETS))),
    )


def compute_row_counts(rows: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute the row count and largest hash bucket size per ``column`` value from stored rows."""
    bucket_counts = (
        _with_hash_bucket(rows.dropna(subset=list(keys)), keys)
        .groupBy(column, "_bucket")
        .count()
    )
    return bucket_counts.groupBy(column).agg(
        F.sum("count").alias("rows"), F.max("count").alias("fullest")
    )


def observe_row_counts(
    rows: DataFrame, observation: Observation, column: str, keys: Sequence[str]
) -> DataFrame:
    """Attach ``observation`` so that writing the unchanged rows collects metrics for ``get_observed_row_counts``."""
    bucketed = _with_hash_bucket(rows, keys).withColumn(
        "_value", F.when(F.col("_bucket").isNotNull(), F.col(column))
    )
    return bucketed.observe(
        observation,
        F.count("_value").alias("rows"),
        F.expr(
            f"approx_top_k(_value, {MAX_OBSERVED_VALUES}, {MAX_TRACKED_VALUES}) AS by_value"
        ),
        F.expr(
            f"approx_top_k(_bucket, {NUM_COUNT_BUCKETS}, {MAX_TRACKED_VALUES}) AS by_bucket"
        ),
    ).drop("_bucket", "_value")


def get_observed_row_counts(
    spark: SparkSession, observation: Observation, column: str
) -> DataFrame | None:
    """Return the row counts of a completed write, or None if the cardinality is too high for exact counts."""
    metrics = observation.get
    value_counts, bucket_counts = (
        {item: count for item, count in metrics[name] if item is not None}
        for name in ("by_value", "by_bucket")
    )
    if sum(value_counts.values()) != metrics["rows"]:
        return None
    # Buckets are counted across all values, so a hot key could belong to any value with enough rows.
    excess_rows = (
        max(bucket_counts.values(), default=0) - metrics["rows"] // NUM_COUNT_BUCKETS
    )
    records = [
        {
            column: value,
            "rows": rows,
            "fullest": min(rows // NUM_COUNT_BUCKETS + excess_rows, rows),
        }
        for value, rows in value_counts.items()
    ]
    return literal_rows(spark, records, f"{column} string, rows bigint, fullest bigint")


def sum_counts_by_group(row_counts: DataFrame, group: Column) -> pa.Table:
    """Roll up row counts into the ``count_groups`` format, with a lower bound on the column ``group`` derives from.

    The bound is truncated at the first character that is not printable ASCII, so malformed strings can be collected.
    """
    column = row_counts.columns[0]
    sums = (F.sum(name).alias(name) for name in ("rows", "fullest"))
    lower_bound = F.min(F.regexp_extract(column, "^[ -~]*", 0)).alias(column)
    return (
        row_counts.coalesce(1)
        .groupBy(group.alias("_group"))
        .agg(*sums, lower_bound)
        .toArrow()
    )


def filter_to_groups(
    rows: DataFrame, group: Column, keys: Sequence[str], counted: pa.Table
) -> DataFrame:
    """Filter rows to the groups listed in ``counted``.

    A filter on a derived group cannot be pushed down. The bound from ``sum_counts_by_group`` can, skipping lower pages.
    """
    for key in set(keys).intersection(counted.column_names):
        rows = rows.where(F.col(key) >= min(counted[key].to_pylist(), default=""))
    return rows.where(group.isin(counted["_group"].to_pylist()))
