"""Deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    deduplicated_df = df.groupBy(*keys).agg(agg_fn(F.struct(*sort_cols)).alias("_row"))
    return deduplicated_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns)
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` and then the remaining columns, with nulls first.

    Tie-breaking is independent of input order. Using an aggregation reduces each key to one row per task before the
    shuffle, however many duplicates it has, and lets Spark prune the aggregate from queries that only need the keys.
    """
    return _deduplicate_by_key(df, keys, order_by, F.max)


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` and then the remaining columns, with nulls first."""
    return _deduplicate_by_key(df, keys, order_by, F.min)
