"""Partitioning by owner, so that one shuffle serves every per-owner window and aggregation."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.balancing import core_count, has_at_most_rows
from fundlake.operators.joins import MAX_BROADCAST_ROWS, lookup_join

# Target maximum number of rows per task, since each task sorts and aggregates at the same time.
TASK_ROWS = 250_000

# Rows are counted in this many hash buckets by owner to detect skewed owners.
OWNER_BUCKETS = 1024


class OwnerSplit(NamedTuple):
    """All ``rows`` for a subset of owners, their count, and the partition ``keys`` that distribute them evenly."""

    rows: DataFrame
    size: int
    keys: Sequence[str]

    def gathered_with(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Join the rows to a materialized lookup table and partition them by this split's keys.

        A broadcast join runs after repartitioning to keep the lookup columns out of the shuffle. Any other join
        shuffles the rows itself, so it runs first.
        """
        num_partitions = max(math.ceil(self.size / TASK_ROWS), core_count(self.rows))
        if has_at_most_rows(lookup_df, MAX_BROADCAST_ROWS):
            return lookup_join(
                self.rows.repartition(num_partitions, *self.keys), lookup_df, on
            )
        return lookup_join(self.rows, lookup_df, on).repartition(
            num_partitions, *self.keys
        )


def split_by_owner_skew(rows: DataFrame, owner: str, item: str) -> list[OwnerSplit]:
    """Return one split of materialized rows keyed by owner, plus a second if any owners are too large for a task.

    Skewed owners, and the few that share a hash bucket with them, are keyed by both owner and item.
    """
    bucket = F.pmod(F.xxhash64(owner), F.lit(OWNER_BUCKETS))
    sizes = dict(rows.groupBy(bucket).count().collect())
    total = sum(sizes.values())
    skewed_buckets = {
        bucket_id: size
        for bucket_id, size in sizes.items()
        if size - total / OWNER_BUCKETS > TASK_ROWS
    }
    if not skewed_buckets:
        return [OwnerSplit(rows, total, [owner])]
    is_skewed = bucket.isin(list(skewed_buckets))
    skewed_count = sum(skewed_buckets.values())
    return [
        OwnerSplit(rows.where(~is_skewed), total - skewed_count, [owner]),
        OwnerSplit(rows.where(is_skewed), skewed_count, [owner, item]),
    ]
