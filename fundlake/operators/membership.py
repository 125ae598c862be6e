"""Semi joins and anti joins against very large key sets. Keys must not be null."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.balancing import core_count

# Approximate maximum number of keys in a task's hash table, since a hash join cannot spill.
TASK_KEYS = 500_000

# Maximum number of 64-bit words in the broadcast Bloom filter, regardless of the number of keys.
SCREEN_WORDS = 1 << 19


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` with a single-hash Bloom filter of the ``wanted`` keys, without shuffling ``rows``.

    All matching rows are kept, along with false positives whose key hashes to the same bit.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SCREEN_WORDS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter_df = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bloom_filter_df), might_match, "left_semi")


def estimate_false_positive_rate(key_count: int) -> float:
    """Return an approximate upper bound on the Bloom filter's false positive rate for ``key_count`` keys."""
    return min(key_count / (64 * SCREEN_WORDS), 1)


def semi_join_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose key is in ``wanted``. Most other rows are filtered out before the shuffle."""
    return (
        prefilter_by_keys(rows, wanted, keys)
        .join(wanted.hint("merge"), list(keys), "left_semi")
        .select(*rows.columns)
    )


def anti_join_keys(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Return exactly the rows whose key is not in ``existing_df``, without sorting either side.

    ``key_count`` is the approximate number of keys in ``existing_df``, which are expected to be distinct.
    """
    existing_df, num_partitions = existing_df.select(*keys), math.ceil(
        key_count / TASK_KEYS
    )
    default_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions > min(default_partitions, core_count(rows)):
        # Spark would override a partition count below the default, then coalesce partitions by compressed size.
        rows, existing_df = (
            side.repartition(max(num_partitions, default_partitions), *keys)
            for side in (rows, existing_df)
        )
    return rows.join(existing_df.hint("shuffle_hash"), list(keys), "left_anti").select(
        *rows.columns
    )
