"""Joins on skewed keys, such as the code of a very widely held fund."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.balancing import estimate_size_bytes, has_at_most_rows
from fundlake.runtime import materialize

# A lookup is materialized and measured if the optimiser's estimate exceeds the first limit, and broadcast only if it
# is within the other two. The row count is always checked, as a few compressed megabytes can hold millions of rows.
ESTIMATED_BROADCAST_BYTES = 8 << 20
MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_ROWS = 1_000_000

# Salting targets at most 1/SALT_SHARES of the rows per salted key, so fewer than SALT_SHARES keys can need it.
SALT_SHARES = 50_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-resistant inner or left join to a lookup table with one or a few rows per key.

    A small lookup is broadcast to avoid a shuffle. A potentially large one is materialized and measured first.
    If it is too large to broadcast, hot keys are salted to spread their rows across tasks.
    """
    if estimate_size_bytes(lookup) > ESTIMATED_BROADCAST_BYTES:
        lookup = materialize(lookup)
    if estimate_size_bytes(lookup) > MAX_BROADCAST_BYTES or not has_at_most_rows(
        lookup, MAX_BROADCAST_ROWS
    ):
        return _salted_join(rows, lookup, list(keys), how)
    return rows.join(F.broadcast(lookup), list(keys), how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Salt each join key in proportion to its row count, replicating its lookup rows once per salt.

    Rows with a null key never match, so they can take any salt. If the lookup's size per partition is within the
    broadcast limits, a shuffle hash join is used to avoid a sort.
    """
    key_counts_df = materialize(rows.groupBy(*keys).agg(F.count("*").alias("_rows")))
    row_fraction = F.col("_rows") / key_counts_df.agg(F.sum("_rows")).first()[0]
    hot_keys_df = F.broadcast(
        key_counts_df.select(
            *keys, F.ceil(row_fraction * SALT_SHARES).alias("_salts")
        ).where("_salts > 1")
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    # Spark cannot hash maps, so cast any column that contains one to a string.
    hash_cols = (
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in rows.dtypes
    )
    salt = F.pmod(
        F.xxhash64(*hash_cols), F.when(has_null_key, SALT_SHARES).otherwise(num_salts)
    )
    salted_df = rows.join(hot_keys_df, keys, "left").withColumn("_salt", salt)
    replicated_df = lookup.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if estimate_size_bytes(
        lookup
    ) <= num_partitions * MAX_BROADCAST_BYTES and has_at_most_rows(
        lookup, num_partitions * MAX_BROADCAST_ROWS
    ):
        replicated_df = replicated_df.hint("shuffle_hash")
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
