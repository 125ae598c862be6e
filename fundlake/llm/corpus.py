"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.runtime import materialize

# Row limit for broadcasting a narrow per-document table. Broadcasting avoids shuffling the document text.
MAX_BROADCAST_IDS = 1_000_000

# The salts used by each group are tracked in a bitmask, which must fit in a single long.
NUM_SALTS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(rows: DataFrame, key: str, content_col: str) -> DataFrame:
    """Drop null ids and keep the row with the greatest content per id, breaking ties on the other columns.

    Duplicate ids are detected from the key column first, so only rows that share an id are compared in full.
    """
    keyed_df = rows.where(F.col(key).isNotNull())
    dup_ids = (
        keyed_df.groupBy(F.col(key).alias("id"))
        .count()
        .where("count > 1")
        .select(F.col("id").alias(key))
    )
    if dup_ids.isEmpty():
        return keyed_df
    dup_ids = broadcast_if_small(dup_ids)
    row = F.struct("*")
    dup_df = keyed_df.join(dup_ids, key, "left_semi").select(
        key, row, F.struct(content_col, F.to_json(row))
    )
    deduped_df = (
        dup_df.toDF("id", "row", "rank")
        .groupBy("id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return keyed_df.join(
        dup_ids, keyed_df[key] == dup_ids[key], "left_anti"
    ).unionByName(deduped_df)


def select_id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(
        F.col(key).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_IDS`` rows."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_IDS
        else materialized_df
    )


def exclude_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against the ``id`` column of ``ids``, preserving the input schema."""
    excluded_ids = broadcast_if_small(ids.select("id"))
    return rows.join(excluded_ids, rows[key] == excluded_ids["id"], "left_anti")


def find_duplicate_groups(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the rows with duplicate keys, adding the group size (``members``) and the given aggregates.

    Groups are partially aggregated before the shuffle. The result is joined back with a salt derived from ``id``,
    which spreads skewed groups across many tasks with little replication for small groups.
    """
    salted_df = rows.withColumn(
        "salt", F.pmod(F.xxhash64("id"), F.lit(NUM_SALTS)).cast("int")
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.bit_get("salts", salt) == 1,
    )
    groups_df = (
        salted_df.groupBy(*keys)
        .agg(
            F.count("*").alias("members"),
            F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
            *agg_exprs,
        )
        .where("members > 1")
        .withColumn("salt", F.explode(used_salts))
    )
    return (
        salted_df.drop("members", *aggregates)
        .join(groups_df, [*keys, "salt"])
        .drop("salt", "salts")
    )


def with_offsets(
    rows: DataFrame,
    amount: Column,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``, the running total of ``amount`` within each group, excluding the current row.

    Group keys must be non-null and the ordering must have no ties. Rows are range-partitioned evenly, so large
    groups span several partitions. Only the per-partition totals go through a group-wide window.
    """
    partitioned_df = materialize(
        rows.withColumn("_amount", amount)
        .repartitionByRange(*group_by, *order_by)
        .withColumns(
            {
                "_group": F.struct(F.lit(0).alias("_all"), *group_by),
                "_range": F.spark_partition_id(),
            }
        )
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("_amount").over(window) - F.col("_amount")

    start_offsets = (
        partitioned_df.groupBy("_group", "_range")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            "_group",
            "_range",
            sum_preceding(Window.partitionBy("_group").orderBy("_range")).alias(
                "_start"
            ),
        )
    )
    offset = F.col("_start") + sum_preceding(
        Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    return partitioned_df.join(start_offsets, ["_group", "_range"]).select(
        *rows.columns, offset.alias("offset")
    )
