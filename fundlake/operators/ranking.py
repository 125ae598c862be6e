"""Ranks and order statistics that avoid shuffling a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.joins import lookup_join
from fundlake.runtime import materialize


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles only ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, position).where(F.col(rank_col) <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``group_size``. ``order_by`` must have no ties.

    Rows are range-partitioned evenly, which splits large groups, and numbered within each partition.
    Only the per-partition counts go through a window, to compute each partition's offset.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                # Use a struct so that the join below still matches when the group columns are null or absent.
                "_group": F.struct(F.lit(0).alias("_all"), *group_cols),
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    rows_before = F.sum("rows").over(group_window.orderBy("_range")) - F.col("rows")
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(F.count("*").alias("rows"), F.min("_serial").alias("first"))
        .select(
            "_group",
            "_range",
            (rows_before + 1 - F.col("first")).alias("_offset"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    position = (F.col("_serial") + F.col("_offset")).alias("position")
    return partitioned_df.join(offsets_df, ["_group", "_range"]).select(
        *df.columns, position, "group_size"
    )


def exact_quantile(value_col: str, quantile: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of ``number_rows`` output ordered by ``value_col``."""
    distance = F.abs(F.col("position") - 1 - quantile * (F.col("group_size") - 1))
    return F.sum(F.when(distance < 1, F.col(value_col) * (1 - distance)))


def top_k_unowned(
    members_df: DataFrame,
    owned_df: DataFrame,
    ranking_df: DataFrame,
    member_col: str,
    item_col: str,
    k: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """For each member, return the top ``k`` items in their group's ranking that they do not own.

    ``members_df`` and ``owned_df`` must both contain ``group_cols``, and ``ranking_df`` must come from ``number_rows``.
    A member who owns ``h`` items needs only the first ``h + k`` positions, so the unowned positions are derived from
    the owned ones and looked up, which avoids joining members to the whole ranking. The result has the member,
    the ranking's columns and a 1-based ``pick``.
    """
    ranking_df = materialize(ranking_df)
    owned_positions_df = lookup_join(
        owned_df, ranking_df, [*group_cols, item_col]
    ).select(member_col, *group_cols, "position")
    exclusions_df = (
        members_df.select(member_col, *group_cols)
        .unionByName(owned_positions_df, allowMissingColumns=True)
        .groupBy(member_col, *group_cols)
        .agg(F.collect_list("position").alias("taken"))
    )
    candidate_positions = F.sequence(
        F.lit(1).cast("bigint"), F.size("taken").cast("bigint") + k
    )
    unowned_positions = F.slice(F.array_except(candidate_positions, "taken"), 1, k)
    selected_df = exclusions_df.select(
        member_col,
        *group_cols,
        F.posexplode(unowned_positions).alias("pick", "position")
    )
    return lookup_join(selected_df, ranking_df, [*group_cols, "position"]).withColumn(
        "pick", F.col("pick") + 1
    )
