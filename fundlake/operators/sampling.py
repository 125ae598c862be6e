"""Sampling without replacement for every member of a population."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.joins import lookup_join
from fundlake.operators.ranking import number_rows
from fundlake.runtime import materialize


def _sample_free_positions(
    count: Column, size: int, excluded: Column, draw: Callable[[Column], Column]
) -> Column:
    """Sample up to ``count`` distinct positions from 1 to ``size`` that are not in ``excluded``."""

    def append_sample(used_positions: Column, draw_index: Column) -> Column:
        free_rank = F.floor(draw(draw_index) * (size - F.size(used_positions))) + 1
        position = F.aggregate(
            F.sort_array(used_positions),
            free_rank,
            lambda acc, x: acc + (x <= acc).cast("int"),
        )
        return F.array_append(used_positions, position)

    num_draws = F.least(count, size - F.size(excluded))
    used_positions = F.aggregate(
        F.sequence(F.lit(1), num_draws), excluded, append_sample
    )
    return F.when(num_draws > 0, F.array_except(used_positions, excluded))


def sample_per_member(
    members_df: DataFrame,
    items_df: DataFrame,
    member: str,
    item: str,
    count: str,
    draw: Callable[[Column], Column],
    owned: DataFrame | None = None,
) -> DataFrame:
    """Sample ``count`` distinct items per member uniformly from ``items_df``, excluding items they own.

    Members with fewer eligible items get all of them. ``draw(draw_index)`` must return a uniform value in [0, 1) for
    the member's row and draw index. Items are numbered once and sampled by position, so the cost scales with the
    number of items sampled rather than with members times items.
    """
    numbered_df = materialize(
        number_rows(items_df.select(item).distinct(), [item]).drop("group_size")
    )
    eligible_df = members_df.where(F.col(count) > 0)
    excluded = F.array().cast("array<bigint>")
    if owned is not None:
        owned_positions_df = lookup_join(
            owned.select(member, item).join(eligible_df, member, "left_semi"),
            numbered_df,
            [item],
        )
        exclusions_df = owned_positions_df.groupBy(member).agg(
            F.collect_set("position").alias("_taken")
        )
        eligible_df = eligible_df.join(exclusions_df, member, "left")
        excluded = F.coalesce("_taken", excluded)
    sampled_position = F.explode(
        _sample_free_positions(F.col(count), numbered_df.count(), excluded, draw)
    ).alias("position")
    return lookup_join(
        eligible_df.select(*members_df.columns, sampled_position),
        numbered_df,
        ["position"],
    ).drop("position")
