"""Top-k item co-occurrence, measured by the number of shared members.

The counts are the sparse product of the member-by-item matrix with its transpose. The product is split into tiles
of roughly equal cost, each pairing a band of items with a block of partners. A member contributes one item list and
one partner list to each relevant tile. Each tile is aggregated within a task, which emits only the top partners
per item.

Two kinds of skew are handled specially, and the result stays exact in both cases:

- An item that is too expensive for one band is salted by member across several bands. All of its partial counts are
  emitted for Spark to sum.
- A heavy member, one with very many items, would have quadratic cost. However, items with the same set of heavy
  members get equal counts from them, so only the first few can reach the top k on those counts alone. Heavy members
  list only those items as partners, and a bitmask adds their contribution to pairs generated by other members.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.lookup import lookup
from fundlake.operators.balancing import core_count
from fundlake.operators.joins import lookup_join
from fundlake.operators.ranking import top_k
from fundlake.runtime import materialize

# Targets for additions per tile, tiles per task, and the maximum length of a partner list.
TILE_WORK = 2_000_000
TILES_PER_TASK = 32
BLOCK_ITEMS = 4096

# Heavy members are the largest members with more items than a block. Any beyond this limit are tiled normally.
MAX_HEAVY_MEMBERS = 63


def _count_member_degrees(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("member").agg(F.count("*").alias("degree"))


def _mark_heavy_members(pairs_df: DataFrame, k: int, block_items: int) -> DataFrame:
    """Add the columns used to handle heavy members.

    ``lists`` indicates whether the member lists the item as a partner. ``giants`` is a bitmask of the item's heavy
    members, and ``silent`` is a bitmask of those that do not list it.
    """
    heavy_members = (
        _count_member_degrees(pairs_df)
        .where(F.col("degree") > block_items)
        .orderBy(F.desc("degree"))
        .take(MAX_HEAVY_MEMBERS)
    )
    if not heavy_members:
        return pairs_df.selectExpr("*", "true AS lists", "0L AS giants", "0L AS silent")
    member_bits = {row.member: 1 << i for i, row in enumerate(heavy_members)}
    pairs_df = pairs_df.withColumn(
        "bit", lookup("member", member_bits, 0).cast("bigint")
    )
    masks_df = (
        pairs_df.where("bit != 0").groupBy("item").agg(F.bit_or("bit").alias("giants"))
    )
    top_items_df = top_k(masks_df, ["giants"], ["item"], k + 1, "place").select(
        "item", "place"
    )
    flags_df = masks_df.join(top_items_df, "item", "left").selectExpr(
        "item", "giants", "if(place IS NULL, giants, 0) AS silent"
    )
    marked_df = lookup_join(pairs_df, flags_df, ["item"], "left").fillna(
        0, ["giants", "silent"]
    )
    return materialize(
        marked_df.selectExpr(
            "member", "item", "(bit & silent) = 0 AS lists", "giants", "silent"
        )
    )


def _compute_item_loads(marked_df: DataFrame) -> DataFrame:
    """Return each item's member count and its members' total (``work``) and maximum partner list length."""
    return (
        marked_df.join(_count_member_degrees(marked_df.where("lists")), "member")
        .groupBy("item")
        .agg(
            F.count("*").alias("member_cnt"),
            F.sum("degree").alias("work"),
            F.max("degree").alias("degree"),
        )
    )


def _assign_tiles(
    marked_df: DataFrame, loads_df: DataFrame, block_items: int, tile_work: int
) -> DataFrame:
    """Return one row per member and tile (``band``, ``block``), with the member's ``items`` and ``partners`` in it."""
    totals = loads_df.selectExpr("sum(work)", "sum(member_cnt)", "max(degree)").first()
    total_work, pair_cnt, max_degree = (total or 1 for total in totals)
    num_blocks = math.ceil(max_degree / block_items)
    num_bands = max(
        math.ceil(max(total_work / num_blocks, pair_cnt) / tile_work),
        core_count(marked_df),
    )

    # A block with a partner common to all members costs one addition per member, regardless of the block count.
    salt_counts_df = loads_df.selectExpr(
        "item",
        f"ceil(greatest(work / {num_blocks}, member_cnt) / {tile_work}) AS shares",
    )
    items_df = (
        lookup_join(marked_df, salt_counts_df, ["item"])
        .groupBy(
            "member",
            F.expr(
                f"pmod(xxhash64(item, pmod(xxhash64(member), shares)), {num_bands}) AS band"
            ),
        )
        .agg(F.collect_list(F.struct("item", "giants", "shares")).alias("items"))
    )
    partners_df = (
        marked_df.where("lists")
        .groupBy("member", F.expr(f"pmod(xxhash64(item), {num_blocks}) AS block"))
        .agg(F.collect_list(F.struct("item", "silent")).alias("partners"))
    )
    num_partitions = max(
        num_bands * num_blocks // TILES_PER_TASK, core_count(marked_df)
    )
    return (
        items_df.join(partners_df, "member")
        .drop("member")
        .repartition(num_partitions, "band", "block")
    )


def _top_partners_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return each item's top partners in a tile. Items are indexed in sorted order, so a stable sort breaks ties."""
    items = tile["items"].combine_chunks()
    partners = tile["partners"].combine_chunks()
    flat_items = items.flatten()
    flat_partners = partners.values
    item_ids = pc.unique(
        pa.chunked_array([flat_items.field("item"), flat_partners.field("item")])
    ).sort()
    item_idx, partner_idx = (
        pc.index_in(side.field("item"), item_ids).to_numpy()
        for side in (flat_items, flat_partners)
    )
    heavy_masks, salt_counts, unlisted_masks = np.zeros((3, len(item_ids)), np.int64)
    heavy_masks[item_idx], salt_counts[item_idx] = flat_items.field(
        "giants"
    ), flat_items.field("shares")
    unlisted_masks[partner_idx] = flat_partners.field("silent")

    partner_lists = pa.ListArray.from_arrays(partners.offsets, partner_idx).take(
        items.value_parent_indices()
    )
    pair_keys = (
        np.repeat(
            item_idx.astype(np.int64) * len(item_ids), partner_lists.value_lengths()
        )
        + partner_lists.flatten().to_numpy()
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    rows, columns = np.divmod(pair_keys, len(item_ids))
    unlisted_counts = np.bitwise_count(
        heavy_masks[rows] & unlisted_masks[columns]
    ).astype(np.int64)

    sort_order = np.lexsort(
        (np.where(rows == columns, 0, -counts - unlisted_counts), rows)
    )
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    selected = sort_order[
        ((rank < k) | (salt_counts[rows] > 1)) & (rows != columns[sort_order])
    ]
    pairs = {
        "item": item_ids.take(rows[selected]),
        "partner": item_ids.take(columns[selected]),
    }
    return pa.table(
        pairs | {"counted": counts[selected], "uncounted": unlisted_counts[selected]}
    )


def top_cooccurring_items(
    memberships_df: DataFrame,
    member_col: str,
    item_col: str,
    k: int,
    block_items: int = BLOCK_ITEMS,
    tile_work: int = TILE_WORK,
) -> DataFrame:
    """Return each item's exact top ``k`` partners by shared member count, breaking ties by ascending partner.

    ``memberships_df`` must contain distinct pairs and is scanned several times. The result has the item, its
    ``member_cnt``, ``partner_rank``, ``partner``, ``partner_member_cnt`` and ``shared_cnt``.
    """

    def aggregate_tile(tile: pa.Table) -> pa.Table:
        return _top_partners_in_tile(tile, k)

    marked_df = _mark_heavy_members(
        memberships_df.select(member_col, item_col).toDF("member", "item"),
        k,
        block_items,
    )
    loads_df = materialize(_compute_item_loads(marked_df))
    item_type = marked_df.schema["item"].dataType.simpleString()
    pair_counts_df = (
        _assign_tiles(marked_df, loads_df, block_items, tile_work)
        .groupBy("band", "block")
        .applyInArrow(
            aggregate_tile,
            f"item {item_type}, partner {item_type}, counted bigint, uncounted bigint",
        )
        .groupBy("item", "partner")
        .agg(F.expr("sum(counted) + max(uncounted) AS shared_cnt"))
    )
    member_counts_df = loads_df.select("item", "member_cnt")
    return (
        top_k(
            pair_counts_df,
            ["item"],
            [F.desc("shared_cnt"), "partner"],
            k,
            "partner_rank",
        )
        .join(member_counts_df, "item")
        .transform(
            lookup_join,
            member_counts_df.toDF("partner", "partner_member_cnt"),
            ["partner"],
        )
        .select(
            F.col("item").alias(item_col),
            "member_cnt",
            "partner_rank",
            "partner",
            "partner_member_cnt",
            "shared_cnt",
        )
    )
