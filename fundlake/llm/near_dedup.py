"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a bucket. Every pair in a bucket is resolved, regardless of bucket
size, without materialising all pairs:

1. Link documents with identical shingle sets up front, and bucket only one representative.
2. Verify each bucket member against the pivot, the bucket's most central member. This connects a cluster of near
   duplicates in linear time.
3. Only cross-component pairs remain relevant. Prune members that share too few shingles with other components
   to match, which eliminates documents that only have a passage in common.
4. Verify the remaining members outside a bucket's main component against the rest of the bucket, in bounded-size
   tiles that emit only links that merge components. This is the only step that can be quadratic.

Null and blank texts never match. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping
the maximum text. Other columns are ignored, and empty input yields an empty result.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.batches import Ragged, map_texts, to_struct_array, valid_text
from fundlake.llm.components import connected_components
from fundlake.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    find_duplicate_groups,
    exclude_ids,
)
from fundlake.llm.shingles import (
    compute_band_keys,
    compute_fast_sketches,
    hashed_shingles,
    numbered_shingles,
)
from fundlake.operators.matrices import from_matrix
from fundlake.runtime import materialize

# Approximate maximum number of shingles and documents on each side of a tile.
TILE_SHINGLES = 250_000
TILE_DOCUMENTS = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent`` / 100.

    A pair with similarity s shares no bucket with probability about ``(1 - s ** rows) ** bands``. With the defaults,
    this false negative rate is 1e-7 at the threshold and 3e-16 at 0.9.
    """

    width: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    seed: int = 42

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``size``, ``digest`` and LSH ``buckets`` (one per band) of each text's shingle set."""
        shingle_sets = hashed_shingles(texts, self.width)
        band_keys = compute_band_keys(
            compute_fast_sketches(shingle_sets, self.bands * self.rows, self.seed),
            self.bands,
        )
        digests = [
            hashlib.sha256(shingle_sets.row(i)).digest() for i in range(len(texts))
        ]
        return to_struct_array(
            size=shingle_sets.sizes,
            digest=pa.array(digests, pa.binary()),
            buckets=from_matrix(band_keys),
        )

    def reached(
        self, intersection_size: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


def _verify_pairs(
    left: pa.Array, right: pa.Array, likeness: SimilarityConfig
) -> pa.Array:
    shingle_sets = numbered_shingles(pa.concat_arrays([left, right]), likeness.width)
    num_pairs = len(left)
    overlaps = [
        len(
            np.intersect1d(
                shingle_sets.row(i), shingle_sets.row(num_pairs + i), assume_unique=True
            )
        )
        for i in range(num_pairs)
    ]
    return pa.array(
        likeness.reached(
            np.array(overlaps),
            shingle_sets.sizes[:num_pairs] + shingle_sets.sizes[num_pairs:],
        )
    )


def _find_tile_links(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Compare each probe document with the whole tile, and link each pair of components at most once."""
    shingle_sets = numbered_shingles(tile["text"].combine_chunks(), likeness.width)
    sizes = shingle_sets.sizes
    components = tile["component"].to_numpy().copy()
    in_probe = np.zeros(shingle_sets.values.max() + 1, bool)
    links = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        in_probe[shingle_sets.row(probe)] = True
        is_match = likeness.reached(
            shingle_sets.sum(in_probe[shingle_sets.values]), sizes + sizes[probe]
        )
        in_probe[shingle_sets.row(probe)] = False
        probe_component = components[probe]
        matched_components = np.unique(
            components[is_match & (components != probe_component)]
        )
        links += [(probe_component, component) for component in matched_components]
        components[np.isin(components, matched_components)] = probe_component
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["id", "component"]
    )


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return members of shared buckets with their ``pivot``, the member with the most collisions across all bands."""
    members = find_duplicate_groups(
        signatures.select("id", "size", F.explode("buckets").alias("bucket")),
        ["bucket"],
    )
    with_centrality = materialize(
        members.withColumn("reach", F.sum("members").over(Window.partitionBy("id")))
    )
    return materialize(
        find_duplicate_groups(
            with_centrality, ["bucket"], pivot=F.max(F.struct("reach", "id", "size"))
        )
    )


def _find_pivot_links(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    size = F.col("size")
    pivot_size = F.col("pivot.size")
    candidate_pairs = (
        members.where(likeness.reached(F.least(size, pivot_size), size + pivot_size))
        .select("id", F.col("pivot.id").alias("other"))
        .where("id != other")
        .distinct()
    )
    is_match = map_texts(
        partial(_verify_pairs, likeness=likeness), "boolean", "text", "other_text"
    )
    return (
        candidate_pairs.join(texts, "id")
        .join(texts.toDF("other", "other_text"), "other")
        .where(is_match)
        .select("id", "other")
    )


def _filter_unresolved_buckets(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the given per-bucket aggregates."""
    spans_components = F.min("component") != F.max("component")
    return find_duplicate_groups(
        members, ["bucket"], spans=spans_components, **aggregates
    ).where("spans")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components to match the smallest possible candidate."""

    def compute_shingle_lists(batch: pa.Array) -> pa.Array:
        hashes = hashed_shingles(batch, likeness.width)
        return Ragged(hashes.values.view(np.int64), hashes.offsets).to_lists()

    docs = texts.join(members.select("id", "component").distinct(), "id")
    shingle_sets = materialize(
        docs.withColumn(
            "set", map_texts(compute_shingle_lists, "array<bigint>", "text")
        ).drop("text")
    )
    shingles = shingle_sets.select("id", "component", F.explode("set").alias("bucket"))
    shared_counts = (
        _filter_unresolved_buckets(shingles)
        .groupBy("id")
        .agg(F.count("*").alias("shared"))
    )
    candidate_size = F.greatest("least_size", "shared")
    return members.join(shared_counts, "id").where(
        likeness.reached(F.col("shared"), F.col("size") + candidate_size)
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into a grid: members outside the main component by row, all members by column."""

    def count_partitions(sizes: Column) -> Column:
        return F.ceil(
            F.greatest(F.sum(sizes) / TILE_SHINGLES, F.count(sizes) / TILE_DOCUMENTS)
        )

    outside_main = F.col("component") != F.col("main")
    grid = _filter_unresolved_buckets(
        members,
        height=count_partitions(F.when(outside_main, F.col("size"))),
        breadth=count_partitions(F.col("size")),
    )
    num_rows = F.col("height")
    num_columns = F.col("breadth")
    row = F.pmod(F.xxhash64("id"), num_rows)
    column = F.pmod(F.xxhash64("id"), num_columns)
    column_tiles = F.sequence(
        column, column + (num_rows - 1) * num_columns, num_columns
    )
    row_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    tiled = grid.withColumn(
        "tile",
        F.explode(
            F.when(outside_main, F.array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    is_probe = outside_main & (F.floor(F.col("tile") / num_columns) == row)
    return tiled.select("bucket", "tile", "id", "component", is_probe.alias("probes"))


def _find_components(
    texts: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return shingle set ``size`` per document, and ``component`` labels for all but each component's minimum id."""
    signature = map_texts(
        likeness.describe, "size bigint, digest binary, buckets array<bigint>", "text"
    )
    signatures = materialize(
        texts.select("id", signature.alias("set")).select("id", "set.*")
    )
    non_empty = signatures.where("size > 0")
    digest_groups = find_duplicate_groups(
        non_empty.select("id", "digest"), ["digest"], other=F.min("id")
    )
    exact_links = materialize(digest_groups.where("id != other").select("id", "other"))

    members = _get_bucket_members(exclude_ids(non_empty, "id", exact_links))
    candidate_ids = broadcast_if_small(members.select("id").distinct())
    candidates = materialize(
        texts.join(candidate_ids, "id", "left_semi").withColumn(
            "text", valid_text("text")
        )
    )
    components = connected_components(
        exact_links.union(_find_pivot_links(members, candidates, likeness))
    )

    non_pivots = members.where("members > 2 AND id != pivot.id").join(
        components, "id", "left"
    )
    non_pivots = non_pivots.select(
        "bucket",
        "id",
        "size",
        "reach",
        F.coalesce("component", "id").alias("component"),
    )
    main_component = F.max(F.struct("reach", "component"))["component"]
    unresolved = materialize(
        _filter_unresolved_buckets(
            non_pivots, main=main_component, least_size=F.min("size")
        )
    )
    if not unresolved.isEmpty():
        tiles = _assign_tiles(
            materialize(_prune_candidates(unresolved, candidates, likeness))
        ).join(candidates, "id")
        links = materialize(
            tiles.groupBy("bucket", "tile").applyInArrow(
                lambda tile: _find_tile_links(tile, likeness), components.schema
            )
        )
        if not links.isEmpty():
            components = connected_components(components.union(links))
    return signatures.select("id", "size"), components


def near_duplicate_components(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's key, ``n_shingles``, ``component_id`` (minimum key in its component) and ``kept`` flag."""
    sizes, components = _find_components(
        select_id_and_text(
            deduplicate_by_id(docs.select(key, text), key, text), key, text
        ),
        likeness,
    )
    return sizes.join(components, "id", "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the document with the minimum key in each connected component, preserving all columns."""
    docs = deduplicate_by_id(docs, key, text)
    _, components = _find_components(select_id_and_text(docs, key, text), likeness)
    return exclude_ids(docs, key, components)
