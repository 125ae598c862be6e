"""Exact top-k search by cosine similarity.

The query-item cross join is never materialized. Each task multiplies blocks of vectors and emits only the
candidates that can still make a query's top k, which Spark then merges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fundlake.operators.joins import lookup_join
from fundlake.operators.matrices import to_matrix, unit_rows
from fundlake.operators.ranking import top_k
from fundlake.runtime import materialize

SCORE_SCALE = 1e6
SCORES_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class SearchSpec:
    """Parameters for finding the ``k`` most similar items per ``query_id``, breaking ties by lowest ``item_id``.

    ``within`` is an equi-join key: only pairs that match on it are compared, and a query may have one row for
    each of several key values. ``differ_in`` excludes pairs that match on that column. ``one_per`` deduplicates
    hits by an item column, keeping the best item per value and breaking ties by lowest value.

    ``among`` is an alternative to ``one_per``. It names an integer item column for which each query lists the distinct
    values to search, so its vector is shuffled once rather than per value. These queries also need a ``least_score``.
    """

    query_id: str
    item_id: str
    k: int
    within: str | None = None
    differ_in: str | None = None
    one_per: str | None = None
    vector: str = "embedding"
    among: str | None = None

    @property
    def tie_order(self) -> list[str]:
        return [self.one_per, self.item_id] if self.one_per else [self.item_id]


@dataclass(frozen=True)
class Limits:
    """Row and byte thresholds for broadcasting queries, and target row counts for each side of a tile."""

    broadcast_rows: int = 8192
    broadcast_bytes: int = 64 << 20
    tile_queries: int = 8192
    tile_items: int = 32768

    @classmethod
    def for_vectors_of(cls, dimensions: int) -> "Limits":
        """Derive the broadcast row limit from the byte limit and a known vector dimension."""
        return cls(broadcast_rows=cls.broadcast_bytes // (8 * dimensions + 64))


DEFAULT_LIMITS = Limits()
NO_BROADCAST_LIMITS = Limits(broadcast_rows=0)


class _Scorer:
    """Scores a fixed set of queries against items, tracking each query's running top-k score threshold."""

    def __init__(self, queries: pa.Table, search: SearchSpec):
        self.queries = queries
        self.search = search
        self.directions = unit_rows(to_matrix(queries[search.vector]))
        self.floor = np.full((len(queries), 1), -SCORE_SCALE)

    def hits(self, items: pa.Table) -> pa.Table:
        block_size = max(SCORES_AT_ONCE // len(self.queries), self.search.k)
        return pa.concat_tables(
            self._block_hits(items.slice(i, block_size))
            for i in range(0, len(items), block_size)
        )

    def _block_hits(self, items: pa.Table) -> pa.Table:
        search, num_items = self.search, len(items)
        items = items.sort_by([(name, "descending") for name in search.tie_order])
        scores = np.rint(
            self.directions @ unit_rows(to_matrix(items[search.vector])).T * SCORE_SCALE
        )
        if search.differ_in:
            scores[self._equal_in(search.differ_in, items)] = -2 * SCORE_SCALE

        # Pack the score and tie-breaker into one integer-valued key, so top-k selection needs no sort.
        rank_keys = scores * num_items + np.arange(num_items)
        if search.one_per:
            rank_keys = np.maximum.reduceat(
                rank_keys, _run_starts(items[search.one_per]), axis=1
            )
        if rank_keys.shape[1] >= search.k:
            rank_keys = np.partition(rank_keys, -search.k, axis=1)[:, -search.k :]
            self.floor = np.maximum(self.floor, rank_keys[:, :1] // num_items)
        scores, item_indices = np.divmod(rank_keys, num_items)

        hit_mask = scores >= self.floor
        hits = items.drop_columns(search.vector).take(
            item_indices[hit_mask].astype(np.int64)
        )
        hits = hits.append_column(
            search.query_id, self.queries[search.query_id].take(hit_mask.nonzero()[0])
        )
        return hits.append_column("score", pa.array(scores[hit_mask] / SCORE_SCALE))

    def _equal_in(self, column: str, items: pa.Table) -> np.ndarray:
        values = pc.unique(items[column])
        query_codes, item_codes = (
            pc.index_in(side[column], values).fill_null(-1)
            for side in (self.queries, items)
        )
        return query_codes.to_numpy()[:, None] == item_codes.to_numpy()


def _run_starts(sorted_values: pa.ChunkedArray) -> np.ndarray:
    ends = pc.run_end_encode(sorted_values.combine_chunks()).run_ends.to_numpy()
    return np.concatenate([[0], ends[:-1]])


def _split_by_column(table: pa.Table, column: str | None) -> dict[object, pa.Table]:
    if len(table) == 0:
        return {}
    if column is None:
        return {None: table}
    table = table.sort_by(column)
    starts = _run_starts(table[column])
    return {
        table[column][start].as_py(): table[start:end]
        for start, end in zip(starts, [*starts[1:], len(table)])
    }


def _indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _find_top_hits(queries: pa.Table, items: pa.Table, search: SearchSpec) -> pa.Table:
    """Return each query's top ``k`` items across its ``among`` values, dropping hits below its ``least_score``."""
    items, num_items = items.sort_by([(search.item_id, "descending")]), len(items)
    query_vectors, item_vectors = (
        unit_rows(to_matrix(side[search.vector])) for side in (queries, items)
    )
    if search.differ_in:
        values = pc.unique(items[search.differ_in])
        query_codes, item_codes = (
            pc.index_in(side[search.differ_in], values).fill_null(-1)
            for side in (queries, items)
        )
        query_codes = query_codes.to_numpy()
        item_codes = item_codes.to_numpy()
    lists = queries[search.among].combine_chunks()
    query_indices = pc.list_parent_indices(lists).to_numpy()
    positions = _indices_by_value(lists.flatten().to_numpy())
    top_keys = np.full((len(queries), search.k), -np.inf)
    for value, columns in _indices_by_value(items[search.among].to_numpy()).items():
        matching_rows = query_indices[positions.get(value, [])]
        block_size = max(SCORES_AT_ONCE // len(columns), 1)
        for start in range(0, len(matching_rows), block_size):
            rows = matching_rows[start : start + block_size]
            rank_keys = (
                np.rint(query_vectors[rows] @ item_vectors[columns].T * SCORE_SCALE)
                * num_items
                + columns
            )
            if search.differ_in:
                rank_keys[query_codes[rows, None] == item_codes[columns]] = -np.inf
            top_keys[rows] = np.partition(
                np.hstack([top_keys[rows], rank_keys]), -search.k, axis=1
            )[:, -search.k :]

    hit_mask = (
        top_keys
        >= np.rint(queries["least_score"].to_numpy() * SCORE_SCALE)[:, None] * num_items
    )
    scores, item_indices = np.divmod(top_keys[hit_mask], num_items)
    hits = items.drop_columns(search.vector).take(item_indices.astype(np.int64))
    hits = hits.append_column(
        search.query_id, queries[search.query_id].take(hit_mask.nonzero()[0])
    )
    return hits.append_column("score", pa.array(scores / SCORE_SCALE))


def _collect_if_broadcastable(queries: DataFrame, limits: Limits) -> pa.Table | None:
    if limits.broadcast_rows == 0:
        return None
    head = queries.limit(limits.broadcast_rows + 1).toArrow()
    return (
        head
        if len(head) <= limits.broadcast_rows and head.nbytes <= limits.broadcast_bytes
        else None
    )


def _broadcast_search(
    queries: pa.Table, items: DataFrame, search: SearchSpec, schema: StructType
) -> DataFrame:
    broadcast_queries = items.sparkSession.sparkContext.broadcast(queries)
    if search.within:
        query_keys = items.sparkSession.createDataFrame(queries.select([search.within]))
        items = items.join(F.broadcast(query_keys), search.within, "left_semi").select(
            *items.columns
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_key = _split_by_column(broadcast_queries.value, search.within)
        get_scorer = cache(lambda key: _Scorer(queries_by_key[key], search))
        for batch in batches:
            for key, item_group in _split_by_column(
                pa.table(batch), search.within
            ).items():
                if key in queries_by_key:
                    yield from get_scorer(key).hits(
                        item_group
                    ).combine_chunks().to_batches()

    return items.mapInArrow(score_batches, schema)


def _tiled_search(
    queries: DataFrame,
    items: DataFrame,
    search: SearchSpec,
    schema: StructType,
    limits: Limits,
) -> DataFrame:
    join_keys = [search.within] if search.within else []
    queries = materialize(queries)
    items = materialize(items)
    sides = {
        "_query_shards": (queries, limits.tile_queries),
        "_item_shards": (items, limits.tile_items),
    }
    if join_keys:
        query_shard_counts, item_shard_counts = (
            side.groupBy(*join_keys).agg(F.ceil(F.count("*") / size).alias(name))
            for name, (side, size) in sides.items()
        )
        grid = materialize(query_shard_counts.join(item_shard_counts, join_keys))
        queries = lookup_join(queries, grid, join_keys)
        items = lookup_join(items, grid, join_keys)
    else:
        shard_counts = {
            name: F.lit(math.ceil(side.count() / size) or 1)
            for name, (side, size) in sides.items()
        }
        queries = queries.withColumns(shard_counts)
        items = items.withColumns(shard_counts)

    def hash_to_shard(key: str, count_column: str) -> Column:
        return F.pmod(F.xxhash64(key), count_column)

    def explode_shards(count_column: str) -> Column:
        return F.explode(F.expr(f"sequence(0L, {count_column} - 1L)"))

    tile = ["_query_shard", "_item_shard"]
    queries = queries.withColumn(
        tile[0], hash_to_shard(search.query_id, "_query_shards")
    )
    queries = queries.withColumn(tile[1], explode_shards("_item_shards")).drop(*sides)
    items = items.withColumn(tile[0], explode_shards("_query_shards"))
    items = items.withColumn(
        tile[1], hash_to_shard(search.item_id, "_item_shards")
    ).drop(*sides)

    def score_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        if len(tile_queries) == 0 or len(tile_items) == 0:
            return pa.table({})
        if search.among:
            return (
                _find_top_hits(tile_queries, tile_items, search)
                .select(schema.names)
                .combine_chunks()
            )
        return (
            _Scorer(tile_queries, search)
            .hits(tile_items)
            .select(schema.names)
            .combine_chunks()
        )

    return (
        queries.groupBy(*join_keys, *tile)
        .cogroup(items.groupBy(*join_keys, *tile))
        .applyInArrow(score_tile, schema)
    )


def find_most_similar(
    queries: DataFrame,
    items: DataFrame,
    search: SearchSpec,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row per query and hit: the query ID, ``hit_rank``, the item's non-vector columns and ``score``.

    Vectors must be non-zero and of equal dimension. Scores are rounded to 6 decimals before they are compared.
    Queries that fit the broadcast limits are broadcast to avoid shuffling the items. Otherwise both sides are
    partitioned into tiles of bounded size, which spreads a skewed ``within`` key across many tasks.
    """
    query_columns = [
        search.query_id,
        search.vector,
        *filter(None, (search.within, search.differ_in)),
    ]
    queries = queries.select(
        *query_columns, *([search.among, "least_score"] if search.among else [])
    )
    item_schema = items.drop(search.vector).schema
    schema = StructType(
        [
            *item_schema,
            queries.schema[search.query_id],
            StructField("score", DoubleType()),
        ]
    )
    schema = schema.toNullable()

    if (
        not search.among
        and (collected_queries := _collect_if_broadcastable(queries, limits))
        is not None
    ):
        hits = _broadcast_search(collected_queries, items, search, schema)
    else:
        hits = _tiled_search(queries, items, search, schema, limits)

    order = [F.desc("score"), *search.tie_order]
    if search.one_per:
        hits = top_k(hits, [search.query_id, search.one_per], order, 1, "hit_rank")
    ranked = top_k(hits, [search.query_id], order, search.k, "hit_rank")
    return ranked.select(search.query_id, "hit_rank", *item_schema.names, "score")
