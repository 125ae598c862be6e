"""Approximate nearest neighbour search by cosine similarity, using one vantage-point tree per shard.

Vectors are hash-partitioned by id, so shards stay balanced even with skewed or duplicate vectors. Queries run
against every shard in bounded-size blocks, and each shard-block pair emits at most ``k`` hits per query.

Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite value.
Duplicate ids are deduplicated by keeping the maximum valid vector. Only vectors of the same dimension are
compared. Other columns are ignored, and the result is empty if there are no queries or no candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.corpus import deduplicate_by_id
from fundlake.llm.vantage import VantageTree
from fundlake.operators.matrices import from_matrix, to_matrix
from fundlake.operators.ranking import top_k
from fundlake.runtime import materialize

# A tree has fewer internal nodes than vectors, so the row at position i also stores internal node i.
TREE_SCHEMA = "dims int, shard int, position bigint, id bigint, vector array<double>, vantage bigint, radius double"
HIT_SCHEMA = "query_id bigint, id bigint, score double"
HIT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)

# Query batch size per tree traversal, measured in total vector elements.
VALUES_PER_TRAVERSAL = 1 << 16


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.where(is_finite & F.exists("vector", lambda x: x != 0))
    return deduplicate_by_id(valid_vectors, "id", "vector").withColumn(
        "dims", F.size("vector")
    )


def _parts(
    vectors: DataFrame, values_per_partition: int, min_partitions: int = 1
) -> tuple[int, Column]:
    """Return the partition count for a target size in vector elements, and a column with each row's partition id."""
    num_partitions = max(
        math.ceil((vectors.agg(F.sum("dims")).first()[0] or 0) / values_per_partition),
        min_partitions,
    )
    return num_partitions, F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _build_tree_rows(shard: pa.Table, leaf_rows: int) -> pa.Table:
    tree = VantageTree.build(
        shard["id"].to_numpy(), to_matrix(shard["vector"]), leaf_rows
    )
    positions = np.arange(len(shard))
    columns = {
        "position": positions,
        "id": tree.ids,
        "vector": from_matrix(tree.vectors),
    }
    for name, values in {"vantage": tree.vantages, "radius": tree.radii}.items():
        columns[name] = pa.array(
            np.resize(values, len(shard)), mask=positions >= len(values)
        )
    return pa.table({"dims": shard["dims"], "shard": shard["shard"], **columns})


def _load_tree(tree_rows: pa.Table) -> VantageTree:
    tree_rows = tree_rows.sort_by("position")
    vantages, radii = (
        tree_rows[name].drop_null().to_numpy() for name in ("vantage", "radius")
    )
    return VantageTree(
        tree_rows["id"].to_numpy(), to_matrix(tree_rows["vector"]), vantages, radii
    )


def _search_shard(
    tree_rows: pa.Table, queries: pa.Table, k: int, relaxation: float, skip_own: bool
) -> pa.Table:
    if not len(tree_rows) or not len(queries):
        return HIT_ARROW_SCHEMA.empty_table()
    tree, results = _load_tree(tree_rows), []
    for batch in queries.to_batches(
        max(VALUES_PER_TRAVERSAL // tree.vectors.shape[1], 1)
    ):
        query_ids = batch["id"].to_numpy()
        hits = tree.search(
            to_matrix(batch["vector"]), query_ids if skip_own else None, k, relaxation
        )
        query_idx, rank = np.nonzero(np.isfinite(hits.scores))
        results.append(
            pa.table(
                [
                    query_ids[query_idx],
                    hits.ids[query_idx, rank],
                    hits.scores[query_idx, rank],
                ],
                schema=HIT_ARROW_SCHEMA,
            )
        )
    return pa.concat_tables(results)


@dataclass(frozen=True)
class VantageIndex:
    """An index of materialised vantage-point trees that can be reused across searches."""

    trees: DataFrame
    shards: int
    key: str
    vector: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        shard_numbers: int = 1 << 22,
        least_shards: int = 8,
        leaf_rows: int = 64,
    ) -> "VantageIndex":
        """Index all valid rows, in shards of up to roughly ``shard_numbers`` vector elements."""
        vectors = _select_valid_vectors(df, key, vector)
        num_shards, shard_id = _parts(vectors, shard_numbers, least_shards)
        grouped = vectors.withColumn("shard", shard_id).groupBy("dims", "shard")
        trees = grouped.applyInArrow(
            lambda shard: _build_tree_rows(shard, leaf_rows), TREE_SCHEMA
        )
        return cls(materialize(trees), num_shards, key, vector)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        relaxation: float = 1.5,
        skip_own: bool = True,
        block_numbers: int = 1 << 22,
    ) -> DataFrame:
        """Return the top ``k`` neighbours per query: ``query_id``, 1-based ``rank``, neighbour key and ``score``.

        Queries must have the indexed key and vector columns. Scores are exact cosine similarities, with ties broken
        by the smaller key. A ``relaxation`` of 1 gives exact search; higher values prune more, but no missed row is
        closer than the last hit by more than that factor. ``skip_own`` excludes self-matches by key.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and relaxation must be at least 1")
        valid_queries = _select_valid_vectors(queries, self.key, self.vector)
        num_blocks, block_id = _parts(valid_queries, block_numbers)
        group_keys = ("dims", "shard", "block")
        tree_groups = self.trees.withColumn(
            "block", _explode_partition_ids(num_blocks)
        ).groupBy(*group_keys)
        query_groups = (
            valid_queries.withColumn("block", block_id)
            .withColumn("shard", _explode_partition_ids(self.shards))
            .groupBy(*group_keys)
        )
        hits = tree_groups.cogroup(query_groups).applyInArrow(
            lambda tree_rows, query_block: _search_shard(
                tree_rows, query_block, k, relaxation, skip_own
            ),
            HIT_SCHEMA,
        )
        ranked = top_k(hits, ["query_id"], [F.desc("score"), "id"], k, "rank")
        return ranked.select("query_id", "rank", F.col("id").alias(self.key), "score")
