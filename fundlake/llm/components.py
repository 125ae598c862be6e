"""Distributed connected components, computed in a logarithmic number of iterations.

Each iteration preserves connectivity and never increases the edge count (based on Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Each task contracts its local edges into stars rooted at their smallest
nodes. A node's other parents are then hooked to its smallest parent, and pointer jumping redirects every edge to
its grandparent. No step requires a node's edges to be colocated, so Spark can split a high-degree node across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.joins import lookup_join
from fundlake.runtime import materialize

EDGE_SCHEMA = "id bigint, parent bigint"

# Approximate number of edges a task buffers before contracting them.
MAX_EDGES_IN_MEMORY = 1_000_000


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node of its component within ``edges``."""
    nodes, endpoints = np.unique(
        [edges["id"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[parents]
    return pa.record_batch({"id": nodes[is_leaf], "parent": nodes[parents][is_leaf]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _find_inner_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that have a parent and degree > 1, with their smallest parent. Converged stars have none."""
    endpoints_df = edges_df.select(
        F.expr("stack(2, id, parent, parent, NULL) AS (node, above)")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("above").alias("above"), F.count("*").alias("degree")
    )
    return degrees_df.where("above IS NOT NULL AND degree > 1").drop("degree")


def _compress_paths(edges_df: DataFrame, inner_nodes_df: DataFrame) -> DataFrame:
    hooked_df = lookup_join(
        edges_df, inner_nodes_df.toDF("id", "above"), ["id"], "left"
    ).selectExpr(
        "if(above < parent, parent, id) AS id", "least(above, parent) AS parent"
    )
    grandparents_df = lookup_join(
        hooked_df, inner_nodes_df.toDF("parent", "above"), ["parent"], "left"
    )
    return grandparents_df.selectExpr("id", "coalesce(above, parent) AS parent")


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each node ``id`` with the smallest id in its ``component``, given edges as two integer columns.

    The smallest node of each component has no output row. Edges are undirected and may be duplicated.
    Self-loops and edges with a null endpoint are ignored.
    """
    endpoints = [F.col(name).cast("bigint") for name in pairs_df.columns]
    edges_df = pairs_df.select(
        F.greatest(*endpoints).alias("id"), F.least(*endpoints).alias("parent")
    ).where("id != parent")
    while True:
        edges_df = materialize(
            edges_df.hint("rebalance", "id").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        inner_nodes_df = materialize(_find_inner_nodes(edges_df))
        if inner_nodes_df.isEmpty():
            return edges_df.withColumnRenamed("parent", "component")
        edges_df = _compress_paths(edges_df, inner_nodes_df)
