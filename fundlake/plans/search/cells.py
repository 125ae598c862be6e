"""Inverted-file (IVF) search: vectors are assigned to k-means cells, and a query probes as many cells as needed.

Scores are always exact cosine similarities. ``effort`` only sets the initial probe count: enough cells to hold
``effort * sqrt(total chunks)`` chunks. ``CellIndex`` then probes every cell that cannot be pruned by its radius, so
its hits are exact. An appendable index has no radii; ``search_cells`` adds probes based on measured recall instead.
"""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.vectors import euclidean_distance, mean_vector, unit_vector
from fundlake.operators.balancing import has_at_most_rows
from fundlake.operators.clustering import fit_centres
from fundlake.operators.codebook import (
    REGIONS_PROBED,
    CellMap,
    Codebook,
    with_nearest_centres,
)
from fundlake.operators.joins import lookup_join
from fundlake.operators.ranking import top_k
from fundlake.operators.similarity import (
    NO_BROADCAST_LIMITS,
    SCORE_SCALE,
    Limits,
    SearchSpec,
    find_most_similar,
)
from fundlake.plans.documents.store import DOCUMENT_LAYER
from fundlake.plans.search.retrieval import (
    TOP_K,
    top_k_chunks,
    load_chunks,
    load_questions,
)
from fundlake.runtime import materialize, removing_steps
from fundlake.sources.catalog import Namespace
from fundlake.sources.tables import Partitioning, Table

SEED = 42

# Questions are farther from their nearest neighbours than chunks are, and they need higher recall.
QUESTION_EFFORT = 12
RELATED_EFFORT = 7

# Probe counts grow until recall on the calibration sample exceeds MIN_RECALL by STANDARD_ERRORS standard errors.
MIN_RECALL = 0.9
STANDARD_ERRORS = 3
CALIBRATION_QUESTIONS = 64
PROBE_GROWTH_FACTOR = 1.5

# Each probe transfers a copy of the query vector, so a query needing more than this fraction of cells uses a full scan.
FULL_SCAN_THRESHOLD = 0.1

BY_REGION = Partitioning("region_id")

# Reads the index members in the given regions, or in all regions if passed None.
MemberReader = Callable[[Collection | None], DataFrame]


def store_with_codebook(table: Table, df: DataFrame, codebook: Codebook) -> None:
    """Overwrite a table with rows assigned to a codebook's cells, swapping rows and centroids atomically."""
    table.overwrite(
        df, {"regions": codebook.regions.coalesce(1), "cells": codebook.cells}
    )


def load_codebook(table: Table) -> Codebook | None:
    """Load the codebook stored with a table, or return None if there is none."""
    regions = table.attachment("regions")
    return None if regions is None else Codebook(regions, table.attachment("cells"))


def _count_comparisons(probes: DataFrame, members: DataFrame, key: str) -> DataFrame:
    cell_sizes = lookup_join(probes, members.groupBy("cell_id").count(), ["cell_id"])
    return cell_sizes.groupBy(key).agg(F.sum("count").alias("compared_cnt"))


def _read_probed_regions(read_members: MemberReader, probes: DataFrame) -> DataFrame:
    return read_members(
        [row.region_id for row in probes.select("region_id").distinct().collect()]
    )


def _brute_force_hits(
    queries: DataFrame, members: DataFrame, spec: SearchSpec
) -> DataFrame:
    hits = find_most_similar(
        queries,
        members.select("chunk_id", "embedding", *filter(None, [spec.differ_in])),
        spec,
    )
    return hits.withColumn("compared_cnt", F.lit(members.count()).cast("bigint"))


def _hits_in_cells(
    queries: DataFrame,
    probes: DataFrame,
    members: DataFrame,
    spec: SearchSpec,
    limits: Limits,
) -> DataFrame:
    key = spec.query_id
    vectors = members.select(
        "chunk_id", "cell_id", "embedding", *filter(None, [spec.differ_in])
    )
    hits = find_most_similar(
        probes.join(queries, key), vectors, replace(spec, within="cell_id"), limits
    )
    return hits.drop("cell_id").join(_count_comparisons(probes, members, key), key)


def _exact_hits_by_region(
    queries: DataFrame,
    cell_map: CellMap,
    members: DataFrame,
    spec: SearchSpec,
    probe_cnt: int,
) -> DataFrame:
    """Run exact search for a large query batch, sending one query copy per region and scanning no cell twice."""
    key = spec.query_id
    region_spec = replace(spec, within="region_id", among="cell_no")
    columns = [
        "chunk_id",
        "region_id",
        "cell_no",
        "embedding",
        *filter(None, [spec.differ_in]),
    ]
    members = members.join(F.broadcast(cell_map.numbers), "cell_id").select(*columns)
    probes = materialize(cell_map.nearest(queries, probe_cnt, spec.differ_in))
    hits = materialize(
        find_most_similar(
            probes.withColumn("least_score", F.lit(-1.0)), members, region_spec
        )
    )

    kth_scores = hits.where(F.col("hit_rank") == spec.k).select(
        key, F.col("score").alias("least_score")
    )
    range_queries = (
        probes.drop("region_id")
        .withColumnRenamed("cell_no", "seen")
        .join(kth_scores, key, "left")
    )
    range_queries = range_queries.fillna({"least_score": -1.0}).withColumn(
        "reach", _search_radius("least_score")
    )
    extra_probes = materialize(cell_map.within_reach(range_queries))
    all_hits = hits.unionByName(find_most_similar(extra_probes, members, region_spec))
    top_hits = top_k(all_hits, [key], [F.desc("score"), "chunk_id"], spec.k, "hit_rank")
    comparison_counts = cell_map.compared(
        probes.select(key, "cell_no").union(extra_probes.select(key, "cell_no")),
        members,
        key,
    )
    return top_hits.select(key, "hit_rank", "chunk_id", "score").join(
        comparison_counts, key
    )


def _search_radius(score_col: str) -> Column:
    """Convert a score to an angular radius, padded because a slightly farther chunk can tie after rounding."""
    return F.acos(F.greatest(F.col(score_col) - 1 / SCORE_SCALE, F.lit(-1.0)))


def _exact_hits(
    queries: DataFrame,
    codebook: Codebook,
    read_members: MemberReader,
    spec: SearchSpec,
    effort: float,
    limits: Limits,
) -> DataFrame:
    """Probe the nearest cells, then every other cell that could contain a chunk scoring as high as the ``k``-th hit."""
    if codebook.size == 0 or "radius" not in codebook.cells.columns:
        return _brute_force_hits(queries, read_members(None), spec)
    key = spec.query_id
    probe_cnt = codebook.cells_for(effort, spec.k)
    is_large_batch = not has_at_most_rows(queries, limits.broadcast_rows // probe_cnt)
    if is_large_batch and has_at_most_rows(
        codebook.cells, codebook.limits.broadcast_rows
    ):
        return _exact_hits_by_region(
            queries, CellMap(codebook), read_members(None), spec, probe_cnt
        )
    probes = materialize(
        codebook.visits(
            queries, key, probe_cnt, max(REGIONS_PROBED, spec.k), spec.differ_in
        )
    )
    hits = materialize(
        _hits_in_cells(
            queries, probes, _read_probed_regions(read_members, probes), spec, limits
        )
    )

    radius = _search_radius("score").alias("reach")
    range_queries = queries.join(
        hits.where(F.col("hit_rank") == spec.k).select(key, radius), key, "left"
    )
    probed_cells = probes.groupBy(key, "region_id").agg(
        F.collect_list("cell_id").alias("seen")
    )
    unprobed_cells = materialize(
        codebook.within_reach(range_queries.fillna({"reach": math.pi}), key)
        .join(probed_cells, [key, "region_id"], "left")
        .selectExpr(
            key,
            "region_id",
            "array_except(cell_ids, coalesce(seen, array())) AS cell_ids",
        )
        .where("size(cell_ids) > 0")
    )
    hits = hits.join(unprobed_cells.select(key).distinct(), key, "anti")

    within_probe_limit = F.sum(F.size("cell_ids")) <= max(
        probe_cnt, FULL_SCAN_THRESHOLD * codebook.cells.count()
    )
    second_pass_keys = materialize(
        unprobed_cells.groupBy(key).agg(within_probe_limit.alias("few")).where("few")
    )
    if not second_pass_keys.isEmpty():
        extra_probes = unprobed_cells.select(
            key, "region_id", F.explode("cell_ids").alias("cell_id")
        )
        probes = materialize(
            probes.unionByName(extra_probes).join(second_pass_keys, key, "left_semi")
        )
        hits = materialize(
            hits.unionByName(
                _hits_in_cells(
                    queries,
                    probes,
                    _read_probed_regions(read_members, probes),
                    spec,
                    limits,
                )
            )
        )
    fallback_queries = queries.join(hits, key, "anti")
    return (
        hits
        if fallback_queries.isEmpty()
        else hits.unionByName(
            _brute_force_hits(fallback_queries, read_members(None), spec)
        )
    )


def search_all(questions: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return each question's exact top ``k`` chunk ids and scores, with ``compared_cnt``, the number of chunks scored."""
    return _brute_force_hits(
        questions, members, SearchSpec("question_id", "chunk_id", k)
    )


def _calibrate_probe_counts(
    questions: DataFrame, codebook: Codebook, members: DataFrame, k: int, effort: float
) -> tuple[int, int] | None:
    """Return how many cells and regions to probe to reach ``MIN_RECALL``, or None if a full scan should be used.

    The sample is the questions with the lowest id hashes. Its ground truth comes from a search over all members.
    """
    if has_at_most_rows(questions, CALIBRATION_QUESTIONS):
        return None
    sample = materialize(
        questions.orderBy(F.xxhash64("question_id")).limit(CALIBRATION_QUESTIONS)
    )
    ground_truth = materialize(
        top_k_chunks(sample, members.select("chunk_id", "cell_id", "embedding"), k)
    )
    recall_lower_bound = F.expr(
        f"zeroifnull(avg(recall) - {STANDARD_ERRORS} * try_divide(stddev(recall), sqrt(count(*))))"
    )
    probe_cnt = codebook.cells_for(effort, k)
    region_cnt = REGIONS_PROBED
    total_cells = codebook.cells.count()
    while probe_cnt < total_cells:
        joined = ground_truth.join(
            codebook.visits(sample, "question_id", probe_cnt, region_cnt),
            ["question_id", "cell_id"],
            "left",
        )
        recalls = joined.groupBy("question_id").agg(
            F.expr("count(region_id) / count(*) AS recall")
        )
        if recalls.agg(recall_lower_bound).first()[0] >= MIN_RECALL:
            return probe_cnt, region_cnt
        probe_cnt = math.ceil(PROBE_GROWTH_FACTOR * probe_cnt)
        region_cnt = math.ceil(PROBE_GROWTH_FACTOR * region_cnt)
    return None


def search_cells(
    questions: DataFrame,
    codebook: Codebook,
    read_members: MemberReader,
    k: int,
    effort: float,
) -> tuple[DataFrame, DataFrame]:
    """Approximate ``search_all`` by probing enough cells for ``MIN_RECALL``. Return the hits and the members read.

    ``compared_cnt`` excludes comparisons made during recall calibration. A question whose probed cells hold fewer
    than ``k`` chunks, for example after many deletes, falls back to a full scan.
    """
    questions = materialize(questions.select("question_id", "embedding"))
    all_members = read_members(None)
    probe_counts = _calibrate_probe_counts(questions, codebook, all_members, k, effort)
    if probe_counts is None:
        return search_all(questions, all_members, k), all_members
    probes = materialize(codebook.visits(questions, "question_id", *probe_counts))
    members = _read_probed_regions(read_members, probes)
    candidate_hits = _hits_in_cells(
        questions,
        probes,
        members,
        SearchSpec("question_id", "chunk_id", k),
        codebook.limits,
    )
    hits = materialize(candidate_hits.where(F.col("compared_cnt") >= k))
    fallback_questions = questions.join(hits, "question_id", "anti")
    if fallback_questions.isEmpty():
        return hits, members
    return hits.unionByName(search_all(fallback_questions, all_members, k)), all_members


def _drop_excess_duplicates(members: DataFrame, k: int) -> DataFrame:
    """Drop duplicate embeddings, such as those of boilerplate text, that cannot appear in any query's top ``k``.

    Ties are broken by lowest id, so the first ``k`` duplicates per document suffice. A query excludes only its own
    document, so the first ``2k`` of those contain its top ``k``.
    """
    per_document = top_k(
        members, ["embedding", "source_path"], ["chunk_id"], k, "copy_no"
    )
    return top_k(per_document, ["embedding"], ["chunk_id"], 2 * k, "copy_no").drop(
        "copy_no"
    )


def _with_single_source_path(
    centroids: DataFrame, members: DataFrame, key: str
) -> DataFrame:
    """Return centroids that have members, with the members' shared ``source_path``, or an empty string if it varies."""
    shared_path = F.expr(
        "if(min(source_path) = max(source_path), min(source_path), '') AS source_path"
    )
    return centroids.join(members.groupBy(key).agg(shared_path), key)


@dataclass(frozen=True)
class CellIndex:
    """An IVF index of embeddings from an external model, partitioned by region and stored with its codebook."""

    members: Table

    @classmethod
    def open(cls, namespace: Namespace) -> "CellIndex":
        """Open the index in a namespace's document schema."""
        return cls(namespace.table(DOCUMENT_LAYER, "index_members", BY_REGION))

    def build(self, chunks: DataFrame) -> "CellIndex":
        """Train the centroids on all valid chunks and store each chunk with its cell assignment."""
        with removing_steps(self.members.spark):
            chunks = materialize(chunks.select("chunk_id", "source_path", "embedding"))
            codebook = Codebook.train(chunks, "chunk_id")
            members = chunks.join(
                materialize(codebook.place(chunks, "chunk_id")), "chunk_id"
            )
            store_with_codebook(self.members, members, codebook.enclosing(members))
        return self

    def search(
        self, questions: DataFrame, k: int = TOP_K, effort: float = QUESTION_EFFORT
    ) -> DataFrame:
        """Return the top ``k`` chunks for each question, reading only the partitions of probed regions."""
        queries = materialize(questions.select("question_id", "embedding"))
        codebook = load_codebook(self.members)
        spec = SearchSpec("question_id", "chunk_id", k)
        return _exact_hits(
            queries, codebook, self.members.read, spec, effort, codebook.limits
        )

    def related(self, k: int = TOP_K, effort: float = RELATED_EFFORT) -> DataFrame:
        """Return each indexed chunk's ``k`` most similar chunks from other documents, with its ``compared_cnt``.

        The first pass skips cells that contain only the chunk's own document, so every probed cell has a candidate.
        """
        members = self.members.read()
        stored_codebook = load_codebook(self.members)
        codebook = Codebook(
            _with_single_source_path(stored_codebook.regions, members, "region_id"),
            _with_single_source_path(stored_codebook.cells, members, "cell_id"),
        )
        queries = members.selectExpr(
            "chunk_id AS asking_id", "source_path", "embedding"
        )
        candidates = materialize(_drop_excess_duplicates(members, k))
        spec = SearchSpec("asking_id", "chunk_id", k, differ_in="source_path")
        return _exact_hits(
            queries,
            codebook,
            lambda regions: candidates,
            spec,
            effort,
            NO_BROADCAST_LIMITS,
        ).selectExpr(
            "asking_id AS chunk_id",
            "hit_rank",
            "chunk_id AS related_chunk_id",
            "score",
            "compared_cnt",
        )


def build_stable_cells(
    namespace: Namespace, chunks: DataFrame, cell_cnt: int
) -> DataFrame:
    """Cluster valid chunks into ``cell_cnt`` cells until convergence, and store the members and centroids.

    Return each chunk's cell and the distance from its unit vector to the mean of the cell's unit vectors.
    """
    chunks = materialize(
        chunks.select("chunk_id", unit_vector("embedding").alias("embedding"))
    )
    fitted_centroids = fit_centres(
        chunks.select("embedding"), "embedding", cell_cnt, SEED
    )
    centroid_table = pa.table(
        {
            "cell_id": pa.array(range(len(fitted_centroids)), pa.int32()),
            "embedding": list(fitted_centroids),
        }
    )
    members = namespace.table(
        DOCUMENT_LAYER, "cell_members", Partitioning("cell_id")
    ).overwrite(with_nearest_centres(chunks, centroid_table, "cell_id", 1))
    means = members.groupBy("cell_id").agg(
        mean_vector("embedding", fitted_centroids.shape[-1] or 1).alias("centre")
    )
    centroids = namespace.table(DOCUMENT_LAYER, "cell_centres").overwrite(means)
    distance = euclidean_distance("embedding", "centre").alias("distance")
    return lookup_join(members, centroids, ["cell_id"]).select(
        "chunk_id", "cell_id", distance
    )


def _scratch_index(spark: SparkSession, data_dir: str) -> CellIndex:
    return CellIndex.open(Namespace.scratch(spark)).build(
        load_chunks(spark, data_dir, "source_path")
    )


def vector_index_cells(
    spark: SparkSession, data_dir: str, cell_cnt: int = 16
) -> DataFrame:
    """Cluster chunk embeddings into converged k-means cells and report each chunk's distance to its centroid."""
    return build_stable_cells(
        Namespace.scratch(spark), load_chunks(spark, data_dir), cell_cnt
    )


def approx_question_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reusable index and retrieve five chunks per question without comparing all pairs."""
    return (
        _scratch_index(spark, data_dir)
        .search(load_questions(spark, data_dir))
        .drop("compared_cnt")
    )


def approx_related_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every chunk to five similar passages in other documents, for related reading."""
    return _scratch_index(spark, data_dir).related().drop("compared_cnt")
