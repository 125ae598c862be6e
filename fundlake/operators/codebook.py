"""A two-level k-means index that routes a vector to its candidate neighbours without an all-pairs comparison.

For n vectors there are about n^(1/3) regions, each divided into cells of about n^(1/3) vectors. Only the region
centres are collected and broadcast: ten thousand for a trillion vectors. The cell centres stay distributed.
Both levels are trained on all vectors. When the cell centres are also small enough to broadcast, a ``CellMap``
routes queries without a shuffle.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.vectors import unit_vector
from fundlake.operators.joins import lookup_join
from fundlake.operators.matrices import from_matrix, to_matrix, unit_rows
from fundlake.operators.memory import release_memory
from fundlake.operators.similarity import (
    SCORES_AT_ONCE,
    Limits,
    SearchSpec,
    find_most_similar,
)
from fundlake.runtime import materialize

# Target number of points per clustering task. Shards grow beyond this if needed to achieve a 4x reduction.
SHARD_POINTS = 65_536
MIN_REDUCTION_FACTOR = 4
ITERATIONS = 8

# Maximum batch size when comparing vectors with centres, even if there are very few centres.
VECTORS_PER_BATCH = 2048

# Number of regions a query probes to find its initial cells.
REGIONS_PROBED = 8

_POINT_SCHEMA = "region_id int, embedding array<double>, weight double"


def _find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray, count: int, shunned: tuple | None = None
) -> np.ndarray:
    """Return the indices of the ``count`` nearest centres for each unit vector.

    ``shunned`` is an optional (vector labels, centre labels) pair. Centres with the vector's label rank last.
    """
    results = []
    batch_size = min(max(SCORES_AT_ONCE // len(centres), 1), VECTORS_PER_BATCH)
    for start in range(0, len(vectors), batch_size):
        distances = -2 * vectors[start : start + batch_size] @ centres.T
        distances += (centres**2).sum(axis=1)
        if shunned:
            distances[shunned[0][start : start + batch_size, None] == shunned[1]] = (
                np.inf
            )
        results.append(np.argpartition(distances, count - 1, axis=1)[:, :count].copy())
    return np.vstack(results)


def _find_centres_within_angle(
    vectors: pa.Array, reach: pa.Array, centres: pa.Table, name: str
) -> pa.ListArray:
    """For each vector, return the ``name`` of every centre whose angle minus ``radius`` is at most ``reach``."""
    unit_vectors = unit_rows(to_matrix(vectors))
    reach = reach.to_numpy()
    directions = to_matrix(centres["embedding"])
    radii = centres["radius"].to_numpy()
    ids = centres[name].to_numpy()
    matches = []
    counts = [[0]]
    batch_size = max(SCORES_AT_ONCE // len(centres), 1)
    for start in range(0, len(unit_vectors), batch_size):
        angles = np.arccos(
            np.clip(unit_vectors[start : start + batch_size] @ directions.T, -1, 1)
        )
        in_range = angles - radii <= reach[start : start + batch_size, None]
        matches.append(ids[in_range.nonzero()[1]])
        counts.append(in_range.sum(axis=1))
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate(counts).cumsum(), pa.int32()), np.concatenate(matches)
    )


def with_nearest_centres(
    rows: DataFrame,
    centres: pa.Table,
    name: str,
    count: int,
    differ_in: str | None = None,
) -> DataFrame:
    """Explode each row over the ``count`` centres nearest to its unit vector, adding their integer column ``name``.

    Centres with the same ``differ_in`` value as the row rank last.
    """
    broadcast_centres = rows.sparkSession.sparkContext.broadcast(centres)
    count = min(count, len(centres))

    @F.arrow_udf("array<int>")
    def find_nearest_ids(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        centre_table = broadcast_centres.value
        exclusions = (
            (labels.to_numpy(zero_copy_only=False), centre_table[differ_in].to_numpy())
            if differ_in
            else None
        )
        indices = _find_nearest_centres(
            unit_rows(to_matrix(vectors)),
            to_matrix(centre_table["embedding"]),
            count,
            exclusions,
        )
        return from_matrix(centre_table[name].to_numpy()[indices])

    if count == 0:
        return rows.limit(0).withColumn(name, F.lit(0))
    return rows.withColumn(
        name, F.explode(find_nearest_ids("embedding", differ_in or F.lit(0)))
    )


def _cluster_shard(shard: pa.Table) -> pa.Table:
    """Run weighted spherical k-means. Initial centres are distinct points, chosen independently of input order."""
    points, inverse_indices = np.unique(
        unit_rows(to_matrix(shard["embedding"])), axis=0, return_inverse=True
    )
    weights = np.bincount(inverse_indices, shard["weight"].to_numpy())
    centres = points[
        np.random.default_rng(0).permutation(len(points))[: shard["wanted"][0].as_py()]
    ]
    for _ in range(ITERATIONS):
        active_clusters, assignments = np.unique(
            _find_nearest_centres(points, centres, 1)[:, 0], return_inverse=True
        )
        sums = np.zeros((len(active_clusters), points.shape[1]))
        np.add.at(sums, assignments, points * weights[:, None])
        centres = unit_rows(sums)
    del points
    release_memory()
    region_ids = pa.repeat(shard["region_id"][0], len(centres))
    return pa.table(
        {
            "region_id": region_ids,
            "embedding": from_matrix(centres),
            "weight": np.bincount(assignments, weights),
        }
    )


def _fit_region_centres(points_df: DataFrame, size: float) -> DataFrame:
    """Fit about one centre per ``size`` points in each region.

    A region that is too large for one task is clustered in shards, and the resulting weighted centres are then
    clustered again (Guha et al., "Clustering Data Streams", 2003).
    """
    while True:
        num_centres = F.ceil(F.sum("weight") / size)
        num_shards = F.ceil(
            F.count("*")
            / F.greatest(F.lit(SHARD_POINTS), MIN_REDUCTION_FACTOR * num_centres)
        )
        plan = (
            points_df.groupBy("region_id")
            .agg(num_centres.alias("wanted"), num_shards.alias("shards"))
            .toArrow()
        )
        joined_df = lookup_join(
            points_df, points_df.sparkSession.createDataFrame(plan), ["region_id"]
        )
        grouped = joined_df.withColumn("shard", F.pmod("draw", "shards")).groupBy(
            "region_id", "shard"
        )
        points_df = materialize(grouped.applyInArrow(_cluster_shard, _POINT_SCHEMA))
        if max(plan["shards"].to_pylist(), default=1) == 1:
            return points_df
        points_df = points_df.withColumn("draw", F.xxhash64("embedding", "weight"))


@dataclass(frozen=True)
class Codebook:
    """Centres of the ``regions`` and their ``cells``. A centre's ``weight`` is its number of training vectors."""

    regions: DataFrame
    cells: DataFrame

    @classmethod
    def train(cls, vectors: DataFrame, key: str) -> "Codebook":
        """Train a codebook on a materialized DataFrame with a unique key and a non-zero ``embedding``."""
        cell_size = max(vectors.count(), 1) ** (1 / 3)
        points_df = vectors.select(
            "embedding", F.lit(1.0).alias("weight"), F.xxhash64(key).alias("draw")
        )
        centres = (
            _fit_region_centres(
                points_df.withColumn("region_id", F.lit(0)), cell_size**2
            )
            .drop("region_id")
            .toArrow()
        )
        regions = centres.append_column(
            "region_id", pa.array(range(len(centres)), pa.int32())
        )
        cells_df = _fit_region_centres(
            materialize(with_nearest_centres(points_df, regions, "region_id", 1)),
            cell_size,
        )
        keyed_cells_df = cells_df.withColumn(
            "cell_id", F.xxhash64("region_id", "embedding")
        )
        return cls(vectors.sparkSession.createDataFrame(regions), keyed_cells_df)

    def enclosing(self, members: DataFrame) -> "Codebook":
        """Return a codebook with a ``radius`` per centre: the maximum angle to any member assigned to it."""
        normalized_df = members.select(
            "region_id", "cell_id", unit_vector("embedding").alias("member")
        )
        cosine = "aggregate(zip_with(member, embedding, (x, y) -> x * y), 0D, (summed, term) -> summed + term)"
        radius = F.expr(f"acos(greatest(least(min({cosine}), 1D), -1D)) AS radius")

        def with_radius(centres: DataFrame, key: str) -> DataFrame:
            radii_df = (
                lookup_join(normalized_df, centres.select(key, "embedding"), [key])
                .groupBy(key)
                .agg(radius)
            )
            return centres.join(radii_df, key, "left").fillna({"radius": 0.0})

        return Codebook(
            with_radius(self.regions, "region_id"), with_radius(self.cells, "cell_id")
        )

    @cached_property
    def _regions(self) -> pa.Table:
        return self.regions.toArrow().sort_by("region_id")

    @property
    def size(self) -> int:
        """The number of training vectors."""
        return round(sum(self._regions["weight"].to_pylist()))

    @property
    def limits(self) -> Limits:
        """The broadcast limits for vectors of this dimensionality."""
        return Limits.for_vectors_of(
            len(self._regions["embedding"][0]) if self.size else 0
        )

    def cells_for(self, effort: float, k: int) -> int:
        """Return the number of cells needed to cover about ``effort * sqrt(size)`` vectors, with a minimum of ``k``."""
        return max(math.ceil(effort * self.size ** (1 / 2 - 1 / 3)), k)

    def visits(
        self,
        rows: DataFrame,
        key: str,
        cells: int,
        regions: int = REGIONS_PROBED,
        differ_in: str | None = None,
    ) -> DataFrame:
        """Return each key with the ``region_id`` and ``cell_id`` of its nearest cells within its nearest regions."""
        routed_df = with_nearest_centres(
            rows, self._regions, "region_id", regions, differ_in
        )
        centres_df = self.cells.select(
            "region_id", "cell_id", "embedding", *filter(None, [differ_in])
        )
        spec = SearchSpec(key, "cell_id", cells, "region_id", differ_in)
        return find_most_similar(routed_df, centres_df, spec, self.limits).select(
            key, "region_id", "cell_id"
        )

    def within_reach(self, rows: DataFrame, key: str) -> DataFrame:
        """For each key and ``region_id``, return the ``cell_ids`` that may contain a member within the angle ``reach``.

        Other cells are pruned using the triangle inequality, which requires a codebook returned by ``enclosing``.
        """
        broadcast_regions = rows.sparkSession.sparkContext.broadcast(self._regions)

        @F.arrow_udf("array<int>")
        def find_candidate_regions(vectors: pa.Array, reach: pa.Array) -> pa.Array:
            return _find_centres_within_angle(
                vectors, reach, broadcast_regions.value, "region_id"
            )

        def find_candidate_cells(queries: pa.Table, cells: pa.Table) -> pa.Table:
            if len(queries) == 0 or len(cells) == 0:
                return pa.table({})
            cell_ids = _find_centres_within_angle(
                queries["embedding"], queries["reach"], cells, "cell_id"
            )
            return (
                queries.select([key, "region_id"])
                .append_column("cell_ids", cell_ids)
                .combine_chunks()
            )

        num_shards = F.lit(
            math.ceil(rows.count() / self.limits.tile_queries) or 1
        ).cast("bigint")
        routed_df = rows.select(
            key,
            "embedding",
            "reach",
            F.pmod(F.xxhash64(key), num_shards).alias("shard"),
        )
        routed_df = routed_df.withColumn(
            "region_id", F.explode(find_candidate_regions("embedding", "reach"))
        )
        centres_df = self.cells.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        tiles = routed_df.groupBy("region_id", "shard").cogroup(
            centres_df.groupBy("region_id", "shard")
        )
        return tiles.applyInArrow(
            find_candidate_cells,
            f"{key} {dict(rows.dtypes)[key]}, region_id int, cell_ids array<bigint>",
        )

    def place(self, rows: DataFrame, key: str) -> DataFrame:
        """Return each key with its assigned region and cell."""
        return self.visits(rows, key, cells=1, regions=1)


def _group_probes_by_region(
    probe_mask: np.ndarray, regions: np.ndarray
) -> pa.ListArray:
    """Group the selected cells in each row of the mask by region. Cells must be sorted by region."""
    rows, cells = probe_mask.nonzero()
    starts = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(regions[cells], prepend=-1) != 0)
    )
    cell_lists = pa.ListArray.from_arrays(
        np.append(starts, len(cells)).astype(np.int32), cells.astype(np.int32)
    )
    probes = pa.StructArray.from_arrays(
        [pa.array(regions[cells[starts]]), cell_lists], ["region_id", "cell_no"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[starts], np.arange(len(probe_mask) + 1)).astype(np.int32),
        probes,
    )


class CellMap:
    """Broadcast cell centres from ``Codebook.enclosing``. A probe (visit) is a ``region_id`` and a ``cell_no`` list."""

    VISITS = "array<struct<region_id: int, cell_no: array<int>>>"

    def __init__(self, codebook: Codebook):
        spark = codebook.cells.sparkSession
        cells = codebook.cells.toArrow().sort_by(
            [("region_id", "ascending"), ("cell_id", "ascending")]
        )
        cell_numbers = pa.array(range(len(cells)), pa.int32())
        self.numbers = spark.createDataFrame(
            cells.select(["cell_id"]).append_column("cell_no", cell_numbers)
        )
        self.size = len(cells)
        self._shared = spark.sparkContext.broadcast(cells.combine_chunks())
        self._step = max(SCORES_AT_ONCE // len(cells), 1)

    def nearest(
        self, rows: DataFrame, count: int, differ_in: str | None = None
    ) -> DataFrame:
        """Add one probe per row: its ``count`` nearest cells, filtered to the region of the nearest one.

        Cells with the same ``differ_in`` value as the row rank last.
        """
        broadcast_cells, batch_size, count = (
            self._shared,
            self._step,
            min(count, self.size),
        )

        @F.arrow_udf(self.VISITS)
        def find_probes(vectors: pa.Array, labels: pa.Array) -> pa.Array:
            cells = broadcast_cells.value
            unit_vectors = unit_rows(to_matrix(vectors))
            probes = []
            centres = to_matrix(cells["embedding"])
            regions = cells["region_id"].to_numpy()
            if differ_in:
                values = pc.unique(cells[differ_in])
                query_codes, cell_codes = (
                    pc.index_in(side, values).fill_null(-1).to_numpy()
                    for side in (labels, cells[differ_in])
                )
            for start in range(0, len(unit_vectors), batch_size):
                cosines = unit_vectors[start : start + batch_size] @ centres.T
                if differ_in:
                    cosines[
                        query_codes[start : start + batch_size, None] == cell_codes
                    ] = -np.inf
                is_nearest = (
                    cosines >= np.partition(cosines, -count, axis=1)[:, -count, None]
                )
                probes.append(
                    _group_probes_by_region(
                        is_nearest & (regions == regions[cosines.argmax(axis=1), None]),
                        regions,
                    )
                )
            return pa.concat_arrays(probes)

        return rows.select(
            "*", F.inline(find_probes("embedding", differ_in or F.lit(0)))
        )

    def within_reach(self, rows: DataFrame) -> DataFrame:
        """Explode each row into probes of the cells that may contain a member within ``reach``, excluding ``seen``."""
        broadcast_cells = self._shared
        batch_size = self._step

        @F.arrow_udf(self.VISITS)
        def find_probes(vectors: pa.Array, reach: pa.Array, seen: pa.Array) -> pa.Array:
            cells = broadcast_cells.value
            unit_vectors = unit_rows(to_matrix(vectors))
            reach = reach.to_numpy()
            probes = []
            centres = to_matrix(cells["embedding"])
            radii = cells["radius"].to_numpy()
            for start in range(0, len(unit_vectors), batch_size):
                batch = slice(start, start + batch_size)
                in_range = (
                    np.arccos(np.clip(unit_vectors[batch] @ centres.T, -1, 1)) - radii
                    <= reach[batch, None]
                )
                row_indices = np.repeat(
                    np.arange(len(in_range)), seen[batch].value_lengths().to_numpy()
                )
                in_range[row_indices, seen[batch].flatten().to_numpy()] = False
                probes.append(
                    _group_probes_by_region(in_range, cells["region_id"].to_numpy())
                )
            return pa.concat_arrays(probes)

        return rows.select(
            "*", F.inline(find_probes("embedding", "reach", "seen"))
        ).drop("reach", "seen")

    def compared(self, probes_df: DataFrame, members: DataFrame, key: str) -> DataFrame:
        """Count the members in each key's probed cells as ``compared_cnt``. ``members`` must have ``cell_no``."""
        counts = members.groupBy("cell_no").count().toArrow()
        cell_sizes = np.zeros(self.size, np.int64)
        cell_sizes[counts["cell_no"].to_numpy()] = counts["count"].to_numpy()

        @F.arrow_udf("bigint")
        def count_members(cells: pa.Array) -> pa.Array:
            lengths = cells.value_lengths().to_numpy()
            return pa.array(
                np.add.reduceat(
                    cell_sizes[cells.flatten().to_numpy()], lengths.cumsum() - lengths
                )
            )

        return probes_df.groupBy(key).agg(
            F.sum(count_members("cell_no")).alias("compared_cnt")
        )
