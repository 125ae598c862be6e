"""Parquet catalog tables with append, overwrite, merge, delete and compaction operations.

Every change is a standard Spark write that commits only after all its tasks succeed, so losing an executor
only causes a retry. Concurrent writes to the same table are not supported.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.balancing import cluster_for_write
from fundlake.operators.dealing import (
    TASK_COLUMN,
    count_groups,
    is_skewed,
    repartition_and_reduce,
    shuffle_to_tasks,
)
from fundlake.operators.dedup import get_latest_rows
from fundlake.operators.membership import (
    prefilter_by_keys,
    estimate_false_positive_rate,
    semi_join_keys,
    anti_join_keys,
)
from fundlake.operators.tallies import filter_to_groups
from fundlake.runtime import (
    SMALL_SPLIT_BYTES,
    literal_rows,
    materialize,
    removing_steps,
    small_splits,
)
from fundlake.sources import files

# Snapshot keys compress so well that Spark would broadcast many millions of them. A sort-merge join is cheap
# here because deduplication has already shuffled and sorted the other side.
STORED_KEYS_JOIN = "merge"

# In a merge, a partition's incoming or existing side is considered small if the other has this many times more rows.
SKEW_FACTOR = 4

# Compact a partition when it has at least this many files and their average size is below this threshold.
COMPACT_FILES = 3
COMPACT_FILE_BYTES = 32 << 20

# The input per compacted file is this multiple of the size threshold, since merged rows compress better.
COMPACT_GROWTH_FACTOR = 4

# Files only split at row group boundaries, so a load's row groups must be smaller than the splits a merge reads.
LOAD_ROW_GROUP_BYTES = SMALL_SPLIT_BYTES // 2


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column. With an ``expression`` it is derived on write and hidden on read.

    ``gather`` clusters rows by partition before a write; single-partition writes skip this shuffle.
    ``only`` is the static partition value for such writes, if it is known and needs no escaping in a path.
    """

    column: str
    expression: str | None = None
    gather: bool = True
    only: str | None = None

    @property
    def value(self) -> Column:
        return F.expr(self.expression or self.column)


# Unparseable or out-of-range dates are clamped to one of the two bounds.
_DAY_PARTITION_SQL = (
    "least(greatest(try_cast({} AS date), DATE '1970-01-01'), DATE '9999-12-31')"
)

# Keep bas_dd in the data files because partition paths cannot distinguish an empty string from null.
BY_DAY = Partitioning("_day", _DAY_PARTITION_SQL.format("bas_dd"))


def day_partitions(days: Collection[str]) -> list[Column]:
    """Return the ``BY_DAY`` partition values for the given business days."""
    return [F.expr(_DAY_PARTITION_SQL.format(sql_string_literal(day))) for day in days]


def hash_partitioning(column: str, buckets: int) -> Partitioning:
    """Partition by hash so updates rewrite only the affected buckets. A table's bucket count must never change."""
    return Partitioning("_bucket", f"int(pmod(xxhash64({column}), {buckets}))")


def constant_partitioning(column: str, value: str) -> Partitioning:
    """Return a partitioning that writes every row to one static partition."""
    is_path_safe = re.fullmatch(r"[\w.-]+", value, re.ASCII)
    return Partitioning(
        column,
        sql_string_literal(value),
        gather=False,
        only=value if is_path_safe else None,
    )


def sql_string_literal(value: object) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class WriteResult(NamedTuple):
    """The number of rows written and the partitions they were written to."""

    rows: int
    partitions: Sequence = ()


class DedupSpec(NamedTuple):
    """Deduplication rules: keep each key's greatest row by ``order``, then apply ``finish`` before writing."""

    order: Sequence[str]
    finish: Callable[[DataFrame], DataFrame]

    def latest(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the latest raw row for each key."""
        return get_latest_rows(rows, keys, self.order)

    def winners(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        group: Column,
        existing_keys_df: DataFrame | None = None,
        counted: pa.Table | None = None,
    ) -> DataFrame:
        """Deduplicate, exclude existing keys and cluster by ``group`` in one shuffle, then apply ``finish``."""
        if existing_keys_df is None:
            return self.finish(
                repartition_and_reduce(rows, group, keys, self.latest, counted)
            )
        candidates_df = rows.unionByName(
            existing_keys_df.select(*keys, F.lit(True).alias("_known")),
            allowMissingColumns=True,
        )
        latest_df = repartition_and_reduce(
            candidates_df,
            group,
            keys,
            self._replace(order=["_known", *self.order]).latest,
            counted,
        )
        return self.finish(latest_df.where("_known IS NULL").drop("_known"))


@dataclass(frozen=True)
class Table:
    """A catalog table backed by the Parquet directory at ``path``, created on first write."""

    spark: SparkSession
    name: str
    path: str
    partitioning: Partitioning | None = None

    def ensure(self, template_df: DataFrame) -> bool:
        """Create the table with the schema of ``template_df`` if needed, and return whether it already existed.

        Files from an earlier application are registered too, so jobs can resume without a metastore.
        """
        if self.spark.catalog.tableExists(self.name):
            return True
        files.finish_replacing(self.spark, self.path)
        existed = files.ensure_folder(self.spark, self.path)
        schema_ddl = self._with_partition(template_df).schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({self.partitioning.column})" if self.partitioning else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION {sql_string_literal(self.path)}"
        )
        if existed and self.partitioning:
            self.spark.catalog.recoverPartitions(self.name)
        return existed

    def read(self, partitions: Collection | Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by partition values or a predicate."""
        df = self._read_with_partition(partitions)
        return df.drop(self.partitioning.column) if self._derives_partition else df

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values of ``rows``. The result is bounded by the partition count."""
        return [
            row[0] for row in rows.select(self.partitioning.value).distinct().collect()
        ]

    def partition_names(self) -> DataFrame:
        """Return the partition values as they appear in directory names, without reading any data files."""
        column = self.partitioning.column
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return literal_rows(
            self.spark,
            [{column: row[0].partition("=")[2]} for row in partition_rows],
            f"{column} string",
        )

    def ungathered(self) -> "Table":
        """Return a copy that skips the pre-write shuffle, for rows already clustered by partition."""
        return replace(self, partitioning=replace(self.partitioning, gather=False))

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows to the table."""
        return self._insert(rows, overwrite=False)

    def overwrite(
        self, rows: DataFrame, attachments: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Overwrite the table's data and schema and read it back. The old data stays readable during the write.

        ``attachments`` are sidecar datasets replaced together with the table, for data that must stay in sync.
        """
        partition_columns = [self.partitioning.column] if self.partitioning else None
        with files.replacing(self.spark, self.path) as staging_path:
            self._laid_out(rows).write.parquet(
                staging_path, partitionBy=partition_columns
            )
            for name, attachment_df in (attachments or {}).items():
                attachment_df.write.parquet(f"{staging_path}/_attached/{name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.ensure(rows)
        return self.read()

    def attachment(self, name: str) -> DataFrame | None:
        """Read the named sidecar dataset from the last overwrite, or return None if it does not exist."""
        path = f"{self.path}/_attached/{name}"
        return self.spark.read.parquet(path) if files.exists(self.spark, path) else None

    def replace_partitions(self, rows: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any of ``partitions`` that receive no rows."""
        if self.partitioning and self.partitioning.only:
            written_partitions = self._fill_partition(rows, overwrite=True)
        else:
            written_partitions = self._insert(rows, overwrite=True).partitions
        for value in set(partitions).difference(written_partitions):
            self._empty_partition(value)

    def missing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table, reading only the key columns of their target partitions."""
        existing_keys_df = (
            self._stored_beside(rows).select(*keys).hint(STORED_KEYS_JOIN)
        )
        return rows.join(existing_keys_df, list(keys), "left_anti").select(
            *rows.columns
        )

    def insert_missing(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        versions: DedupSpec | None = None,
        counted: pa.Table | None = None,
    ) -> WriteResult:
        """Run an insert-only merge. Existing rows are never updated, so the operation is idempotent.

        Keys must be unique unless ``versions`` is given to deduplicate them. In that case keys must be non-null and
        determine the partition, and rows are first counted per partition unless ``counted`` supplies the
        ``count_groups`` result.
        """
        if versions is None:
            return self.append(self.missing(rows, keys) if self.ensure(rows) else rows)
        existed = self.ensure(versions.finish(rows))
        partition_expr = self.partitioning.value
        with removing_steps(self.spark), small_splits(self.spark):
            counted, existing_keys_df = (
                count_groups(rows, partition_expr, keys) if counted is None else counted
            ), None
            if existed and counted.num_rows:
                existing_counts = self._stored_counts(counted["_group"].to_pylist())
                existing_keys_df, counted, needs_anti_join = self._keys_to_meet(
                    rows, keys, counted, existing_counts
                )
                if needs_anti_join.any():
                    rows, counted = self._without_repeats(
                        rows, keys, versions, counted, existing_counts * needs_anti_join
                    )
            if existed and not counted.num_rows:
                return WriteResult(0, [])
            inserts_df = versions.winners(
                rows, keys, partition_expr, existing_keys_df, counted
            )
            partitions = (
                counted["_group"].to_pylist() if existing_keys_df is None else ()
            )
            return self.ungathered()._insert(
                inserts_df, overwrite=False, partitions=partitions
            )

    def newer(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Return the rows that are new or greater by ``order`` than the existing row.

        The existing row's ``order`` values are included as the ``stored`` struct column.
        """
        existing_df = self.read(self.partitions_of(rows)).select(
            *keys, F.struct(*order).alias("stored")
        )
        is_newer = F.col("stored").isNull() | (F.struct(*order) > F.col("stored"))
        return rows.join(existing_df.hint(STORED_KEYS_JOIN), list(keys), "left").where(
            is_newer
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key, rewriting only the affected partitions. Keys must be unique in ``rows``."""
        self.ensure(rows)
        with removing_steps(self.spark):
            rows = materialize(rows)
            if affected_partitions := self.partitions_of(rows):
                unchanged_df = self.read(affected_partitions).join(
                    rows.select(*keys), list(keys), "left_anti"
                )
                self.replace_partitions(unchanged_df.unionByName(rows))

    def delete(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Delete the rows whose key appears in ``rows``, rewriting only the affected partitions."""
        if affected_partitions := self.partitions_of(rows):
            remaining_df = self.read(affected_partitions).join(
                rows.select(*keys), list(keys), "left_anti"
            )
            self.replace_partitions(remaining_df, affected_partitions)

    def file_sizes(self) -> DataFrame:
        """Return ``files`` and ``bytes`` totals per ``partition``. Files without rows are not counted."""
        return (
            self.read()
            .where("_metadata.row_index = 0")
            .select(self.partitioning.value.alias("partition"), "_metadata.file_size")
            .groupBy("partition")
            .agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
        )

    def compact(
        self, least_files: int = COMPACT_FILES, file_bytes: int = COMPACT_FILE_BYTES
    ) -> list:
        """Compact the partitions that have many small files, and return their partition values."""
        file_stats = (
            self.file_sizes()
            .where(f"files >= {least_files} AND bytes < files * {file_bytes}")
            .toArrow()
        )
        fragmented = sorted(file_stats["partition"].to_pylist())
        column = self.partitioning.column
        if fragmented:
            task_counts = (
                file_stats["bytes"].to_numpy() // (COMPACT_GROWTH_FACTOR * file_bytes)
            ).clip(min=1)
            task_ranges = pa.table(
                {
                    "_group": file_stats["partition"],
                    "_first": task_counts.cumsum() - task_counts,
                    "_tasks": task_counts,
                }
            )
            df = self._with_partition(self.read(fragmented))
            with files.replacing(self.spark, self.path, in_parts=True) as staging_path:
                repartitioned_df = shuffle_to_tasks(
                    df, F.col(column), df.columns, task_ranges
                ).drop(TASK_COLUMN)
                repartitioned_df.write.parquet(staging_path, partitionBy=column)
            self.spark.catalog.refreshTable(self.name)
        return fragmented

    @property
    def _derives_partition(self) -> bool:
        return (
            self.partitioning is not None and self.partitioning.expression is not None
        )

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        if self._derives_partition:
            return rows.withColumn(self.partitioning.column, self.partitioning.value)
        return rows

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        rows = self._with_partition(rows)
        if self.partitioning and self.partitioning.gather:
            return cluster_for_write(rows, self.partitioning.column)
        return rows

    def _read_with_partition(self, partitions: Collection | Column | None) -> DataFrame:
        if files.finish_replacing(self.spark, self.path):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        if not self.spark.catalog.tableExists(self.name):
            self.ensure(self.spark.read.parquet(self.path))
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if isinstance(partitions, Column):
            return df.where(partitions)
        return (
            df
            if partitions is None
            else df.where(F.col(self.partitioning.column).isin(list(partitions)))
        )

    def _stored_counts(self, partitions: Sequence) -> np.ndarray:
        """Return the row count of each given partition, without reading any data columns."""
        self._register(partitions)
        counts = dict(
            self._read_with_partition(partitions)
            .groupBy(self.partitioning.column)
            .count()
            .collect()
        )
        return np.array([counts.get(partition, 0) for partition in partitions])

    def _keys_to_meet(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        counted: pa.Table,
        existing_counts: np.ndarray,
    ) -> tuple[DataFrame | None, pa.Table, np.ndarray]:
        """Return the existing keys to shuffle with ``rows``, the updated counts, and a mask of skipped partitions.

        If a partition's existing side is small, all its keys are included. If the incoming side is small, existing
        keys are prefiltered to possible matches. The remaining partitions are left to ``_without_repeats``.
        """
        incoming_counts = counted["rows"].to_numpy()
        existing_keys_df = None
        few_existing = existing_counts * SKEW_FACTOR < incoming_counts
        few_incoming = incoming_counts * SKEW_FACTOR < existing_counts
        if (
            small_partitions := counted["_group"]
            .filter(few_existing & (existing_counts > 0))
            .to_pylist()
        ):
            existing_keys_df = self.read(small_partitions).select(*keys)
        if prefilter_partitions := counted["_group"].filter(few_incoming).to_pylist():
            incoming_df = rows.where(self.partitioning.value.isin(prefilter_partitions))
            candidate_keys_df = prefilter_by_keys(
                self.read(prefilter_partitions).select(*keys), incoming_df, keys
            )
            existing_keys_df = (
                candidate_keys_df
                if existing_keys_df is None
                else existing_keys_df.union(candidate_keys_df)
            )
        estimated_matches = np.minimum(
            incoming_counts
            + existing_counts
            * estimate_false_positive_rate(incoming_counts[few_incoming].sum()),
            existing_counts,
        )
        total_counts = incoming_counts + np.select(
            [few_existing, few_incoming], [existing_counts, estimated_matches]
        ).astype(np.int64)
        counted = counted.set_column(
            counted.schema.get_field_index("rows"),
            counted.field("rows"),
            [total_counts],
        )
        return existing_keys_df, counted, ~(few_existing | few_incoming)

    def _without_repeats(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        versions: DedupSpec,
        counted: pa.Table,
        existing_counts: np.ndarray,
    ) -> tuple[DataFrame, pa.Table]:
        """Drop existing keys in partitions with nonzero ``existing_counts``; return the remaining rows and counts.

        The anti join shuffles only key columns, since a redelivered load has few new keys. Full rows are then read
        only for the partitions that have new keys.
        """
        partition_expr = self.partitioning.value
        anti_join_counts = counted.filter(existing_counts > 0)
        other_counts = counted.filter(existing_counts == 0)

        def get_candidate_rows(partitions: pa.Table) -> DataFrame:
            incoming_df = filter_to_groups(rows, partition_expr, keys, partitions)
            return (
                versions.latest(incoming_df, keys)
                if is_skewed(rows, partitions)
                else incoming_df
            )

        existing_df = self.read(anti_join_counts["_group"].to_pylist())
        new_keys_df = materialize(
            anti_join_keys(
                get_candidate_rows(anti_join_counts).select(*keys),
                existing_df,
                keys,
                existing_counts.sum(),
            )
        )
        remaining_df = filter_to_groups(rows, partition_expr, keys, other_counts)
        new_key_counts = count_groups(new_keys_df, partition_expr, keys)
        if new_key_counts.num_rows:
            affected_counts = anti_join_counts.filter(
                pc.is_in(anti_join_counts["_group"], new_key_counts["_group"])
            )
            remaining_df = semi_join_keys(
                get_candidate_rows(affected_counts), new_keys_df, keys
            ).union(remaining_df)
        return remaining_df, pa.concat_tables(
            [other_counts.select(new_key_counts.column_names), new_key_counts]
        )

    def _stored_beside(self, rows: DataFrame) -> DataFrame:
        """Read the existing data in the target partitions of ``rows``."""
        partitions = self.partitions_of(rows) if self.partitioning else None
        if partitions:
            self._register(partitions)
        return self.read(partitions)

    def _register(self, partitions: Collection) -> None:
        """Add partitions to the catalog, since an interrupted write may have left files in unregistered ones."""
        partition_specs = " ".join(
            f"PARTITION ({self.partitioning.column} = {sql_string_literal(value)})"
            for value in partitions
        )
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}")

    def _empty_partition(self, value: object) -> None:
        """Truncate a partition with an empty overwrite. Dropping it would leave files for ``ensure`` to recover."""
        partition_spec = f"{self.partitioning.column} = {sql_string_literal(value)}"
        nulls = ", ".join("NULL" for _ in self.spark.table(self.name).columns[:-1])
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        )

    def _fill_partition(self, rows: DataFrame, overwrite: bool) -> list:
        """Write directly to the static partition's path, avoiding an insert's per-task sort by partition value."""
        self.ensure(rows)
        files.finish_replacing(self.spark, self.path)
        column = self.partitioning.column
        value = self.partitioning.only
        aligned_df = rows.to(self.spark.table(self.name).drop(column).schema)
        partition_dir = f"{column}={value}"
        writer = aligned_df.write.option("parquet.block.size", LOAD_ROW_GROUP_BYTES)
        if overwrite and files.exists(self.spark, f"{self.path}/{partition_dir}"):
            with files.replacing(self.spark, self.path, in_parts=True) as staging_path:
                writer.parquet(f"{staging_path}/{partition_dir}")
        else:
            writer.parquet(f"{self.path}/{partition_dir}", mode="append")
        self._register([value])
        self.spark.catalog.refreshTable(self.name)
        return [value]

    def _insert(
        self, rows: DataFrame, overwrite: bool, partitions: Sequence = ()
    ) -> WriteResult:
        """Insert rows, collecting the written partitions as an observed metric unless ``partitions`` is given."""
        observation = Observation()
        metrics = [F.expr("count(*) AS rows")]
        if self.partitioning and self.partitioning.only:
            written_partitions = self._fill_partition(
                rows.observe(observation, *metrics), overwrite
            )
            return WriteResult(observation.get["rows"], written_partitions)
        self.ensure(rows)
        if self.partitioning and not partitions:
            metrics.append(F.collect_set(self.partitioning.column).alias("partitions"))
        aligned_df = self._laid_out(rows).selectExpr(
            *self.spark.table(self.name).columns
        )
        aligned_df.observe(observation, *metrics).write.insertInto(self.name, overwrite)
        return WriteResult(**{"partitions": partitions, **observation.get})
