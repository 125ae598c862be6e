"""Read and write the landing zone, which holds one directory of raw files per table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.operators.balancing import cluster_for_write
from fundlake.operators.dedup import get_latest_rows
from fundlake.runtime import literal_rows, new_folder
from fundlake.sources import files
from fundlake.sources.specs import TableSpec

VERSION_ORDER = ("load_ts",)


def loaded_before(instant: datetime) -> Column:
    """Return a predicate for rows loaded before ``instant``. A null ``load_ts`` is treated as the oldest."""
    return F.col("load_ts").isNull() | (F.col("load_ts") < F.lit(instant))


def add_load_metadata(df: DataFrame, source_sys: str) -> DataFrame:
    """Add the load timestamp and source system columns."""
    return df.withColumns(
        {"load_ts": F.current_timestamp(), "source_sys": F.lit(source_sys)}
    )


def drop_null_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.where(" AND ".join(f"{key} IS NOT NULL" for key in spec.keys))


def get_latest_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest raw row per non-null key, breaking ties by the greatest values in column order."""
    return get_latest_rows(drop_null_keys(df, spec), spec.keys, VERSION_ORDER)


def get_snapshot_rows(
    df: DataFrame, spec: TableSpec, pick: Callable[[str], Column] = F.max
) -> DataFrame:
    """Return the deduplicated rows for the business day selected by the ``pick`` aggregate (the latest by default).

    The day is collected first so that the filter is pushed down to the scan and no other day is shuffled.
    """
    snapshot_day = drop_null_keys(df, spec).agg(pick("bas_dd")).first()[0]
    return get_latest_records(df.where(F.col("bas_dd") == snapshot_day), spec)


class Snapshot(NamedTuple):
    """A daily snapshot of a landing table. ``exists`` is true if it has any rows."""

    rows: DataFrame
    exists: bool


@dataclass(frozen=True)
class LandingZone:
    """Raw tables at ``<root>/<name>`` or ``<root>/<name>.<file_format>``, always read with explicit schemas.

    Set ``as_of`` for point-in-time reads, which allow a past run to be replayed.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    as_of: datetime | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "LandingZone":
        """Create an empty landing zone in the shared directory."""
        return cls(spark, new_folder(spark, "landing"))

    def path(self, spec: TableSpec) -> str:
        """Resolve a table's path, completing an interrupted replacement if the path is missing."""
        table_dir = f"{self.root}/{spec.name}"
        candidate_paths = f"{table_dir}.{self.file_format}", table_dir
        for check_path in (files.exists, files.finish_replacing):
            for path in candidate_paths:
                if check_path(self.spark, path):
                    return path
        return table_dir

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists in the landing zone."""
        return files.exists(self.spark, self.path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's raw rows, filtered by ``as_of`` if it is set."""
        df = self.spark.read.load(
            self.path(spec), self.file_format, spec.schema
        ).selectExpr(*spec.columns)
        return df if self.as_of is None else df.where(loaded_before(self.as_of))

    def read_widened(self, spec: TableSpec) -> DataFrame:
        """Read a table with schema merging. Extra columns come last and are null for loads that lack them."""
        merged_schema = self.spark.read.load(
            self.path(spec), self.file_format, mergeSchema=True
        ).schema
        extra_fields = [
            field for field in merged_schema if field.name not in spec.columns
        ]
        schema = StructType([*StructType.fromDDL(spec.schema), *extra_fields])
        return self.spark.read.load(self.path(spec), self.file_format, schema).to(
            schema
        )

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(spec)
            if self.has(spec)
            else literal_rows(self.spark, [], spec.schema)
        )

    def current(self, spec: TableSpec) -> DataFrame:
        """Return the latest record for each key, with raw column types."""
        return get_latest_records(self.read(spec), spec)

    def latest(self, spec: TableSpec) -> DataFrame:
        """Return the deduplicated rows for the latest business day, or no rows if the table does not exist yet."""
        return get_snapshot_rows(self.read_or_empty(spec), spec)

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read a table as a file stream. Unprocessed files are picked up regardless of modification time.

        All available files form one micro-batch with no size limit, so a key's versions are deduplicated together
        before a merge.
        """
        path = self.path(spec)
        if files.is_file(self.spark, path):
            # Spark only streams directories and globs, so use a glob that matches just this file.
            path = f"{path[:-1]}[{path[-1]}]"
        stream_df = self.spark.readStream.load(
            path, self.file_format, spec.schema, maxFileAge="36500d"
        )
        return stream_df.selectExpr(*spec.columns)

    def previous_snapshot(self, spec: TableSpec, run_date: date) -> Snapshot:
        """Read the partition for the calendar day before ``run_date``, without listing other partitions."""
        table_path = self.path(spec)
        partition_path = f"{table_path}/bas_dd={run_date - timedelta(days=1)}"
        if not files.exists(self.spark, partition_path):
            return Snapshot(literal_rows(self.spark, [], spec.schema), exists=False)
        df = self.spark.read.load(
            partition_path, self.file_format, spec.schema, basePath=table_path
        )
        return Snapshot(df.selectExpr(*spec.columns), exists=not df.isEmpty())

    def overwrite(self, spec: TableSpec, df: DataFrame) -> int:
        """Overwrite a table's data and schema and return the row count. A failed write leaves it unchanged."""
        observation = Observation()
        observed_df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        with files.replacing(self.spark, self.path(spec)) as staging_path:
            observed_df.write.save(staging_path, self.file_format)
        return observation.get["rows"]

    def append_days(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to a table partitioned by ``bas_dd``."""
        self._write_days(spec, df.select(*spec.columns), "append")

    def replace_days(
        self, spec: TableSpec, df: DataFrame, extra_columns: Sequence[Column] = ()
    ) -> None:
        """Overwrite the day partitions present in ``df``, leaving other partitions unchanged.

        ``extra_columns`` are written after the spec's columns, evolving the schema without rewriting other days.
        """
        self._write_days(spec, df.select(*spec.columns, *extra_columns), "overwrite")

    def _write_days(self, spec: TableSpec, df: DataFrame, mode: str) -> None:
        cluster_for_write(df, "bas_dd").write.save(
            self.path(spec),
            self.file_format,
            mode,
            partitionBy="bas_dd",
            partitionOverwriteMode="dynamic",
        )
