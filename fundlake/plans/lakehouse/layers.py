"""A user's lakehouse tables and the pipeline that loads landing data through bronze, silver and gold."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.tallies import (
    observe_row_counts,
    get_observed_row_counts,
    sum_counts_by_group,
    compute_row_counts,
)
from fundlake.plans.lakehouse import gold
from fundlake.plans.lakehouse.bronze import (
    DEFAULT_SOURCE,
    LOAD_COLUMN,
    batch_load_id,
    loads_since,
    add_ingestion_metadata,
)
from fundlake.plans.lakehouse.load_log import LoadLog
from fundlake.plans.lakehouse.merge_marks import (
    set_merge_watermark,
    get_merge_watermark,
)
from fundlake.plans.lakehouse.silver import (
    Silver,
    merge_into_silver,
    filter_by_days,
    to_silver,
    to_silver_by_day,
)
from fundlake.runtime import run_concurrently, literal_rows, small_splits
from fundlake.sources.catalog import SESSION_CATALOG, Namespace
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import LAKEHOUSE_TABLES, TableSpec, lakehouse_table
from fundlake.sources.tables import BY_DAY, Table, constant_partitioning, day_partitions

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lakehouse:
    """The bronze tables, day-partitioned silver tables and gold views of a namespace."""

    namespace: Namespace
    source: str = DEFAULT_SOURCE

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty scratch lakehouse in the shared directory."""
        return cls(Namespace.scratch(spark))

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    def bronze_table(self, spec: TableSpec, load_id: str | None = None) -> Table:
        """Return a bronze table partitioned by load ID. Writes go to the ``load_id`` partition, or a new one if unset."""
        partitioning = constant_partitioning(
            LOAD_COLUMN, load_id or batch_load_id(datetime.now(UTC))
        )
        return self.namespace.table("bronze", spec.name, partitioning)

    def silver_table(self, spec: TableSpec) -> Table:
        """Return a silver table partitioned by day."""
        return self.namespace.table("silver", spec.name, BY_DAY)

    def view(self, name: str) -> DataFrame:
        """Read a gold view."""
        return self.spark.table(f"{self.namespace.schema('gold')}.{name}")

    def silver(self, days: Sequence[str] | None = None) -> Silver:
        """Return the stored silver tables as report input, optionally filtered to the given business days."""
        return Silver(self._read_silver, days)

    def bronze_days(self, spec: TableSpec) -> DataFrame:
        """Return a whole bronze table's row counts by ``bas_dd``, using ``compute_row_counts``."""
        return compute_row_counts(self.bronze_table(spec).read(), "bas_dd", spec.keys)

    def ingest(
        self,
        spec: TableSpec,
        landing: LandingZone,
        observation: Observation | None = None,
    ) -> int:
        """Append a landing table to bronze and return the row count. ``observation`` collects daily row counts."""
        df = add_ingestion_metadata(landing.read(spec), self.source)
        if observation is not None:
            df = observe_row_counts(df, observation, "bas_dd", spec.keys)
        return self.bronze_table(spec).append(df).rows

    def merge(
        self,
        spec: TableSpec,
        bronze_df: DataFrame,
        daily_counts: pa.Table | None = None,
    ) -> int:
        """Clean bronze rows, insert those with new keys into silver, and return the number inserted.

        Passing their ``count_by_day`` result as ``daily_counts`` avoids an extra scan.
        """
        return merge_into_silver(self.silver_table(spec), bronze_df, spec, daily_counts)

    def publish(self, view_name: str) -> None:
        """Create or replace a gold view."""
        gold.create_view(
            self.spark,
            view_name,
            self.namespace.schema("gold"),
            self.namespace.schema("silver"),
        )

    def register_silver(self) -> None:
        """Register all five silver tables in the session catalog, creating empty tables for any never loaded."""
        for spec in LAKEHOUSE_TABLES.values():
            table = self.silver_table(spec)
            if not self.spark.catalog.tableExists(table.name):
                table.ensure(
                    to_silver(
                        add_ingestion_metadata(
                            literal_rows(self.spark, [], spec.schema)
                        ),
                        spec,
                    )
                )

    def attach(self) -> "Lakehouse":
        """Register the silver tables and gold views so a session whose catalog lacks them can query them by name."""
        self.register_silver()
        for view_name in gold.VIEWS:
            self.publish(view_name)
        return self

    def compact(self) -> dict[str, list]:
        """Compact the fragmented day partitions of the silver tables, and return the compacted days by table."""

        def compact_table(spec: TableSpec) -> list:
            table = self.silver_table(spec)
            watermark = get_merge_watermark(table)
            compacted_days = table.compact()
            if watermark and compacted_days:
                set_merge_watermark(table, watermark)
            return compacted_days

        self.register_silver()
        return dict(
            zip(
                LAKEHOUSE_TABLES,
                run_concurrently(self.spark, compact_table, LAKEHOUSE_TABLES.values()),
            )
        )

    def rebuild_silver(
        self,
        tables: Iterable[str] = LAKEHOUSE_TABLES,
        days: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Fully refresh silver tables from the latest rows in all of bronze, logging each load. Landing is not read.

        This restores months overwritten in landing and applies corrections that the insert-only merge ignored.
        Pass the tables' precomputed ``bronze_days`` as ``days`` to avoid an extra scan of bronze.
        """

        def rebuild_table(spec: TableSpec) -> int:
            table = self.silver_table(spec)
            started_at = datetime.now(UTC)
            daily_counts = (
                None
                if days is None
                else sum_counts_by_group(days[spec.name], BY_DAY.value)
            )
            df = to_silver_by_day(self.bronze_table(spec).read(), spec, daily_counts)
            observation = Observation()
            table.ungathered().overwrite(
                df.observe(observation, F.expr("count(*) AS rows"))
            )
            set_merge_watermark(table, started_at)
            return observation.get["rows"]

        specs = [lakehouse_table(name) for name in tables]
        with LoadLog(self.namespace) as log, small_splits(self.spark):
            run_concurrently(
                self.spark,
                lambda spec: log.record(
                    "silver", spec.name, partial(rebuild_table, spec)
                ),
                specs,
            )

    def run(
        self,
        landing: LandingZone,
        tables: Iterable[str] = LAKEHOUSE_TABLES,
        layers: Sequence[str] = LAYERS,
    ) -> None:
        """Load the given tables concurrently through the given layers, logging each load.

        Silver loads incrementally, reading the bronze rows ingested since its last successful load started. Run cost
        therefore does not grow with bronze history, and a run after a failure picks up any unmerged rows. A table
        that has lost rows reprocesses all of bronze.
        """
        specs = [lakehouse_table(name) for name in tables]
        if unknown_layers := set(layers).difference(LAYERS):
            raise ValueError(
                f"{sorted(unknown_layers)} are not among the layers {LAYERS}"
            )

        with LoadLog(self.namespace) as log:

            def load_table(spec: TableSpec) -> None:
                observation = (
                    Observation() if "bronze" in layers and "silver" in layers else None
                )
                if "bronze" in layers:
                    log.record(
                        "bronze",
                        spec.name,
                        lambda: self.ingest(spec, landing, observation),
                    )
                if "silver" in layers:
                    log.record(
                        "silver", spec.name, lambda: self._catch_up(spec, observation)
                    )

            run_concurrently(self.spark, load_table, specs)
            if "gold" in layers:
                for view_name in gold.VIEWS:
                    log.record("gold", view_name, partial(self.publish, view_name))

    def _catch_up(self, spec: TableSpec, observation: Observation | None) -> int:
        table = self.silver_table(spec)
        started_at = datetime.now(UTC)
        watermark = get_merge_watermark(table)
        inserted_count = self.merge(
            spec,
            self._ingested(spec, watermark),
            self._counted(spec, watermark, observation),
        )
        set_merge_watermark(table, started_at)
        return inserted_count

    def _counted(
        self, spec: TableSpec, since: datetime | None, observation: Observation | None
    ) -> pa.Table | None:
        """Return the daily row counts observed on the latest load, if available and no other load is pending merge."""
        if observation is None:
            return None
        loads = self.bronze_table(spec).partition_names()
        pending_loads = loads if since is None else loads.where(loads_since(since))
        counts = (
            get_observed_row_counts(self.spark, observation, "bas_dd")
            if len(pending_loads.collect()) == 1
            else None
        )
        return None if counts is None else sum_counts_by_group(counts, BY_DAY.value)

    def _ingested(self, spec: TableSpec, since: datetime | None) -> DataFrame:
        bronze = self.bronze_table(spec)
        if since is None:
            return bronze.read()
        return bronze.read(loads_since(since)).where(F.col("_ingestion_ts") >= since)

    def _read_silver(self, spec: TableSpec, days: Sequence[str] | None) -> DataFrame:
        return filter_by_days(
            self.silver_table(spec).read(
                None if days is None else day_partitions(days)
            ),
            days,
        )


def run_lakehouse(
    spark: SparkSession,
    usernumber: str,
    landing_dir: str,
    storage_dir: str,
    source_format: str = "parquet",
    catalog: str = SESSION_CATALOG,
) -> Lakehouse:
    """Load a landing directory into a user's bronze, silver and gold schemas, stored under ``storage_dir``."""
    lakehouse = Lakehouse(Namespace(spark, storage_dir, usernumber, catalog))
    lakehouse.run(LandingZone(spark, landing_dir, source_format))
    return lakehouse
