"""Lakehouse maintenance scenarios: silver rebuild, file compaction and recovery from a failed overwrite."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.numbers import total
from fundlake.operators.stacking import stack
from fundlake.plans.documents.chunks import chunk_pages
from fundlake.plans.documents.pages import get_latest_pages
from fundlake.plans.documents.store import CHUNK_TABLE, DOCUMENT_LAYER, PAGE_TABLE
from fundlake.plans.lakehouse.layers import Lakehouse
from fundlake.plans.lakehouse.silver import merge_into_silver
from fundlake.plans.profiles import with_risk_profile_name
from fundlake.plans.replay import DEFAULT_CUTOFF
from fundlake.runtime import run_concurrently, literal_rows, materialize
from fundlake.sources.catalog import Namespace
from fundlake.sources.landing import LandingZone, loaded_before, get_snapshot_rows
from fundlake.sources.specs import (
    CASH,
    CUSTOMERS,
    FUNDS,
    HOLDINGS,
    LAKEHOUSE_TABLES,
    PAGES,
    TRADES,
    TableSpec,
)
from fundlake.sources.tables import COMPACT_FILE_BYTES, COMPACT_FILES

# The column summed as a checksum when reconciling each silver table.
CHECKSUM_COLUMNS = {
    CUSTOMERS: "risk_profile_level",
    CASH: "cash_amt",
    HOLDINGS: "qty",
    FUNDS: "list_shrs",
    TRADES: "tdd_clsprc",
}

# Cutoff timestamps that split the holdings into ten weekly loads.
WEEK_ENDS = tuple(
    datetime(2026, 1, 1, tzinfo=UTC) + timedelta(weeks=week) for week in range(1, 10)
)

INJECTED_FAILURE_MESSAGE = "This write was made to fail"


def _reconcile_table(
    lakehouse: Lakehouse, spec: TableSpec, bronze_counts: DataFrame
) -> DataFrame:
    load_ts = (
        F.lit(None).cast("timestamp")
        if "load_ts" in spec.silver_omits
        else F.col("load_ts")
    )
    silver_by_day = lakehouse.silver_table(spec).read().groupBy("bas_dd")
    return bronze_counts.select("bas_dd", F.col("rows").alias("bronze_cnt")).join(
        silver_by_day.agg(
            F.count("*").alias("row_cnt"),
            F.max(load_ts).alias("last_load_ts"),
            total(CHECKSUM_COLUMNS[spec]).cast("double").alias("value_sum"),
        ),
        "bas_dd",
    )


def silver_rebuild_from_bronze(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Run two loads that overwrite the landing masters, then truncate, rebuild and reconcile silver by day."""
    source = LandingZone(spark, data_dir)
    zone = LandingZone.scratch(spark)
    lakehouse = Lakehouse.scratch(spark)
    is_old_snapshot = F.col("bas_dd").isNull() | (F.col("bas_dd") < str(cutoff.date()))

    def write_landing_table(
        master_filter: Column, daily_filter: Column, spec: TableSpec
    ) -> None:
        zone.overwrite(
            spec,
            source.read(spec).where(
                master_filter if spec in (CUSTOMERS, FUNDS) else daily_filter
            ),
        )

    for conditions in (
        (is_old_snapshot, loaded_before(cutoff)),
        (~is_old_snapshot, F.lit(True)),
    ):
        run_concurrently(
            spark, partial(write_landing_table, *conditions), LAKEHOUSE_TABLES.values()
        )
        lakehouse.run(zone, layers=["bronze", "silver"])
    silver_tables = map(lakehouse.silver_table, LAKEHOUSE_TABLES.values())
    run_concurrently(
        spark, lambda table: table.overwrite(table.read().limit(0)), silver_tables
    )
    count_dfs = run_concurrently(
        spark, materialize, map(lakehouse.bronze_days, LAKEHOUSE_TABLES.values())
    )
    day_counts = dict(zip(LAKEHOUSE_TABLES, count_dfs))
    lakehouse.rebuild_silver(days=day_counts)
    reconciled = {
        name: _reconcile_table(lakehouse, spec, day_counts[name])
        for name, spec in LAKEHOUSE_TABLES.items()
    }
    return stack(reconciled, "table_name")


def silver_file_compaction(
    spark: SparkSession,
    data_dir: str,
    least_files: int = COMPACT_FILES,
    file_bytes: int = COMPACT_FILE_BYTES,
) -> DataFrame:
    """Merge holdings in weekly batches, compact them, and report daily totals with file counts before and after."""
    raw_df = LandingZone(spark, data_dir).read(HOLDINGS)
    table = Lakehouse.scratch(spark).silver_table(HOLDINGS)
    week_index = sum((~loaded_before(end)).cast("int") for end in WEEK_ENDS)
    for before_start, before_end in pairwise(
        [F.lit(False), *map(loaded_before, WEEK_ENDS), F.lit(True)]
    ):
        merge_into_silver(table, raw_df.where(before_end & ~before_start), HOLDINGS)
    files_before = materialize(
        table.file_sizes().toDF("partition", "files_before", "bytes_before")
    )
    compacted_partitions = table.compact(least_files, file_bytes)
    files_after = table.file_sizes().selectExpr("partition", "files AS files_after")
    holdings_by_day = table.read().groupBy(
        table.partitioning.value.alias("partition"), "bas_dd"
    )
    daily_stats = holdings_by_day.agg(
        F.count("*").alias("row_cnt"),
        total("qty").alias("total_qty"),
        F.max("load_ts").alias("last_load_ts"),
        F.count_distinct(week_index).alias("merge_cnt"),
    )
    report = daily_stats.join(files_before.join(files_after, "partition"), "partition")
    return report.withColumn(
        "rewritten", F.col("partition").isin(compacted_partitions)
    ).drop("partition")


class _WriteScenario(NamedTuple):
    """An overwrite scenario: a table, its old and new rows, and the expression summed as a checksum."""

    name: str
    overwrite: Callable[[DataFrame], object]
    read: Callable[[], DataFrame]
    old: DataFrame
    new: DataFrame
    value: Column

    def attempts(self) -> list[dict]:
        """Write the old rows, then the new rows with an injected task failure, then retry. Return each outcome."""
        error = (
            F.raise_error(INJECTED_FAILURE_MESSAGE)
            .cast(self.new.schema[0].dataType)
            .alias(self.new.columns[0])
        )
        failing_df = self.new.unionByName(
            self.new.sparkSession.range(0, 1, 1, 1).select(error),
            allowMissingColumns=True,
        )
        outcomes = []
        for attempt, df in enumerate((self.old, failing_df, self.new), start=1):
            status = "SUCCEEDED"
            try:
                self.overwrite(df)
            except (PySparkException, Py4JJavaError) as exc:
                if INJECTED_FAILURE_MESSAGE not in str(exc):
                    raise
                status = "FAILED"
            stats = (
                self.read()
                .agg(
                    F.count("*").alias("row_cnt"), total(self.value).alias("value_sum")
                )
                .first()
            )
            outcomes.append(
                {
                    "table_name": self.name,
                    "attempt": attempt,
                    "status": status,
                    **stats.asDict(),
                }
            )
        return outcomes


def safe_table_overwrite(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Overwrite the customer master, pages and chunks three times, failing the second, and report stats after each."""
    source = LandingZone(spark, data_dir)
    zone = LandingZone.scratch(spark)
    namespace = Namespace.scratch(spark)
    customers = with_risk_profile_name(source.read(CUSTOMERS))
    masters = [
        get_snapshot_rows(df, CUSTOMERS)
        for df in (customers.where(f"bas_dd < '{cutoff.date()}'"), customers)
    ]
    pages = [
        materialize(get_latest_pages(source.read(PAGES), as_of))
        for as_of in (cutoff, None)
    ]
    page_table, chunk_table = (
        namespace.table(DOCUMENT_LAYER, name) for name in (PAGE_TABLE, CHUNK_TABLE)
    )
    master_io = partial(zone.overwrite, CUSTOMERS), partial(zone.read, CUSTOMERS)
    scenarios = (
        _WriteScenario(
            CUSTOMERS.name, *master_io, *masters, F.col("risk_profile_level")
        ),
        _WriteScenario(
            PAGE_TABLE, page_table.overwrite, page_table.read, *pages, F.length("text")
        ),
        _WriteScenario(
            CHUNK_TABLE,
            chunk_table.overwrite,
            chunk_table.read,
            *map(chunk_pages, pages),
            F.col("chunk_char_len"),
        ),
    )
    outcomes = [
        outcome
        for attempts in run_concurrently(spark, _WriteScenario.attempts, scenarios)
        for outcome in attempts
    ]
    schema = "table_name string, attempt int, status string, row_cnt bigint, value_sum bigint"
    return literal_rows(spark, outcomes, schema)
