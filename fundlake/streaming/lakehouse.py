"""Load the lakehouse layers incrementally from new files instead of rereading the landing zone.

The three jobs load through bronze, silver and gold respectively. They share checkpoints, so use only one of them
per lakehouse.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from fundlake.plans.lakehouse import gold
from fundlake.plans.lakehouse.bronze import stream_load_id, add_ingestion_metadata
from fundlake.plans.lakehouse.layers import Lakehouse
from fundlake.plans.lakehouse.silver import Silver, count_by_day
from fundlake.runtime import run_concurrently, literal_rows
from fundlake.sources import files
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import CUSTOMERS, LAKEHOUSE_TABLES, TableSpec
from fundlake.sources.tables import BY_DAY, Table
from fundlake.streaming.runner import process_available

CHANGED_DAYS_SCHEMA = "bas_dd string"


def ingest_arrivals(
    lakehouse: Lakehouse,
    landing: LandingZone,
    spec: TableSpec,
    then: Callable[[DataFrame], object] | None = None,
) -> None:
    """Ingest a table's new files into bronze exactly once, and pass the written rows to ``then`` if given.

    Each micro-batch overwrites its own bronze partition, so retries after a failure are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = stream_load_id(batch_id)
        bronze_table = lakehouse.bronze_table(spec, load_id)
        bronze_table.replace_partitions(
            add_ingestion_metadata(batch_df, lakehouse.source)
        )
        if then is not None:
            then(bronze_table.read([load_id]))

    if landing.has(spec):
        process_available(
            landing.stream(spec), lakehouse.namespace, spec.name, process_batch
        )


def merge_arrivals(lakehouse: Lakehouse, landing: LandingZone, spec: TableSpec) -> None:
    """Ingest new files into bronze and merge them into silver. Later batches never update an existing key."""
    ingest_arrivals(lakehouse, landing, spec, then=partial(lakehouse.merge, spec))


def allocation_table(lakehouse: Lakehouse) -> Table:
    """Return the gold table that materializes the allocation view."""
    return lakehouse.namespace.table("gold", "customer_asset_allocation_daily", BY_DAY)


def refresh_allocation(lakehouse: Lakehouse, changed_days_df: DataFrame) -> None:
    """Recompute the allocation partitions for the given ``bas_dd`` values that have customer master data."""
    table = allocation_table(lakehouse)
    partitions = table.partitions_of(
        lakehouse.silver_table(CUSTOMERS).read(table.partitions_of(changed_days_df))
    )
    table.replace_partitions(
        gold.allocation(
            Silver(lambda spec, _: lakehouse.silver_table(spec).read(partitions))
        )
    )


def refresh_incrementally(lakehouse: Lakehouse, landing: LandingZone) -> None:
    """Load new files for all five tables through bronze and silver into the gold allocation table.

    Each merged batch appends its days to a change log, which a final stream consumes. A failure between silver
    and gold therefore loses no updates, and tables and days may arrive in any order.
    """
    spark = lakehouse.spark
    namespace = lakehouse.namespace
    change_log_path = f"{namespace.folder('progress')}/touched_days"

    def load_table(spec: TableSpec) -> None:
        def merge_and_log_days(batch_df: DataFrame) -> None:
            day_counts = count_by_day(batch_df, spec)
            lakehouse.merge(spec, batch_df, day_counts)
            days_df = literal_rows(
                spark,
                [{"bas_dd": str(day)} for day in day_counts["_group"].to_pylist()],
                CHANGED_DAYS_SCHEMA,
            )
            days_df.coalesce(1).write.parquet(
                f"{change_log_path}/{spec.name}", mode="append"
            )

        ingest_arrivals(lakehouse, landing, spec, then=merge_and_log_days)

    run_concurrently(spark, load_table, LAKEHOUSE_TABLES.values())
    lakehouse.register_silver()
    if files.exists(spark, change_log_path):
        changed_days_df = spark.readStream.schema(CHANGED_DAYS_SCHEMA).parquet(
            change_log_path, recursiveFileLookup=True
        )
        process_available(
            changed_days_df,
            namespace,
            "allocation",
            lambda days_df, _: refresh_allocation(lakehouse, days_df),
        )
