"""Incremental load scenarios: silver's insert-only merge ignores corrections, while an upsert applies them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.plans.lakehouse import gold
from fundlake.plans.lakehouse.layers import Lakehouse
from fundlake.plans.lakehouse.silver import merge_into_silver
from fundlake.plans.replay import DEFAULT_CUTOFF
from fundlake.sources.landing import LandingZone, get_latest_records, loaded_before
from fundlake.sources.specs import CASH, HOLDINGS
from fundlake.sources.tables import Table

CASH_VERSION_ORDER = ("load_ts", "source_sys", "cash_amt")


def apply_cash_corrections(table: Table, raw_df: DataFrame) -> None:
    """Upsert raw cash balances into a table, updating a row only if the incoming version is newer.

    Each row records its ``merge_action``: 'kept' from the initial load, 'inserted' later, or 'updated', in
    which case ``previous_cash_amt`` is the amount it replaced. Replaying any batch is a no-op.
    """
    balances = get_latest_records(raw_df, CASH).withColumn(
        "cash_amt", F.col("cash_amt").cast("double")
    )
    initial_load = balances.selectExpr(
        "*", "double(NULL) AS previous_cash_amt", "'kept' AS merge_action"
    )
    if not table.ensure(initial_load):
        table.append(initial_load)
        return
    changes = table.newer(balances, CASH.keys, CASH_VERSION_ORDER).selectExpr(
        *balances.columns,
        "stored.cash_amt AS previous_cash_amt",
        "if(stored IS NULL, 'inserted', 'updated') AS merge_action",
    )
    table.upsert(changes, CASH.keys)


def cash_correction_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the balances landed before the cutoff, upsert the rest, and return each row with its merge action."""
    raw_df = LandingZone(spark, data_dir).read(CASH)
    table = Lakehouse.scratch(spark).silver_table(CASH)
    apply_cash_corrections(table, raw_df.where(loaded_before(cutoff)))
    apply_cash_corrections(table, raw_df.where(~loaded_before(cutoff)))
    return table.read().drop("source_sys")


def silver_insert_only_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge holdings as of the cutoff, then twice in full, and report which run inserted each key."""
    lakehouse = Lakehouse.scratch(spark)
    table = lakehouse.silver_table(HOLDINGS)
    for run_no, as_of in enumerate([cutoff, None, None], start=1):
        raw_df = LandingZone(spark, data_dir, as_of=as_of).read(HOLDINGS)
        merge_into_silver(table, raw_df.withColumn("run_no", F.lit(run_no)), HOLDINGS)
    return table.read().select(
        "customer_id", "bas_dd", "etf_code", "load_ts", "qty", "run_no"
    )


def lakehouse_weekly_rerun(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Run the pipeline as of the cutoff, then in full. The rerun adds allocation days without changing history."""
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.run(LandingZone(spark, data_dir, as_of=cutoff))
    lakehouse.run(LandingZone(spark, data_dir))
    return lakehouse.view(gold.ALLOCATION_VIEW)
