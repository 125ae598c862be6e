"""Landing table refreshes: partition overwrites, master overwrites and previous-day snapshot reads."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.joins import lookup_join
from fundlake.plans.profiles import with_risk_profile_name
from fundlake.plans.replay import DEFAULT_CUTOFF, DEFAULT_RUN_DATE
from fundlake.sources.catalog import Namespace
from fundlake.sources.landing import LandingZone, loaded_before
from fundlake.sources.specs import CUSTOMERS, HOLDINGS, LOAD_COLUMNS, TRADES


def get_latest_loads(df: DataFrame) -> DataFrame:
    """Return all rows of each day's latest load, where a load is the rows that share ``bas_dd`` and ``load_ts``."""
    valid_df = df.where("bas_dd != ''")
    latest_timestamps = valid_df.groupBy("bas_dd").agg(
        F.max("load_ts").alias("last_ts")
    )
    return (
        lookup_join(valid_df, latest_timestamps, ["bas_dd"])
        .where("load_ts <=> last_ts")
        .select(*df.columns)
    )


def trades_partition_replace(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Write the trades loaded before the cutoff, then apply the reloads twice, overwriting whole day partitions."""
    trades = LandingZone(spark, data_dir).read(TRADES)
    zone = LandingZone.scratch(spark)
    initial_loads = get_latest_loads(trades.where(loaded_before(cutoff)))
    reloads = get_latest_loads(trades.where(~loaded_before(cutoff)))
    for df in (initial_loads, reloads, reloads):
        zone.replace_days(TRADES, df)
    return zone.read_or_empty(TRADES).select(
        "bas_dd", "isu_cd", "tdd_clsprc", *LOAD_COLUMNS
    )


def customer_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customer master with each monthly snapshot in order, mapping risk profile levels to names."""
    snapshots = with_risk_profile_name(LandingZone(spark, data_dir).current(CUSTOMERS))
    master = Namespace.scratch(spark).table("landing", CUSTOMERS.name)
    master.ensure(snapshots)
    for (day,) in sorted(snapshots.select("bas_dd").distinct().collect()):
        master.overwrite(snapshots.where(F.col("bas_dd") == day))
    return master.read().drop(*LOAD_COLUMNS)


def previous_day_snapshot_read(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write all holdings partitioned by day, and read back the raw rows for the day before the run date."""
    zone = LandingZone.scratch(spark)
    zone.append_days(HOLDINGS, LandingZone(spark, data_dir).read(HOLDINGS))
    return zone.previous_snapshot(HOLDINGS, run_date).rows.drop("source_sys")
