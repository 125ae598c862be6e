"""Cash snapshots: opening balances, daily roll-forward and range checks by customer grade."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.draws import normal
from fundlake.functions.numbers import clip
from fundlake.plans.snapshots.policy import (
    DEFAULT_POLICY,
    Policy,
    apply_drift,
    shift_to_next_day,
)
from fundlake.plans.snapshots.storing import store_in_scratch
from fundlake.sources.landing import LandingZone, get_snapshot_rows
from fundlake.sources.specs import CASH, CUSTOMERS


def clip_cash(
    cash: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Clip balances to each grade's range and add a ``range_status``, for the customers in one master snapshot."""
    status_sql = """
        CASE WHEN cash_amt IS NULL THEN 'missing'
             WHEN cash_amt < min_cash THEN 'below'
             WHEN cash_amt > max_cash THEN 'above'
             ELSE 'inside' END"""
    return cash.join(policy.limits_of(customers).drop("bas_dd"), "customer_id").select(
        "customer_id",
        "bas_dd",
        "customer_grade",
        "cash_amt",
        "min_cash",
        "max_cash",
        clip("cash_amt", "min_cash", "max_cash").alias("clipped_amt"),
        F.expr(status_sql).alias("range_status"),
    )


def generate_opening_cash(
    customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sample each customer's balance on their ``bas_dd`` from a log-normal around the grade minimum, then clip it."""
    sampled_cash = F.col("min_cash") * F.exp(policy.opening_cash_spread * F.col("z"))
    return (
        policy.limits_of(customers)
        .select("customer_id", "bas_dd", "min_cash", "max_cash")
        .withColumn("z", normal(policy.seed, "opening cash", *CASH.keys))
        .withColumn(
            "cash_amt", clip(sampled_cash, "min_cash", "max_cash").cast("bigint")
        )
    )


def generate_next_cash(
    prev_snapshot: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll a snapshot forward one day for customers still in the master, or generate opening balances if it is empty."""
    if prev_snapshot.isEmpty():
        return generate_opening_cash(customers, policy).selectExpr(
            "customer_id",
            "bas_dd",
            "bigint(NULL) AS prev_cash",
            "double(NULL) AS change_ratio",
            "cash_amt",
        )
    return (
        shift_to_next_day(prev_snapshot)
        .join(policy.limits_of(customers).drop("bas_dd"), "customer_id")
        .withColumn("change_ratio", policy.cash_drift.ratio(policy.seed, *CASH.keys))
        .select(
            "customer_id",
            "bas_dd",
            F.col("cash_amt").alias("prev_cash"),
            "change_ratio",
            apply_drift("cash_amt", "min_cash", "max_cash")
            .cast("bigint")
            .alias("cash_amt"),
        )
    )


def cash_clip_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip every daily balance to the range of the customer's latest grade, and flag out-of-range balances."""
    landing = LandingZone(spark, data_dir)
    return clip_cash(landing.current(CASH), landing.latest(CUSTOMERS))


def cash_opening_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store an opening balance for each customer in the earliest master snapshot."""
    initial_customers = get_snapshot_rows(
        LandingZone(spark, data_dir).read(CUSTOMERS), CUSTOMERS, pick=F.min
    )
    return store_in_scratch(CASH, generate_opening_cash(initial_customers))


def cash_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the latest cash snapshot forward one day and store it, showing each balance's change."""
    landing = LandingZone(spark, data_dir)
    return store_in_scratch(
        CASH, generate_next_cash(landing.latest(CASH), landing.latest(CUSTOMERS))
    )
