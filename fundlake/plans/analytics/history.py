"""Change detection between consecutive snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.numbers import null_to_zero
from fundlake.operators.changes import pair_consecutive_snapshots
from fundlake.plans.profiles import SEGMENT, fill_profile_defaults
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import CUSTOMERS, HOLDINGS


def position_changes(holdings: DataFrame) -> DataFrame:
    """Return positions opened, closed, increased or decreased since the prior snapshot. Missing or null counts as 0."""
    position_keys = ["customer_id", "etf_code"]
    change_type = """
        CASE WHEN prev_qty = 0 THEN 'opened'
             WHEN qty = 0 THEN 'closed'
             WHEN qty > prev_qty THEN 'increased'
             ELSE 'decreased' END AS change_type"""
    return (
        pair_consecutive_snapshots(
            holdings.select(*position_keys, "bas_dd", "qty"), position_keys, "bas_dd"
        )
        .withColumns(
            {"prev_qty": null_to_zero("before.qty"), "qty": null_to_zero("after.qty")}
        )
        .where("prev_qty != qty")
        .selectExpr(
            "bas_dd", "prev_bas_dd", *position_keys, "prev_qty", "qty", change_type
        )
    )


def grade_migration(customers: DataFrame) -> DataFrame:
    """Count customers per master snapshot date and grade transition; a null grade means they joined or left."""
    profiles = fill_profile_defaults(customers).select(
        "customer_id", "bas_dd", *SEGMENT
    )
    return (
        pair_consecutive_snapshots(profiles, ["customer_id"], "bas_dd")
        .groupBy(
            "bas_dd",
            F.col("before.customer_grade").alias("from_grade"),
            F.col("after.customer_grade").alias("to_grade"),
        )
        .agg(
            F.count("*").alias("customer_cnt"),
            F.expr(
                "count_if(before.risk_profile_level != after.risk_profile_level) AS risk_changed_cnt"
            ),
        )
    )


def holdings_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive customer trading activity from consecutive daily holdings snapshots."""
    return position_changes(LandingZone(spark, data_dir).current(HOLDINGS))


def customer_grade_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who joined, left or changed grade between consecutive master snapshots."""
    return grade_migration(LandingZone(spark, data_dir).current(CUSTOMERS))
