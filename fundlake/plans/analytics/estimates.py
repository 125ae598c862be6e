"""Approximate dashboard metrics from sketches, whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import CASH, HOLDINGS

# Distinct counts are exact up to 2^13 holders and have a standard error of 1.1% above that.
SKETCH_BITS = 13

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
CASH_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def holder_estimates(holdings: DataFrame) -> DataFrame:
    """Estimate distinct holders per month and fund, with subtotals and a grand total marked by nulls.

    Rows are sketched once; the totals are unions of those sketches. Theta sketches keep the smallest hashes,
    so an estimate depends only on the set of holders, not on row order or duplicates.
    """
    group_keys = ["etf_code", "bas_month"]
    open_positions = (
        holdings.dropna(subset=list(HOLDINGS.keys))
        .where("qty > 0")
        .withColumn("bas_month", F.substring("bas_dd", 1, len("yyyy-mm")))
    )
    sketch = F.theta_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("holders")
    estimate = F.theta_sketch_estimate(F.theta_union_agg("holders", SKETCH_BITS)).alias(
        "holder_est"
    )
    return (
        open_positions.groupBy(*group_keys)
        .agg(sketch)
        .cube("bas_month", "etf_code")
        .agg(estimate)
    )


def cash_quantiles(cash: DataFrame) -> DataFrame:
    """Return the exact count and the approximate quartiles and 99th percentile of cash balances per day."""
    estimates = F.percentile_approx(
        "cash_amt", list(CASH_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = (
        f"estimates[{i}] AS {name}" for i, name in enumerate(CASH_QUANTILES)
    )
    return (
        cash.where("cash_amt IS NOT NULL")
        .groupBy("bas_dd")
        .agg(F.count("*").alias("customer_cnt"), estimates.alias("estimates"))
        .selectExpr("bas_dd", "customer_cnt", *quantile_exprs)
    )


def approx_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct holders per fund and month directly from raw holdings."""
    return holder_estimates(LandingZone(spark, data_dir).read(HOLDINGS))


def approx_cash_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of customers' current balances for every day."""
    return cash_quantiles(LandingZone(spark, data_dir).current(CASH))
