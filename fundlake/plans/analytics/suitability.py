"""Suitability checks of customer holdings against their risk profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.dedup import get_latest_rows
from fundlake.operators.joins import lookup_join
from fundlake.operators.ranking import number_rows
from fundlake.plans.analytics.market import stability
from fundlake.plans.lakehouse.silver import Silver
from fundlake.plans.profiles import RISK_PROFILE_NAMES, fill_profile_defaults


def fund_risk_levels(silver: Silver) -> DataFrame:
    """Assign ``fund_level`` on the customer risk scale, from 1 (most volatile quintile) to 5 (least volatile).

    Volatility is rounded first so that floating-point summation order cannot change a fund's level.
    """
    volatilities = (
        stability(silver)
        .selectExpr("isu_cd AS etf_code", "round(volatility, 6) AS volatility")
        .dropna()
    )
    level_expr = f"int((position - 1) * {len(RISK_PROFILE_NAMES)} DIV group_size) + 1 AS fund_level"
    return number_rows(volatilities, [F.desc("volatility"), "etf_code"]).selectExpr(
        "etf_code", level_expr
    )


def suitability(silver: Silver) -> DataFrame:
    """Summarise holdings per holder in the latest master, with the count and value share exceeding their risk profile.

    Holdings are valued at each fund's latest price. A fund with too few prices for a risk level counts as unrated.
    """
    prices = get_latest_rows(silver.prices, ["etf_code"], ["bas_dd"]).drop("bas_dd")
    funds = prices.join(fund_risk_levels(silver), "etf_code", "left")
    latest_snapshot = silver.on_latest_master_day()
    totals_by_level = (
        lookup_join(
            latest_snapshot.holdings.where("qty > 0"), funds, ["etf_code"], "left"
        )
        .groupBy("customer_id", "fund_level")
        .agg(
            F.count("*").alias("held"), F.expr("zeroifnull(sum(qty * price)) AS value")
        )
    )
    exceeds_risk_profile = "fund_level < risk_profile_level"
    return (
        totals_by_level.join(
            fill_profile_defaults(latest_snapshot.customers), "customer_id"
        )
        .groupBy("customer_id", "risk_profile_level")
        .agg(
            F.expr("sum(held) AS holding_cnt"),
            F.expr("sum(if(fund_level IS NULL, held, 0)) AS unrated_cnt"),
            F.expr(f"sum(if({exceeds_risk_profile}, held, 0)) AS bolder_cnt"),
            F.expr("sum(value) AS etf_eval_amt"),
            F.expr(
                f"try_divide(sum(if({exceeds_risk_profile}, value, 0)), sum(value)) AS bolder_share"
            ),
        )
    )


def portfolio_risk_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each portfolio exceeds its owner's risk profile, to target offers of lower-risk funds."""
    return suitability(Silver.from_landing(spark, data_dir))
