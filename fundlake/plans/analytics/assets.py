"""Customer assets and their distribution per master snapshot date, without double-counting cash."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.days import age_on
from fundlake.functions.lookup import band
from fundlake.operators.joins import lookup_join
from fundlake.operators.ranking import exact_quantile, number_rows
from fundlake.plans.lakehouse.silver import Silver
from fundlake.plans.profiles import RISK_PROFILE_NAMES

# Asset bands with their exclusive upper bounds in KRW.
ASSET_BANDS = {
    "under_10m": 10e6,
    "under_50m": 50e6,
    "under_100m": 100e6,
    "under_500m": 500e6,
}
TOP_ASSET_BAND = "from_500m"

CUSTOMER_DAY_KEYS = ["customer_id", "bas_dd"]
AMOUNT_COLUMNS = ["cash_amt", "etf_eval_amt", "total_asset"]


def customer_assets(silver: Silver) -> DataFrame:
    """Add same-day ``holding_cnt``, ``cash_amt``, ``etf_eval_amt`` and ``total_asset`` to each customer master row.

    Missing amounts default to 0. Holdings are aggregated per customer before the join to the master and cash.
    """
    silver = silver.on_master_days()
    holding_totals = (
        lookup_join(silver.holdings, silver.prices, ["etf_code", "bas_dd"], "left")
        .groupBy(*CUSTOMER_DAY_KEYS)
        .agg(
            F.expr("count_if(qty > 0) AS holding_cnt"),
            F.expr("sum(qty * price) AS etf_eval_amt"),
        )
    )
    return (
        silver.customers.join(
            silver.cash.select(*CUSTOMER_DAY_KEYS, "cash_amt"),
            CUSTOMER_DAY_KEYS,
            "left",
        )
        .join(holding_totals, CUSTOMER_DAY_KEYS, "left")
        .fillna(0, ["holding_cnt", "cash_amt", "etf_eval_amt"])
        .withColumn("total_asset", F.expr("cash_amt + etf_eval_amt"))
    )


def _asset_band() -> Column:
    return band("total_asset", ASSET_BANDS, TOP_ASSET_BAND).alias("asset_band")


def _pooled_etf_share() -> Column:
    return F.expr("try_divide(sum(etf_eval_amt), sum(total_asset)) AS etf_share")


def composition(silver: Silver) -> DataFrame:
    """Return assets and their cash and fund shares per customer and master snapshot date."""
    return customer_assets(silver).selectExpr(
        "bas_dd",
        "customer_id",
        "holding_cnt",
        *AMOUNT_COLUMNS,
        "try_divide(cash_amt, total_asset) AS cash_share",
        "try_divide(etf_eval_amt, total_asset) AS etf_share",
    )


def distribution(silver: Silver) -> DataFrame:
    """Return customer count, daily customer share, and total and exact median assets per master snapshot and band."""
    group_keys = ["bas_dd", "asset_band"]
    banded = customer_assets(silver).select(
        *CUSTOMER_DAY_KEYS, "total_asset", _asset_band()
    )
    band_stats = (
        number_rows(banded, ["total_asset", "customer_id"], group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("customer_cnt"),
            F.sum("total_asset").alias("total_asset"),
            exact_quantile("total_asset", 0.5).alias("median_asset"),
        )
    )
    share = F.col("customer_cnt") / F.sum("customer_cnt").over(
        Window.partitionBy("bas_dd")
    )
    return band_stats.select(
        *group_keys,
        "customer_cnt",
        share.alias("customer_share"),
        "total_asset",
        "median_asset",
    )


def investment_by_risk(silver: Silver) -> DataFrame:
    """Return customer and investor counts, assets and fund share per master snapshot date and risk profile."""
    return (
        customer_assets(silver)
        .groupBy("bas_dd", "risk_profile_name")
        .agg(
            F.count("*").alias("customer_cnt"),
            F.expr("count_if(holding_cnt > 0) AS investor_cnt"),
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
            _pooled_etf_share(),
        )
    )


def tendency_by_age(silver: Silver) -> DataFrame:
    """Return mean holding count, fund share and mean risk level per master snapshot date, age band and asset band."""
    age_band = (
        F.floor(age_on(F.col("bas_dd"), F.col("birth_year")) / 10) * 10
    ).try_cast("int")
    risk_level = F.col("risk_profile_level")
    return (
        customer_assets(silver)
        .groupBy("bas_dd", age_band.alias("age_band"), _asset_band())
        .agg(
            F.count("*").alias("customer_cnt"),
            F.avg("holding_cnt").alias("avg_holding_cnt"),
            _pooled_etf_share(),
            F.avg(F.when(risk_level.isin(*RISK_PROFILE_NAMES), risk_level)).alias(
                "avg_risk_level"
            ),
        )
    )


def asset_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's total assets and their split between cash and funds."""
    return composition(Silver.from_landing(spark, data_dir))


def asset_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how customers and their assets are distributed across asset bands."""
    return distribution(Silver.from_landing(spark, data_dir))


def risk_profile_investment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invested amounts by customer risk profile."""
    return investment_by_risk(Silver.from_landing(spark, data_dir))


def age_asset_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report investment behaviour by age and asset band."""
    return tendency_by_age(Silver.from_landing(spark, data_dir))
