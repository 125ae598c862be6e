"""Daily forward-filled and current portfolio valuations, independent of master snapshot dates."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.numbers import total
from fundlake.operators.asof import asof_join
from fundlake.operators.changes import (
    pair_consecutive_snapshots,
    build_snapshot_calendar,
)
from fundlake.operators.dedup import get_latest_rows
from fundlake.operators.gathering import split_by_owner_skew
from fundlake.operators.joins import lookup_join
from fundlake.plans.lakehouse.silver import Silver
from fundlake.runtime import materialize
from fundlake.sources.catalog import Namespace
from fundlake.sources.specs import HOLDINGS

SUMMARY_TABLE = "customer_portfolio_summary"


def daily_values(silver: Silver) -> DataFrame:
    """Value each customer's assets on every day with cash or holdings, using prices and grades as of that day.

    Prices are forward-filled once per fund and day, then equi-joined to holdings.
    """
    fund_day_keys = ["etf_code", "bas_dd"]
    customer_day_keys = ["bas_dd", "customer_id"]
    fund_days = silver.holdings.select(*fund_day_keys).distinct()
    prices = asof_join(fund_days, silver.prices, ["etf_code"], "bas_dd")
    amounts = (
        lookup_join(silver.holdings, prices, fund_day_keys, "left")
        .selectExpr(
            *customer_day_keys, "qty * price AS value", "price IS NULL AS unpriced"
        )
        .unionByName(
            silver.cash.select(*customer_day_keys, "cash_amt"), allowMissingColumns=True
        )
        .groupBy(*customer_day_keys)
        .agg(
            total("cash_amt").alias("cash_amt"),
            total("value").alias("etf_eval_amt"),
            F.count_if("unpriced").alias("unpriced_cnt"),
        )
    )
    grades = silver.customers.select(*customer_day_keys, "customer_grade")
    return asof_join(amounts, grades, ["customer_id"], "bas_dd").selectExpr(
        *customer_day_keys,
        "customer_grade",
        "cash_amt",
        "etf_eval_amt",
        "cash_amt + etf_eval_amt AS total_asset",
        "unpriced_cnt",
    )


def _snapshot_prices(
    fund_days: DataFrame, calendar: DataFrame, closing_prices: DataFrame
) -> DataFrame:
    """Return non-null as-of prices per fund-day, with ``next_price`` and a prior-snapshot ``was_priced`` flag."""
    days = lookup_join(fund_days, calendar, ["bas_dd"]).select(
        "etf_code", F.explode(F.array("_prev", "bas_dd", "_next"))
    )
    expanded_fund_days = days.toDF("etf_code", "bas_dd").dropna().distinct()
    fund_window = Window.partitionBy("etf_code").orderBy("bas_dd")
    return (
        asof_join(expanded_fund_days, closing_prices, ["etf_code"], "bas_dd")
        .withColumn("next_price", F.lead("price").over(fund_window))
        .withColumn("was_priced", F.lag("price").over(fund_window).isNotNull())
        .where("price IS NOT NULL")
    )


def _aggregate_monthly(steps: DataFrame) -> DataFrame:
    """Aggregate open, priced positions from ``pair_consecutive_snapshots`` by customer and day, then by month."""
    factors = "collect_list(struct(bas_dd, 1 + try_divide(gain, base) AS factor)) FILTER (WHERE base > 0)"
    return (
        steps.where("before IS NOT NULL OR after.was_priced")
        .selectExpr(
            "customer_id",
            "bas_dd",
            "zeroifnull(before.qty) AS prev_qty",
            "zeroifnull(after.qty) AS qty",
            "zeroifnull(before.price) AS prev_price",
            "coalesce(after.price, before.next_price) AS price",
        )
        .groupBy("customer_id", "bas_dd")
        .agg(
            F.expr("sum(prev_qty * prev_price) AS base"),
            F.expr("sum(prev_qty * (price - prev_price)) AS gain"),
            F.expr("sum((qty - prev_qty) * price) AS flow"),
        )
        .groupBy(
            "customer_id", F.substring("bas_dd", 1, len("yyyy-mm")).alias("bas_month")
        )
        .agg(
            F.expr("sum(gain) AS market_gain"),
            F.expr("sum(flow) AS net_purchase"),
            F.expr("count_if(base > 0) AS invested_days"),
            F.expr(
                f"reduce(sort_array({factors}).factor, double(NULL), (a, b) -> nvl(a, 1) * b) AS growth_factor"
            ),
        )
    )


def monthly_performance(silver: Silver) -> DataFrame:
    """Compute market gain, net purchases and the time-weighted growth factor per customer and month.

    Each snapshot is compared with the previous one, using the latest positive prices as of each day. Funds without a
    price on the earlier day are excluded. Prices are forward-filled once per fund and day, and the comparison and
    the daily and monthly aggregations share one shuffle by customer.
    """
    position_keys = ["customer_id", "etf_code"]
    fund_day_keys = ["etf_code", "bas_dd"]
    fund_days = materialize(silver.holdings.select(*fund_day_keys).distinct())
    calendar = build_snapshot_calendar(fund_days, "bas_dd")
    prices = materialize(
        _snapshot_prices(fund_days, calendar, silver.prices.where("price > 0"))
    )
    splits = split_by_owner_skew(
        silver.holdings.select(*position_keys, "bas_dd", "qty").where("qty > 0"),
        *position_keys,
    )
    priced_splits = (split.gathered_with(prices, fund_day_keys) for split in splits)
    snapshot_pairs = (
        pair_consecutive_snapshots(df, position_keys, "bas_dd", calendar)
        for df in priced_splits
    )
    return reduce(DataFrame.union, map(_aggregate_monthly, snapshot_pairs))


def _get_latest_values(df: DataFrame, key: str, *value_columns: str) -> DataFrame:
    return get_latest_rows(
        df.select(key, "bas_dd", *value_columns), [key], ["bas_dd"]
    ).drop("bas_dd")


def _get_latest_portfolios(silver: Silver) -> DataFrame:
    """Return each customer's latest holdings date, with an array of that day's open positions and their total value.

    History is first deduplicated to one row per customer and fund, which bounds window partition and array sizes.
    """
    position_keys = ["customer_id", "etf_code"]
    listings = silver.funds.selectExpr(
        "isu_cd AS etf_code", "bas_dd", "isu_nm AS etf_name"
    )
    names = _get_latest_values(listings, "etf_code", "etf_name")
    prices = _get_latest_values(silver.prices, "etf_code", "price")
    holding_struct = "struct(etf_code, etf_name, qty, price)"
    return (
        get_latest_rows(
            silver.holdings.select(*position_keys, "bas_dd", "qty"),
            position_keys,
            ["bas_dd"],
        )
        .transform(
            lookup_join, names.join(prices, "etf_code", "full"), ["etf_code"], "left"
        )
        .withColumn(
            "holdings_dd", F.max("bas_dd").over(Window.partitionBy("customer_id"))
        )
        .where("bas_dd = holdings_dd")
        .groupBy("customer_id", "holdings_dd")
        .agg(
            F.expr(
                f"sort_array(collect_list({holding_struct}) FILTER (WHERE qty > 0)) AS holdings"
            ),
            F.expr("sum(qty * price) FILTER (WHERE qty > 0) AS etf_eval_amt"),
        )
    )


def portfolio_summary(silver: Silver) -> DataFrame:
    """Return one row per customer with their latest profile, cash and holdings, valued at each fund's latest price."""
    return (
        _get_latest_values(
            silver.customers, "customer_id", "customer_grade", "risk_profile_name"
        )
        .join(
            _get_latest_values(silver.cash, "customer_id", "cash_amt"),
            "customer_id",
            "left",
        )
        .join(_get_latest_portfolios(silver), "customer_id", "left")
        .fillna(0, ["cash_amt", "etf_eval_amt"])
        .withColumn("holdings", F.coalesce("holdings", F.array()))
        .withColumn("total_asset", F.expr("cash_amt + etf_eval_amt"))
    )


def refresh_portfolio_summary(namespace: Namespace, silver: Silver) -> DataFrame:
    """Overwrite the gold summary table, sorted within partitions to enable data skipping on customer lookups."""
    summary = portfolio_summary(silver).sortWithinPartitions("customer_id")
    return namespace.table("gold", SUMMARY_TABLE).overwrite(summary)


def portfolio_value_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily portfolio values, forward-filling grades and prices."""
    return daily_values(Silver.from_landing(spark, data_dir, reused=[HOLDINGS]))


def portfolio_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer's monthly fund value change into market gain and net purchases, and compound returns."""
    return monthly_performance(Silver.from_landing(spark, data_dir, reused=[HOLDINGS]))


def customer_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the one-row-per-customer summary used for assistant lookups."""
    return refresh_portfolio_summary(
        Namespace.scratch(spark), Silver.from_landing(spark, data_dir)
    )
