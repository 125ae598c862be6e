"""Gold layer: the three views that dashboards and assistants query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.plans.lakehouse.silver import Silver
from fundlake.sources import specs
from fundlake.sources.tables import BY_DAY

PORTFOLIO_VIEW = "vw_customer_portfolio_daily"
ALLOCATION_VIEW = "vw_customer_asset_allocation_daily"
MARKET_VIEW = "vw_etf_market_daily"
VIEWS = (PORTFOLIO_VIEW, ALLOCATION_VIEW, MARKET_VIEW)

# Union and aggregate fund names and prices so that Spark can estimate their size and broadcast them when small.
# Otherwise they join to holdings in a single shuffle join, where Spark can split partitions skewed by a popular fund.
# The customer joins come last, so the output is already partitioned for the allocation aggregate.
PORTFOLIO_SQL = """
WITH quotes AS (
    SELECT bas_dd, isu_cd AS etf_code, max(isu_nm) AS etf_name, max(idx_ind_nm) AS idx_ind_nm,
        max(tdd_clsprc) AS tdd_clsprc
    FROM (
        SELECT isu_cd, bas_dd, isu_nm, idx_ind_nm, NULL AS tdd_clsprc FROM {etf_master}
        UNION ALL
        SELECT isu_cd, bas_dd, NULL, NULL, tdd_clsprc FROM {etf_trades}
    )
    GROUP BY isu_cd, bas_dd
), positions AS (
    SELECT bas_dd, customer_id, etf_code, etf_name, idx_ind_nm, qty, tdd_clsprc,
        qty * tdd_clsprc AS etf_eval_amt
    FROM {customer_etf_portfolio} AS holdings LEFT JOIN quotes USING (etf_code, bas_dd)
)
SELECT bas_dd, customer_id, customer_grade, risk_profile_level, risk_profile_name, cash_amt,
    etf_code, etf_name, idx_ind_nm, qty, tdd_clsprc, etf_eval_amt,
    zeroifnull(cash_amt) + zeroifnull(etf_eval_amt) AS est_total_asset
FROM {customer_master} AS customers
LEFT JOIN positions USING (customer_id, bas_dd)
LEFT JOIN {customer_cash_portfolio} AS cash USING (customer_id, bas_dd)
"""

# This aggregates the portfolio view, so cash is counted once per holding. The asset reports count it only once.
ALLOCATION_SQL = """
SELECT bas_dd, customer_id, customer_grade, risk_profile_name,
    zeroifnull(sum(cash_amt)) AS cash_amt,
    zeroifnull(sum(etf_eval_amt)) AS etf_eval_amt,
    sum(est_total_asset) AS total_asset
FROM {portfolio}
GROUP BY ALL
"""

MARKET_SQL = """
SELECT bas_dd, isu_cd, isu_nm, idx_ind_nm, tdd_clsprc, nav, fluc_rt, acc_trdvol, acc_trdval, mktcap
FROM {etf_trades}
"""


def create_view(
    spark: SparkSession, view_name: str, gold_schema: str, silver_schema: str
) -> None:
    """Create or replace a gold view over the stored silver tables.

    At query time, the portfolio view prunes partitions to the days present in the customer master.
    """
    customer_master = f"{silver_schema}.{specs.CUSTOMERS.name}"
    partition_filter = f"array_contains((SELECT collect_set({BY_DAY.column}) FROM {customer_master}), {BY_DAY.column})"
    pruned_tables = {
        name: f"(SELECT * FROM {silver_schema}.{name} WHERE {partition_filter})"
        for name in specs.LAKEHOUSE_TABLES
    }
    definitions = {
        PORTFOLIO_VIEW: PORTFOLIO_SQL.format_map(
            {**pruned_tables, specs.CUSTOMERS.name: customer_master}
        ),
        ALLOCATION_VIEW: ALLOCATION_SQL.format(
            portfolio=f"{gold_schema}.{PORTFOLIO_VIEW}"
        ),
        MARKET_VIEW: MARKET_SQL.format(
            etf_trades=f"{silver_schema}.{specs.TRADES.name}"
        ),
    }
    spark.sql(
        f"CREATE OR REPLACE VIEW {gold_schema}.{view_name} AS {definitions[view_name]}"
    )


def build_portfolio(silver: Silver, priced: bool = True) -> DataFrame:
    """Return the portfolio view's rows: the customer master joined to same-day cash and valued holdings.

    Reports that need no prices can pass ``priced=False`` to skip scanning the trades table.
    """
    return silver.customers.sparkSession.sql(
        PORTFOLIO_SQL,
        customer_master=silver.customers,
        customer_cash_portfolio=silver.cash,
        customer_etf_portfolio=silver.holdings,
        etf_master=silver.funds,
        etf_trades=silver.trades_through("tdd_clsprc").where(F.lit(priced)),
    )


def allocation(silver: Silver) -> DataFrame:
    """Return the allocation view's rows: the portfolio view aggregated by customer and day."""
    return silver.customers.sparkSession.sql(
        ALLOCATION_SQL, portfolio=build_portfolio(silver)
    )
