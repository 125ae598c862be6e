"""Data quality reports on rows that cleaning drops, values it sets to null, and unmatched references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.numbers import to_number_sql
from fundlake.operators.balancing import spread
from fundlake.operators.joins import lookup_join
from fundlake.operators.stacking import stack
from fundlake.plans.lakehouse.silver import Silver
from fundlake.sources.catalog import Namespace
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import LAKEHOUSE_TABLES, MARKET_MEASURES, TRADES, TableSpec


def summarize_cleaning(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count a raw table's null-key rows, distinct keys, duplicates and conflicting keys per business day.

    A key is conflicting if its rows differ in any column other than ``load_ts``. This is detected by comparing
    the min and max of a struct of those columns.
    """
    payload_sql = f"struct({', '.join(name for name in spec.columns if name not in (*spec.keys, 'load_ts'))})"
    valid_key_sql = " AND ".join(f"{key} IS NOT NULL" for key in spec.keys)
    key_stats = raw_df.groupBy(*spec.keys).agg(
        F.expr("count(*) AS copies"),
        F.expr(f"min({payload_sql}) != max({payload_sql}) AS conflicting"),
        F.expr("max(load_ts) AS load_ts"),
    )
    return key_stats.groupBy("bas_dd").agg(
        F.expr("sum(copies) AS row_cnt"),
        F.expr(f"sum(if({valid_key_sql}, 0, copies)) AS null_key_rows"),
        F.expr(f"count_if({valid_key_sql}) AS key_cnt"),
        F.expr(f"sum(if({valid_key_sql}, copies - 1, 0)) AS surplus_rows"),
        F.expr(f"count_if({valid_key_sql} AND conflicting) AS conflicting_keys"),
        F.expr("max(load_ts) AS last_load_ts"),
    )


def find_malformed_numbers(trades: DataFrame) -> DataFrame:
    """Return each non-blank market value that cannot be parsed as a number, with its raw row count."""
    malformed_sql = ", ".join(
        f"if(trim({name}) != '' AND ({to_number_sql(name)}) IS NULL, {name}, NULL) AS {name}"
        for name in MARKET_MEASURES
    )
    checked_df = trades.selectExpr(
        "bas_dd", "isu_cd", f"inline(array(struct({malformed_sql})))"
    )
    return (
        checked_df.where(F.coalesce(*MARKET_MEASURES).isNotNull())
        .unpivot(
            ["bas_dd", "isu_cd"], list(MARKET_MEASURES), "column_name", "raw_value"
        )
        .where("raw_value IS NOT NULL")
        .groupBy("bas_dd", "isu_cd", "column_name", "raw_value")
        .agg(F.count("*").alias("row_cnt"))
    )


def unmatched_holdings(silver: Silver) -> DataFrame:
    """Count per day the holdings that gold drops, or cannot name or value, due to a missing master row or price.

    The fund lookups run first so that holdings are aggregated per customer before the large customer master join.
    """
    join_keys = ["customer_id", "bas_dd"]
    listed_funds = silver.funds.selectExpr(
        "isu_cd AS etf_code", "true AS listed"
    ).distinct()
    priced_funds = silver.prices.selectExpr("etf_code", "bas_dd", "true AS priced")
    return (
        silver.holdings.select(*join_keys, "etf_code")
        .transform(lookup_join, listed_funds, ["etf_code"], "left")
        .transform(lookup_join, priced_funds, ["etf_code", "bas_dd"], "left")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("held"),
            F.count("listed").alias("listed"),
            F.count("priced").alias("priced"),
        )
        .join(
            silver.customers.selectExpr(*join_keys, "true AS in_gold"),
            join_keys,
            "left",
        )
        .join(
            silver.customers.selectExpr("customer_id", "true AS known").distinct(),
            "customer_id",
            "left",
        )
        .groupBy("bas_dd")
        .agg(
            F.expr("sum(held) AS holding_cnt"),
            F.expr("sum(if(in_gold, 0, held)) AS outside_gold_cnt"),
            F.expr("sum(if(known, 0, held)) AS unknown_customer_cnt"),
            F.expr("sum(held - listed) AS unknown_fund_cnt"),
            F.expr("sum(held - priced) AS unpriced_cnt"),
        )
    )


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, duplicates and conflicting versions per landing table and day."""
    landing = LandingZone(spark, data_dir)
    summaries = {
        name: summarize_cleaning(landing.read(spec), spec)
        for name, spec in LAKEHOUSE_TABLES.items()
    }
    return stack(summaries, "table_name")


def trades_number_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed market values that silver would cast to null."""
    malformed_df = find_malformed_numbers(
        spread(LandingZone(spark, data_dir).read(TRADES))
    )
    return (
        Namespace.scratch(spark)
        .table("quarantine", "etf_trades_numbers")
        .overwrite(malformed_df)
    )


def holdings_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per day the holdings whose customer, fund or price is missing."""
    return unmatched_holdings(Silver.from_landing(spark, data_dir))
