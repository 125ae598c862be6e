"""Jobs that load a data directory into an empty lakehouse and return the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.stacking import stack
from fundlake.plans.lakehouse import gold
from fundlake.plans.lakehouse.bronze import (
    INGESTION_COLUMNS,
    summarize_ingestion,
    add_ingestion_metadata,
)
from fundlake.plans.lakehouse.layers import Lakehouse
from fundlake.runtime import run_concurrently
from fundlake.sources import specs
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import LAKEHOUSE_TABLES, TableSpec


def _read_bronze_tables(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    return {
        name: lakehouse.bronze_table(spec).read()
        for name, spec in LAKEHOUSE_TABLES.items()
    }


def row_counts(lakehouse: Lakehouse) -> DataFrame:
    """Return the row count of every table and view in a lakehouse."""
    tables_by_layer = {
        "bronze": _read_bronze_tables(lakehouse),
        "silver": {
            name: lakehouse.silver_table(spec).read()
            for name, spec in LAKEHOUSE_TABLES.items()
        },
        "gold": {name: lakehouse.view(name) for name in gold.VIEWS},
    }
    count_expr = F.count("*").alias("row_cnt")
    counts_by_layer = {
        layer: stack(
            {name: df.agg(count_expr) for name, df in tables.items()}, "table_name"
        )
        for layer, tables in tables_by_layer.items()
    }
    return stack(counts_by_layer, "layer")


def lakehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers twice on the same input and return row counts: bronze doubles, silver and gold are idempotent."""
    lakehouse = Lakehouse.scratch(spark)
    landing = LandingZone(spark, data_dir)
    lakehouse.run(landing)
    lakehouse.run(landing)
    return row_counts(lakehouse)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the five landing tables to bronze, and summarise the ingested rows by table and day."""
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.run(LandingZone(spark, data_dir), layers=["bronze"])
    return summarize_ingestion(_read_bronze_tables(lakehouse))


def _load_silver(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.ingest(spec, LandingZone(spark, data_dir))
    lakehouse.merge(spec, lakehouse.bronze_table(spec).read())
    return lakehouse.silver_table(spec).read().drop(*INGESTION_COLUMNS)


def silver_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer master through bronze into silver: one row per customer and snapshot day."""
    return _load_silver(spark, data_dir, specs.CUSTOMERS)


def silver_cash_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cash through bronze into silver: the latest balance per customer and day."""
    return _load_silver(spark, data_dir, specs.CASH)


def silver_etf_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load holdings through bronze into silver: the latest quantity per customer, day and fund."""
    return _load_silver(spark, data_dir, specs.HOLDINGS)


def silver_etf_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fund master through bronze into silver, casting listed shares to a numeric type."""
    return _load_silver(spark, data_dir, specs.FUNDS)


def silver_etf_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load market data through bronze into silver, casting its fifteen measures to numeric types."""
    return _load_silver(spark, data_dir, specs.TRADES)


def _publish_views(
    spark: SparkSession, data_dir: str, tables: list[TableSpec], view_names: list[str]
) -> DataFrame:
    """Load silver directly from landing, since no view reads bronze, then publish the views and return the last one."""
    lakehouse = Lakehouse.scratch(spark)
    landing = LandingZone(spark, data_dir)
    run_concurrently(
        spark,
        lambda spec: lakehouse.merge(spec, add_ingestion_metadata(landing.read(spec))),
        tables,
    )
    for view_name in view_names:
        lakehouse.publish(view_name)
    return lakehouse.view(view_names[-1])


def gold_customer_portfolio_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of cash and holdings, with fund names and prices, per customer and snapshot day."""
    return _publish_views(
        spark, data_dir, [*LAKEHOUSE_TABLES.values()], [gold.PORTFOLIO_VIEW]
    )


def gold_asset_allocation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view that aggregates the portfolio view by customer and snapshot day."""
    return _publish_views(
        spark,
        data_dir,
        [*LAKEHOUSE_TABLES.values()],
        [gold.PORTFOLIO_VIEW, gold.ALLOCATION_VIEW],
    )


def gold_etf_market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of each fund's daily price, net asset value, turnover and market cap."""
    return _publish_views(spark, data_dir, [specs.TRADES], [gold.MARKET_VIEW])
