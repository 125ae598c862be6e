"""Price metrics per fund. A fund has one row per day, so window partitions are bounded by the number of days."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.numbers import total
from fundlake.plans.lakehouse.silver import Silver

# Minimum number of daily returns and minimum index variance for a meaningful leverage estimate.
MIN_RETURN_DAYS = 3
MIN_INDEX_VARIANCE = 1e-18


def price_summary(silver: Silver) -> DataFrame:
    """Return each fund's latest quote, closing price range and total turnover."""
    quote = "struct(bas_dd AS last_bas_dd, isu_nm, tdd_clsprc AS last_close, nav AS last_nav)"
    measures = {
        "priced_days": F.count("tdd_clsprc"),
        "avg_close": F.avg("tdd_clsprc"),
        "min_close": F.min("tdd_clsprc"),
        "max_close": F.max("tdd_clsprc"),
        "total_volume": total("acc_trdvol"),
        "total_value": total("acc_trdval"),
    }
    trades = silver.trades_through("acc_trdval")
    summary = trades.groupBy("isu_cd").agg(
        F.expr(f"max({quote}) FILTER (WHERE tdd_clsprc IS NOT NULL) AS quote"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return summary.select(
        "isu_cd",
        "quote.isu_nm",
        "quote.last_bas_dd",
        "quote.last_close",
        "quote.last_nav",
        *measures,
    )


def stability(silver: Silver) -> DataFrame:
    """Compute each fund's total return, daily volatility and maximum drawdown over days with a positive price."""
    fund_window = Window.partitionBy("isu_cd").orderBy("bas_dd")
    price = F.col("tdd_clsprc")
    return (
        silver.trades_through("tdd_clsprc")
        .where(price > 0)
        .withColumns(
            {
                "daily_return": price / F.lag(price).over(fund_window) - 1,
                "drawdown": 1 - price / F.max(price).over(fund_window),
            }
        )
        .groupBy("isu_cd")
        .agg(
            F.count("*").alias("price_days"),
            (F.max_by(price, "bas_dd") / F.min_by(price, "bas_dd") - 1).alias(
                "total_return"
            ),
            F.stddev_samp("daily_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def index_tracking(silver: Silver) -> DataFrame:
    """Compute each fund's price deviation from net asset value (NAV) and how closely its NAV tracks the index.

    ``leverage`` is the regression slope of the fund's daily returns on the index's, and ``tracking_error`` is the
    standard deviation of the residuals. All steps share one shuffle by fund.
    """
    fund_window = Window.partitionBy("isu_cd")
    preceding_window = fund_window.orderBy("bas_dd").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_return(column: str) -> Column:
        level = F.when(F.expr("nav > 0 AND obj_stkprc_idx > 0"), F.col(column))
        return level / F.last(level, ignorenulls=True).over(preceding_window) - 1

    variance = F.var_samp("of_index").over(fund_window)
    is_estimable = (F.count("of_fund").over(fund_window) >= MIN_RETURN_DAYS) & (
        variance >= MIN_INDEX_VARIANCE
    )
    nav_gap = F.expr(
        "if(tdd_clsprc > 0 AND nav > 0, abs(tdd_clsprc - nav) / nav, NULL)"
    )
    return (
        silver.trades_through("obj_stkprc_idx")
        .withColumns(
            {
                "gap": nav_gap,
                "of_fund": compute_return("nav"),
                "of_index": compute_return("obj_stkprc_idx"),
            }
        )
        .withColumn(
            "slope",
            F.when(
                is_estimable,
                F.covar_samp("of_fund", "of_index").over(fund_window) / variance,
            ),
        )
        .groupBy("isu_cd")
        .agg(
            F.count("gap").alias("gap_days"),
            F.avg("gap").alias("avg_nav_gap"),
            F.max("gap").alias("max_nav_gap"),
            F.count("of_fund").alias("return_days"),
            F.max("slope").alias("leverage"),
            F.expr("stddev_samp(of_fund - slope * of_index) AS tracking_error"),
        )
    )


def etf_latest_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each fund's latest price and its trading activity over the whole period."""
    return price_summary(Silver.from_landing(spark, data_dir))


def etf_stability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure return, volatility and drawdown to distinguish stable funds from leveraged ones."""
    return stability(Silver.from_landing(spark, data_dir))


def etf_index_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each fund tracks its index and NAV to identify leveraged and inverse funds."""
    return index_tracking(Silver.from_landing(spark, data_dir))
