"""Fund popularity by holder count, market value, customer segment and co-occurrence."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.cooccurrence import top_cooccurring_items
from fundlake.operators.joins import lookup_join
from fundlake.operators.ranking import top_k_unowned, number_rows, top_k
from fundlake.plans.lakehouse import gold
from fundlake.plans.lakehouse.silver import Silver
from fundlake.plans.profiles import SEGMENT, fill_profile_defaults
from fundlake.runtime import materialize

CUSTOMER_DAY_KEYS = ["customer_id", "bas_dd"]
FUND_DAY_KEYS = ["bas_dd", "etf_code"]


def _open_positions(silver: Silver) -> DataFrame:
    return silver.holdings.where("qty > 0").select(
        *CUSTOMER_DAY_KEYS, "etf_code", "qty"
    )


def _fund_names(silver: Silver) -> DataFrame:
    return silver.funds.selectExpr("bas_dd", "isu_cd AS etf_code", "isu_nm AS etf_name")


def _segments(silver: Silver) -> DataFrame:
    return fill_profile_defaults(silver.customers).select(*CUSTOMER_DAY_KEYS, *SEGMENT)


def most_held(
    spark: SparkSession, gold_schema: str, k: int = 10, view: str = gold.PORTFOLIO_VIEW
) -> DataFrame:
    """Return the top ``k`` fund-days by holder count from the gold portfolio view, excluding unnamed funds."""
    return (
        spark.table(f"{gold_schema}.{view}")
        .where("qty > 0 AND etf_name IS NOT NULL")
        .groupBy(*FUND_DAY_KEYS, "etf_name", "idx_ind_nm")
        # The view has one row per day, customer and fund, so the row count equals the distinct holder count.
        .agg(F.count("*").alias("holder_cnt"))
        .orderBy(F.desc("holder_cnt"), *FUND_DAY_KEYS)
        .limit(k)
    )


def holding_weights(silver: Silver) -> DataFrame:
    """Return holder count, quantity, value and share of the day's total value per master snapshot date and fund."""
    silver = silver.on_master_days()
    fund_values = materialize(
        _open_positions(silver)
        .join(silver.customers, CUSTOMER_DAY_KEYS, "left_semi")
        .groupBy(*FUND_DAY_KEYS)
        .agg(F.count("*").alias("holder_cnt"), F.sum("qty").alias("total_qty"))
        .join(_fund_names(silver), FUND_DAY_KEYS, "left")
        .join(silver.prices, FUND_DAY_KEYS, "left")
        .withColumn("etf_eval_amt", F.expr("zeroifnull(total_qty * price)"))
        .select(*FUND_DAY_KEYS, "etf_name", "holder_cnt", "total_qty", "etf_eval_amt")
    )
    daily_totals = fund_values.groupBy("bas_dd").agg(
        F.sum("etf_eval_amt").alias("day_value")
    )
    weight = F.try_divide("etf_eval_amt", "day_value").alias("weight")
    return lookup_join(fund_values, daily_totals, ["bas_dd"]).select(
        *fund_values.columns, weight
    )


def segment_favourites(silver: Silver, k: int = 5) -> DataFrame:
    """Return the ``k`` most held named funds and their holder share per master snapshot date, grade and risk level."""
    silver = silver.on_master_days()
    segments = _segments(silver)
    group_keys = ["bas_dd", *SEGMENT]
    holder_counts = (
        _open_positions(silver)
        .join(segments, CUSTOMER_DAY_KEYS)
        .groupBy(*group_keys, "etf_code")
        .agg(F.count("*").alias("holder_cnt"))
        .join(_fund_names(silver).where("etf_name IS NOT NULL"), FUND_DAY_KEYS)
    )
    return (
        top_k(
            holder_counts,
            group_keys,
            [F.desc("holder_cnt"), "etf_code"],
            k,
            "fund_rank",
        )
        .join(
            segments.groupBy(*group_keys).agg(F.count("*").alias("customer_cnt")),
            group_keys,
        )
        .withColumn("holder_share", F.expr("holder_cnt / customer_cnt"))
        .select(
            *group_keys,
            "fund_rank",
            "etf_code",
            "etf_name",
            "holder_cnt",
            "holder_share",
        )
    )


def suggestions(silver: Silver, k: int = 3) -> DataFrame:
    """For each customer in the latest master snapshot, return their segment's top ``k`` funds that they do not hold."""
    silver = silver.on_latest_master_day()
    segments = _segments(silver)
    positions = materialize(
        _open_positions(silver).join(segments, CUSTOMER_DAY_KEYS).drop("bas_dd", "qty")
    )
    holder_counts = positions.groupBy(*SEGMENT, "etf_code").agg(
        F.count("*").alias("holder_cnt")
    )
    ranking = number_rows(holder_counts, [F.desc("holder_cnt"), "etf_code"], SEGMENT)
    suggested_funds = top_k_unowned(
        segments, positions, ranking, "customer_id", "etf_code", k, SEGMENT
    )
    return suggested_funds.selectExpr(
        "customer_id", "pick AS suggestion_rank", "etf_code", "holder_cnt"
    )


def holders(holdings: DataFrame) -> DataFrame:
    """Return the distinct customer-fund pairs with a positive quantity on any day, materialized for reuse."""
    return materialize(
        holdings.where("qty > 0").select("customer_id", "etf_code").distinct()
    )


def held_together(silver: Silver, k: int = 5) -> DataFrame:
    """Return each fund's top ``k`` co-held funds, with the share of its holders who have also held them."""
    return top_cooccurring_items(
        holders(silver.holdings), "customer_id", "etf_code", k
    ).selectExpr(
        "etf_code",
        "partner_rank AS neighbor_rank",
        "partner AS neighbor_code",
        "shared_cnt",
        "shared_cnt / member_cnt AS shared_share",
    )


def top_held_etfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten fund-days with the most holders, using a temporary portfolio view over the landing zone."""
    view = f"{gold.PORTFOLIO_VIEW}_{uuid.uuid4().hex}"
    gold.build_portfolio(
        Silver.from_landing(spark, data_dir).on_master_days(), priced=False
    ).createGlobalTempView(view)
    try:
        return most_held(
            spark, spark.conf.get("spark.sql.globalTempDatabase"), view=view
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def etf_holding_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's weight in the total value of customer holdings."""
    return holding_weights(Silver.from_landing(spark, data_dir))


def segment_etf_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most held funds in each grade and risk segment as recommendation candidates."""
    return segment_favourites(Silver.from_landing(spark, data_dir))


def customer_etf_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest to each customer three funds that are popular in their segment."""
    return suggestions(Silver.from_landing(spark, data_dir))


def etf_coholding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most frequently co-held funds for each fund."""
    return held_together(Silver.from_landing(spark, data_dir))
