"""Fund recommendations by item-based collaborative filtering (Deshpande and Karypis, 2004).

The model lists each fund's most frequently co-held funds, weighted by the cosine similarity of their holder
sets. A customer's score for a fund is the sum of its weights in the neighbour lists of the funds they have held.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.cooccurrence import top_cooccurring_items
from fundlake.operators.joins import lookup_join
from fundlake.operators.ranking import top_k_unowned, number_rows, top_k
from fundlake.plans.analytics.popularity import holders
from fundlake.plans.lakehouse.silver import Silver
from fundlake.plans.replay import DEFAULT_CUTOFF

NEIGHBOURS = 20

# Overall popularity only breaks ties, and serves as a fallback for customers whose funds have few neighbours.
POPULARITY_WEIGHT = 1e-6


def recommend_by_popularity(interactions: DataFrame, k: int) -> DataFrame:
    """Recommend to each customer the ``k`` most widely held funds that they have not held."""
    ranking = number_rows(
        interactions.groupBy("etf_code").count(), [F.desc("count"), "etf_code"]
    )
    return top_k_unowned(
        interactions, interactions, ranking, "customer_id", "etf_code", k
    )


def recommend(
    interactions: DataFrame, k: int = 10, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Rank the top ``k`` funds that each customer has not held, given distinct (customer, fund) pairs."""
    pair_keys = ["customer_id", "etf_code"]
    similarities = top_cooccurring_items(
        interactions, "customer_id", "etf_code", neighbours
    ).selectExpr(
        "etf_code",
        "partner",
        "shared_cnt / sqrt(member_cnt) / sqrt(partner_member_cnt) AS weight",
    )
    candidates = lookup_join(interactions, similarities, ["etf_code"]).selectExpr(
        "customer_id", "partner AS etf_code", "weight"
    )
    popular = recommend_by_popularity(interactions, k).select(
        *pair_keys, (POPULARITY_WEIGHT / F.col("pick")).alias("weight")
    )
    scores = (
        candidates.unionByName(popular)
        .groupBy(*pair_keys)
        .agg(F.round(F.sum("weight"), 12).alias("score"))
        .join(interactions, pair_keys, "left_anti")
    )
    recommendations = top_k(
        scores, ["customer_id"], [F.desc("score"), "etf_code"], k, "rec_rank"
    )
    return recommendations.select("customer_id", "rec_rank", "etf_code", "score")


def etf_recommender(
    spark: SparkSession, data_dir: str, until: date = DEFAULT_CUTOFF.date()
) -> DataFrame:
    """Recommend ten funds to each customer, training only on holdings dated before ``until``."""
    holdings = Silver.from_landing(spark, data_dir).holdings
    return recommend(holders(holdings.where(F.col("bas_dd") < str(until))))
