"""Customer grade prediction from portfolio features, to impute missing grades more accurately than the default."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.lookup import lookup
from fundlake.plans.lakehouse.silver import Silver, filter_by_days
from fundlake.plans.profiles import GENERAL_GRADE, GRADES
from fundlake.runtime import materialize

FEATURES = (
    "birth_year",
    "join_day",
    "cash_amt",
    "holding_cnt",
    "min_qty",
    "avg_qty",
    "max_qty",
)

# Decision trees split on thresholds, so a sentinel far below all real values can represent a missing feature.
MISSING_SENTINEL = -1e30


def build_grade_features(silver: Silver) -> DataFrame:
    """Return each master row's grade and ``features``: birth year, join date, and same-day cash and holdings."""
    silver = silver.on_master_days()
    join_keys = ["customer_id", "bas_dd"]
    holding_stats = (
        silver.holdings.where("qty > 0")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("holding_cnt"),
            F.min("qty").alias("min_qty"),
            F.avg("qty").alias("avg_qty"),
            F.max("qty").alias("max_qty"),
        )
    )
    features_sql = ", ".join(
        f"coalesce(double({name}), {MISSING_SENTINEL})" for name in FEATURES
    )
    return (
        silver.customers.withColumn(
            "join_day", F.expr("unix_date(try_cast(join_date AS date))")
        )
        .join(silver.cash.select(*join_keys, "cash_amt"), join_keys, "left")
        .join(holding_stats, join_keys, "left")
        .selectExpr(*join_keys, "customer_grade", f"array({features_sql}) AS features")
    )


def predict_latest_grades(
    silver: Silver, max_depth: int = 6, seed: int = 42
) -> DataFrame:
    """Predict grades for the latest customer snapshot, using a decision tree trained only on earlier snapshots."""
    examples = materialize(build_grade_features(silver)).withColumn(
        "features", array_to_vector("features")
    )
    latest_day = examples.agg(F.max("bas_dd")).first()[0]
    label = lookup(
        "customer_grade", {grade: float(index) for index, grade in enumerate(GRADES)}
    )
    train_df = (
        examples.where(F.col("bas_dd") < latest_day)
        .select("features", label.alias("label"))
        .dropna()
    )

    customers = filter_by_days(examples, [latest_day])
    predicted_grade = F.lit(GENERAL_GRADE)
    if not train_df.isEmpty():
        model = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=5, seed=seed
        ).fit(train_df)
        customers = model.transform(customers)
        predicted_grade = lookup("prediction", dict(enumerate(GRADES)))
    return customers.select(
        "customer_id", "customer_grade", predicted_grade.alias("predicted_grade")
    )


def customer_grade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted grade of every customer in the latest master snapshot."""
    return predict_latest_grades(Silver.from_landing(spark, data_dir))
