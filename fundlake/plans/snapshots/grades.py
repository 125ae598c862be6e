"""Age-weighted random assignment of customer grades and risk levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.draws import uniform
from fundlake.functions.lookup import band, lookup
from fundlake.plans.profiles import GENERAL_GRADE
from fundlake.plans.snapshots.policy import DEFAULT_POLICY, Policy
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import CUSTOMERS

# Score derived from the uniform sample u. Earlier birth years lower the score, and lower scores map to higher grades.
SCORE_SQL = "u * (0.3D + 0.7D * (birth_year - 1950D) / 40)"
GRADE_SCORE_BOUNDS = {"VVIP": 0.05, "VIP": 0.20, "GOLD": 0.50}

# The two possible risk levels for each grade, chosen with equal probability.
RISK_LEVEL_CHOICES = {
    "VVIP": (1, 2),
    "VIP": (1, 2),
    "GOLD": (2, 4),
    GENERAL_GRADE: (3, 5),
}


def sample_grades(customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Assign a grade and risk level from uniform samples ``u`` and ``v`` to each master row with a birth year."""
    risk_levels = lookup(
        "new_grade",
        {grade: F.lit(list(levels)) for grade, levels in RISK_LEVEL_CHOICES.items()},
    )
    return (
        customers.where("birth_year IS NOT NULL")
        .select("bas_dd", "customer_id", "birth_year")
        .withColumn("u", uniform(policy.seed, "grade", *CUSTOMERS.keys))
        .withColumn("v", uniform(policy.seed, "risk level", *CUSTOMERS.keys))
        .withColumn("score", F.expr(SCORE_SQL))
        .withColumn("new_grade", band("score", GRADE_SCORE_BOUNDS, GENERAL_GRADE))
        .withColumn("new_risk_level", F.get(risk_levels, F.expr("if(v < 0.5, 0, 1)")))
    )


def age_weighted_grade_banding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a new grade and risk level for every row of the customer master."""
    return sample_grades(LandingZone(spark, data_dir).current(CUSTOMERS))
