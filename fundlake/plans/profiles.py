"""The broker's customer grades and risk profiles."""

from pyspark.sql import DataFrame

from fundlake.functions.lookup import lookup

# Grades ordered from highest to lowest; the last is the general grade.
GENERAL_GRADE = "일반"
GRADES = ("VVIP", "VIP", "GOLD", GENERAL_GRADE)

# Risk profiles ordered from aggressive to conservative.
RISK_PROFILE_NAMES = {
    1: "공격투자형",
    2: "적극투자형",
    3: "위험중립형",
    4: "안정추구형",
    5: "안정형",
}
NEUTRAL_RISK_LEVEL = 3

SEGMENT = ("customer_grade", "risk_profile_level")


def fill_profile_defaults(customers: DataFrame) -> DataFrame:
    """Default null grades to general and null risk levels to neutral. Unrecognized values are left unchanged."""
    return customers.fillna(
        {"customer_grade": GENERAL_GRADE, "risk_profile_level": NEUTRAL_RISK_LEVEL}
    )


def with_risk_profile_name(customers: DataFrame) -> DataFrame:
    """Add the ``risk_profile_name`` for each risk level, or null if the level is unknown."""
    return customers.withColumn(
        "risk_profile_name", lookup("risk_profile_level", RISK_PROFILE_NAMES)
    )
