"""Limits and probabilities used to generate derived snapshots."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.days import parse_iso_date
from fundlake.functions.draws import uniform
from fundlake.functions.lookup import lookup
from fundlake.functions.numbers import clip, null_to_zero
from fundlake.plans.profiles import (
    GENERAL_GRADE,
    NEUTRAL_RISK_LEVEL,
    fill_profile_defaults,
)


class GradeLimits(NamedTuple):
    """Inclusive ranges for a customer's cash (KRW), number of funds and units per fund."""

    min_cash: int
    max_cash: int
    min_etf: int
    max_etf: int
    min_qty: int
    max_qty: int


GRADE_LIMITS = {
    "VVIP": GradeLimits(50_000_000, 800_000_000, 7, 10, 50, 300),
    "VIP": GradeLimits(20_000_000, 300_000_000, 5, 7, 30, 200),
    "GOLD": GradeLimits(5_000_000, 120_000_000, 3, 5, 10, 120),
    GENERAL_GRADE: GradeLimits(100_000, 30_000_000, 1, 3, 1, 50),
}

# Daily probability of buying one additional fund, by risk level.
PURCHASE_PROBABILITIES = {1: 0.30, 2: 0.22, 3: 0.15, 4: 0.12, 5: 0.10}


class Drift(NamedTuple):
    """The daily probability that a value changes, and its maximum relative change."""

    probability: float
    max_ratio: float

    def ratio(self, seed: int, *keys: str) -> Column:
        """Sample a row's relative change uniformly within +/- ``max_ratio``; null for unchanged rows."""
        should_change = uniform(seed, "changes", *keys) < self.probability
        return F.when(
            should_change,
            (2 * uniform(seed, "change size", *keys) - 1) * self.max_ratio,
        )


@dataclass(frozen=True)
class Policy:
    """Configuration for derived snapshots. Output is deterministic for a given policy and input."""

    seed: int = 42
    cash_drift: Drift = Drift(0.35, 0.25)
    quantity_drift: Drift = Drift(0.30, 0.30)
    opening_cash_spread: float = 0.8
    grade_limits: Mapping[str, GradeLimits] = field(default_factory=GRADE_LIMITS.copy)
    purchase_probabilities: Mapping[int, float] = field(
        default_factory=PURCHASE_PROBABILITIES.copy
    )

    def limits_of(self, customers: DataFrame) -> DataFrame:
        """Return the key, grade, ``GradeLimits`` columns and ``prob_new_etf`` for each customer master row.

        Unknown grades fall back to the general limits, and unknown risk levels to the neutral probability.
        """
        limit_cols = []
        for index, name in enumerate(GradeLimits._fields):
            limit_by_grade = {
                grade: limits[index] for grade, limits in self.grade_limits.items()
            }
            default_limit = limit_by_grade.pop(GENERAL_GRADE)
            limit = lookup("customer_grade", limit_by_grade, default_limit)
            limit_cols.append(
                limit.cast("bigint" if name.endswith("cash") else "int").alias(name)
            )
        prob_by_risk = self.purchase_probabilities
        prob_col = lookup(
            "risk_profile_level", prob_by_risk, prob_by_risk[NEUTRAL_RISK_LEVEL]
        ).alias("prob_new_etf")
        profiles = fill_profile_defaults(customers)
        return profiles.select(
            "customer_id", "bas_dd", "customer_grade", *limit_cols, prob_col
        )


DEFAULT_POLICY = Policy()


def shift_to_next_day(snapshot: DataFrame) -> DataFrame:
    """Advance ``bas_dd`` by one day. Invalid dates become null."""
    return snapshot.withColumn(
        "bas_dd", F.date_add(parse_iso_date(F.col("bas_dd")), 1).cast("string")
    )


def apply_drift(value_col: str, min_col: str, max_col: str) -> Column:
    """Apply the relative ``change_ratio`` to an integer column, truncating the delta toward zero.

    The result is clipped to the bounds even if the value did not change.
    """
    amount = F.col(value_col).cast("double")
    return clip(
        amount + (amount * null_to_zero("change_ratio")).cast("bigint"),
        min_col,
        max_col,
    )
