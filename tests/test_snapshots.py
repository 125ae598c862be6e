"""Test that derived snapshots satisfy their row-level rules and sample from the expected distributions."""

import math

import numpy as np
import pandas as pd

from fundlake.plans.landing.market import FALLBACK_CODES
from fundlake.plans.snapshots import cash, grades, holdings
from fundlake.plans.snapshots.policy import Policy
from fundlake.plans.snapshots.storing import store_day
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import CASH, CUSTOMERS, FUNDS, HOLDINGS
from tests.support.compare import (
    assert_mean_near,
    assert_same_rows,
    sorted_rows,
    sql_frame,
)
from tests.support.frames import make_df

LIMITS = pd.DataFrame(
    [
        ("VVIP", 50_000_000, 800_000_000, 7, 10, 50, 300),
        ("VIP", 20_000_000, 300_000_000, 5, 7, 30, 200),
        ("GOLD", 5_000_000, 120_000_000, 3, 5, 10, 120),
        ("other", 100_000, 30_000_000, 1, 3, 1, 50),
    ],
    columns=[
        "tier",
        "low_cash",
        "high_cash",
        "few_funds",
        "many_funds",
        "low_qty",
        "high_qty",
    ],
)


def read_snapshot(data_dir, definition, date_agg="max"):
    return sql_frame(
        data_dir,
        f"FROM {{{{{definition}}}}} QUALIFY bas_dd = {date_agg}(bas_dd) OVER ()",
    )


def master(data_dir, date_agg="max"):
    customers = read_snapshot(data_dir, "current_customers", date_agg)
    customers["tier"] = customers.customer_grade.where(
        customers.customer_grade.isin(LIMITS.tier), "other"
    )
    return customers[["customer_id", "tier", "risk_profile_level"]].merge(LIMITS)


def join_one_to_one(result_df, expected, join_keys):
    """Join a result to its input rows in pandas, asserting a one-to-one match with no unmatched rows."""
    actual = result_df.toPandas()
    joined = actual.merge(
        expected, on=join_keys, suffixes=("", "_before"), validate="1:1"
    )
    assert len(joined) == len(actual) == len(expected) > 0
    return joined


def assert_drift(pdf, value_col, previous, min_col, max_col, probability, max_ratio):
    previous = pdf[previous].astype(float)
    ratio = pdf.change_ratio
    np.testing.assert_array_equal(previous, pdf[f"{value_col}_before"].astype(float))
    drifted = previous + np.trunc(previous * ratio.fillna(0))
    assert (
        pdf[value_col] == drifted.fillna(pdf[min_col]).clip(pdf[min_col], pdf[max_col])
    ).all()
    assert set(pdf.bas_dd) == {"2026-03-08"}
    assert ratio.abs().max() <= max_ratio
    assert_mean_near(
        ratio.notna(), probability, math.sqrt(probability * (1 - probability))
    )
    assert_mean_near(ratio.dropna(), 0, max_ratio / math.sqrt(3))


def assert_uniform_integers(pdf, value_col, min_col, max_col):
    assert pdf[value_col].between(pdf[min_col], pdf[max_col]).all()
    for (low, high), group in pdf.groupby([min_col, max_col]):
        assert_mean_near(
            group[value_col],
            (low + high) / 2,
            math.sqrt(((high - low + 1) ** 2 - 1) / 12),
        )


def read_etf_universe(data_dir):
    return set(sql_frame(data_dir, "SELECT isu_cd FROM etf_master").isu_cd.dropna())


def test_cash_rolls_forward(spark, data_dir):
    expected = read_snapshot(data_dir, "current_cash").merge(master(data_dir))
    joined = join_one_to_one(
        cash.cash_roll_forward(spark, data_dir), expected, "customer_id"
    )
    assert_drift(joined, "cash_amt", "prev_cash", "low_cash", "high_cash", 0.35, 0.25)


def test_holdings_roll_forward(spark, data_dir):
    expected = read_snapshot(data_dir, "current_holdings").merge(master(data_dir))
    joined = join_one_to_one(
        holdings.holdings_roll_forward(spark, data_dir),
        expected,
        ["customer_id", "etf_code"],
    )
    assert_drift(joined, "qty", "prev_qty", "low_qty", "high_qty", 0.3, 0.3)


def test_opening_cash_is_log_normal_around_the_minimum(spark, data_dir):
    joined = join_one_to_one(
        cash.cash_opening_snapshot(spark, data_dir),
        master(data_dir, "min"),
        "customer_id",
    )
    assert (joined.min_cash == joined.low_cash).all() and (
        joined.max_cash == joined.high_cash
    ).all()
    expected = (joined.low_cash * np.exp(0.8 * joined.z)).clip(
        joined.low_cash, joined.high_cash
    )
    assert ((joined.cash_amt - expected).abs() <= 1).all()
    assert_mean_near(joined.z, 0, 1)
    assert_mean_near(joined.z.abs() < 1, 0.6827, 0.4654)


def test_opening_portfolios_have_k_distinct_listed_funds(spark, data_dir):
    customers = master(data_dir)
    etf_codes = sorted(read_etf_universe(data_dir))
    positions = (
        holdings.etf_sample_per_customer(spark, data_dir).toPandas().merge(customers)
    )
    assert set(positions.customer_id) == set(customers.customer_id) and set(
        positions.etf_code
    ) <= set(etf_codes)
    assert not positions.duplicated(["customer_id", "etf_code"]).any()
    assert (
        positions.groupby("customer_id").k.transform("size")
        == positions.k.clip(upper=len(etf_codes))
    ).all()
    assert_uniform_integers(
        positions.drop_duplicates("customer_id"), "k", "few_funds", "many_funds"
    )
    assert_uniform_integers(positions, "qty", "low_qty", "high_qty")
    assert_mean_near(
        positions.etf_code.isin(etf_codes[: len(etf_codes) // 2]),
        len(etf_codes) // 2 / len(etf_codes),
        0.5,
    )


def test_holdings_topup_is_planned_and_applied(spark, data_dir):
    customers = master(data_dir)
    current_holdings = read_snapshot(data_dir, "current_holdings").merge(
        customers[["customer_id"]]
    )
    holding_counts = (
        current_holdings.groupby("customer_id").size().rename("held").reset_index()
    )
    plan = join_one_to_one(
        holdings.holdings_topup_plan(spark, data_dir),
        holding_counts.merge(customers),
        "customer_id",
    )
    probabilities = plan.risk_profile_level.map(
        {1: 0.30, 2: 0.22, 4: 0.12, 5: 0.10}
    ).fillna(0.15)
    assert (plan.prob_new_etf == probabilities).all() and (
        plan.hold_cnt == plan.held
    ).all()
    assert (plan.min_etf == plan.few_funds).all() and (
        plan.max_etf == plan.many_funds
    ).all()
    assert (plan.n_new == np.maximum(plan.add_one, plan.few_funds - plan.held)).all()
    assert not plan.add_one[plan.held >= plan.many_funds].any()
    for probability, group in plan[plan.held < plan.many_funds].groupby("prob_new_etf"):
        assert_mean_near(
            group.add_one, probability, math.sqrt(probability * (1 - probability))
        )

    result_df = holdings.holdings_topup_apply(spark, data_dir)
    carried_holdings = join_one_to_one(
        result_df.where("origin = 'carried'"),
        current_holdings,
        ["customer_id", "etf_code"],
    )
    np.testing.assert_array_equal(
        carried_holdings.qty.astype(float), carried_holdings.qty_before.astype(float)
    )
    assert not result_df.toPandas().duplicated(["customer_id", "etf_code"]).any()
    new_holdings = result_df.where("origin = 'new'").toPandas().merge(customers)
    assert dict(new_holdings.groupby("customer_id").size()) == dict(
        plan[plan.n_new > 0].set_index("customer_id").n_new
    )
    assert set(new_holdings.etf_code) <= read_etf_universe(data_dir)
    assert_uniform_integers(new_holdings, "qty", "low_qty", "high_qty")


def test_next_day_holdings_are_the_union_of_drifted_holdings_and_purchases(
    spark, odd_dir
):
    columns = ["customer_id", "etf_code", "qty"]
    drifted_df = holdings.holdings_roll_forward(spark, odd_dir).select(columns)
    purchases_df = (
        holdings.holdings_topup_apply(spark, odd_dir)
        .where("origin = 'new'")
        .select(columns)
    )
    assert_same_rows(
        holdings.holdings_next_day(spark, odd_dir).select(columns),
        drifted_df.union(purchases_df),
    )


def test_grades_follow_the_age_weighted_score(spark, data_dir):
    customers = sql_frame(
        data_dir, "FROM {{current_customers}} WHERE birth_year IS NOT NULL"
    )
    joined = join_one_to_one(
        grades.age_weighted_grade_banding(spark, data_dir),
        customers,
        ["bas_dd", "customer_id"],
    )
    np.testing.assert_allclose(
        joined.score, joined.u * (0.3 + 0.7 * (joined.birth_year_before - 1950) / 40)
    )
    bands = np.searchsorted([0.05, 0.20, 0.50], joined.score, side="right")
    assert (joined.new_grade == np.array(["VVIP", "VIP", "GOLD", "일반"])[bands]).all()
    risk_levels = np.array([[1, 2], [1, 2], [2, 4], [3, 5]])
    assert (
        joined.new_risk_level == risk_levels[bands, (joined.v >= 0.5).astype(int)]
    ).all()
    for samples in (joined.u, joined.v):
        assert_mean_near(samples, 0.5, math.sqrt(1 / 12))


def test_snapshots_depend_on_seed_but_not_partitioning(spark, odd_dir):
    landing = LandingZone(spark, odd_dir)
    inputs = [landing.latest(spec) for spec in (HOLDINGS, CUSTOMERS, FUNDS)]
    expected = sorted_rows(holdings.generate_next_holdings(*inputs))
    assert (
        sorted_rows(
            holdings.generate_next_holdings(*(df.repartition(5) for df in inputs))
        )
        == expected
    )
    assert (
        sorted_rows(holdings.generate_next_holdings(*inputs, Policy(seed=1)))
        != expected
    )


def test_missing_previous_day_falls_back_to_opening_snapshot(spark, odd_dir, zone):
    customers_df = LandingZone(spark, odd_dir).latest(CUSTOMERS)
    empty_cash_df, empty_holdings_df, empty_funds_df = (
        make_df(spark, spec.schema, []) for spec in (CASH, HOLDINGS, FUNDS)
    )
    for _ in range(2):
        store_day(zone, CASH, cash.generate_next_cash(empty_cash_df, customers_df))
    columns = "customer_id", "bas_dd", "cash_amt"
    assert sorted_rows(zone.read(CASH), *columns) == sorted_rows(
        cash.generate_opening_cash(customers_df), *columns
    )
    opening_holdings = holdings.drift_holdings(
        empty_holdings_df, customers_df, empty_funds_df
    ).toPandas()
    assert opening_holdings.customer_id.nunique() == customers_df.count() and set(
        opening_holdings.etf_code
    ) <= set(FALLBACK_CODES)
