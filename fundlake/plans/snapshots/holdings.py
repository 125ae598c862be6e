"""Holdings snapshots: sampling opening portfolios, applying quantity drift and adding new funds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.draws import uniform_to_int, uniform
from fundlake.operators.sampling import sample_per_member
from fundlake.operators.stacking import stack
from fundlake.plans.landing.market import FALLBACK_CODES
from fundlake.plans.snapshots.policy import (
    DEFAULT_POLICY,
    Policy,
    apply_drift,
    shift_to_next_day,
)
from fundlake.plans.snapshots.storing import store_day, store_in_scratch
from fundlake.runtime import literal_rows, materialize
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import CUSTOMERS, FUNDS, HOLDINGS


def fund_universe(funds: DataFrame) -> DataFrame:
    """Return the non-null ETF codes in the fund master, or the fallback codes if there are none."""
    codes = funds.selectExpr("isu_cd AS etf_code").dropna()
    if codes.isEmpty():
        return literal_rows(
            funds.sparkSession,
            [{"etf_code": code} for code in FALLBACK_CODES],
            "etf_code string",
        )
    return codes


def _sample_purchases(
    buyers: DataFrame,
    count_col: str,
    funds: DataFrame,
    seed: int,
    owned: DataFrame | None,
) -> DataFrame:
    """Return one row per buyer and newly sampled fund, with a random ``qty`` in the buyer's range."""
    purchases = sample_per_member(
        buyers,
        fund_universe(funds),
        member="customer_id",
        item="etf_code",
        count=count_col,
        draw=lambda draw_index: uniform(seed, "fund", *CUSTOMERS.keys, draw_index),
        owned=owned,
    )
    quantity = uniform_to_int(
        uniform(seed, "quantity", *HOLDINGS.keys), F.col("min_qty"), F.col("max_qty")
    )
    return purchases.withColumn("qty", quantity)


def generate_opening_holdings(
    customers: DataFrame, funds: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sample ``k`` distinct funds for each customer on their ``bas_dd``, with ``k`` drawn from the grade's range."""
    k = uniform_to_int(
        uniform(policy.seed, "fund count", *CUSTOMERS.keys),
        F.col("min_etf"),
        F.col("max_etf"),
    )
    purchases = _sample_purchases(
        policy.limits_of(customers).withColumn("k", k),
        "k",
        funds,
        policy.seed,
        owned=None,
    )
    return purchases.select("customer_id", "etf_code", "bas_dd", "k", "qty")


def drift_holdings(
    previous: DataFrame,
    customers: DataFrame,
    funds: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Roll ``previous`` forward one day with quantity drift, keeping only customers still in the master.

    Returns opening holdings if ``previous`` is empty.
    """
    if previous.isEmpty():
        return generate_opening_holdings(customers, funds, policy).selectExpr(
            "customer_id",
            "etf_code",
            "bas_dd",
            "int(NULL) AS prev_qty",
            "double(NULL) AS change_ratio",
            "qty",
        )
    return _drift(previous, customers, policy)


def _drift(previous: DataFrame, customers: DataFrame, policy: Policy) -> DataFrame:
    return (
        shift_to_next_day(previous)
        .join(policy.limits_of(customers).drop("bas_dd"), "customer_id")
        .withColumn(
            "change_ratio", policy.quantity_drift.ratio(policy.seed, *HOLDINGS.keys)
        )
        .select(
            "customer_id",
            "etf_code",
            "bas_dd",
            F.col("qty").alias("prev_qty"),
            "change_ratio",
            apply_drift("qty", "min_qty", "max_qty").cast("int").alias("qty"),
        )
    )


def plan_purchases(
    holdings: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the number of new funds per holder and day.

    Holders below their maximum add one with probability ``prob_new_etf``. Those below their minimum add enough
    to reach it.
    """
    should_purchase = uniform(policy.seed, "purchase", *CUSTOMERS.keys) < F.col(
        "prob_new_etf"
    )
    return (
        holdings.groupBy(*CUSTOMERS.keys)
        .agg(F.count("*").alias("hold_cnt"))
        .join(policy.limits_of(customers).drop("bas_dd"), "customer_id")
        .withColumn(
            "add_one", (F.expr("hold_cnt < max_etf") & should_purchase).cast("int")
        )
        .withColumn("n_new", F.expr("int(greatest(add_one, min_etf - hold_cnt))"))
    )


def top_up(
    holdings: DataFrame,
    customers: DataFrame,
    funds: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Union a day's holdings (``origin`` 'carried') with planned purchases ('new') for customers in the master."""
    columns = ["customer_id", "etf_code", "bas_dd", "qty"]
    existing = materialize(
        holdings.join(customers, "customer_id", "left_semi").select(*columns)
    )
    purchases = _sample_purchases(
        plan_purchases(existing, customers, policy),
        "n_new",
        funds,
        policy.seed,
        owned=existing,
    )
    return stack(
        {"carried": existing, "new": materialize(purchases.select(*columns))}, "origin"
    )


def generate_next_holdings(
    previous: DataFrame,
    customers: DataFrame,
    funds: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Generate the next day's snapshot with drift and top-ups, or opening holdings if ``previous`` is empty."""
    if previous.isEmpty():
        return stack(
            {"new": generate_opening_holdings(customers, funds, policy).drop("k")},
            "origin",
        )
    return top_up(_drift(previous, customers, policy), customers, funds, policy)


def _load_latest_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the latest holdings, the latest customer master and the fund master from ``data_dir``."""
    landing = LandingZone(spark, data_dir)
    return (
        landing.latest(HOLDINGS),
        landing.latest(CUSTOMERS),
        landing.read_or_empty(FUNDS),
    )


def etf_sample_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an opening portfolio for each customer in the latest master."""
    landing = LandingZone(spark, data_dir)
    return generate_opening_holdings(
        landing.latest(CUSTOMERS), landing.read_or_empty(FUNDS)
    ).drop("bas_dd")


def holdings_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the latest holdings forward one day, write them, and return them with their quantity changes."""
    return store_in_scratch(
        HOLDINGS, drift_holdings(*_load_latest_inputs(spark, data_dir))
    )


def holdings_topup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many new funds each customer gets on the day after the latest holdings."""
    holdings, customers, _ = _load_latest_inputs(spark, data_dir)
    plan = plan_purchases(shift_to_next_day(holdings), customers)
    return plan.select(
        "customer_id",
        "hold_cnt",
        "min_etf",
        "max_etf",
        "prob_new_etf",
        "add_one",
        "n_new",
    )


def holdings_topup_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the latest holdings forward one day unchanged, add the planned funds, and write the snapshot."""
    holdings, customers, funds = _load_latest_inputs(spark, data_dir)
    snapshot = top_up(shift_to_next_day(holdings), customers, funds)
    store_day(LandingZone.scratch(spark), HOLDINGS, snapshot)
    return snapshot.select("customer_id", "etf_code", "origin", "qty")


def holdings_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly holdings job on the latest snapshot: apply drift, top up and write the result."""
    snapshot = generate_next_holdings(*_load_latest_inputs(spark, data_dir))
    store_day(LandingZone.scratch(spark), HOLDINGS, snapshot)
    return snapshot.select("customer_id", "etf_code", "bas_dd", "origin", "qty")
