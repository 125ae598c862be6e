"""Tests that loads and rebuilds avoid redundant scans without changing the stored results."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fundlake.operators import dealing, tallies
from fundlake.plans.lakehouse import silver
from fundlake.plans.lakehouse.layers import Lakehouse
from fundlake.plans.lakehouse.load_log import LoadLog
from fundlake.runtime import materialize
from fundlake.sources.specs import CASH
from fundlake.sources.tables import BY_DAY
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.frames import make_df, write_landing_file
from tests.support.work import measured

ROWS = 20_000
BRONZE_TO_SILVER_CONFIG = {"tables": [CASH.name], "layers": ["bronze", "silver"]}

# Synthetic data: null keys, duplicate keys and deliberately malformed dates.
EDGE_CASE_KEYS = [
    ("a", "2026-01-01"),
    ("a", "2026-01-01"),
    ("a", "2026-1-1"),
    ("a", ""),
    ("a", None),
    (None, "2026-01-02"),
]


def make_balances(spark, num_rows, per_day=ROWS // 4):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        f"string(id % {per_day}) AS customer_id",
        f"string(date_add('2026-01-01', int(id DIV {per_day}))) AS bas_dd",
        "timestamp(NULL) AS load_ts",
        "'local' AS source_sys",
        "id AS cash_amt",
    )


def make_cash_rows(keys, amount):
    return [(*key, None, "local", amount) for key in keys]


def test_initial_run_scans_landing_and_bronze_once_each(spark, namespace, zone):
    write_landing_file(zone, CASH, make_balances(spark, ROWS))
    with measured(spark) as metrics:
        Lakehouse(namespace).run(zone, **BRONZE_TO_SILVER_CONFIG)
    assert 2 * ROWS <= metrics.rows_read < 2.1 * ROWS
    assert Lakehouse(namespace).silver().cash.count() == ROWS


@pytest.mark.parametrize("count", [ROWS, 0])
def test_rebuild_with_precomputed_daily_counts_scans_bronze_once_and_logs_row_count(
    spark, namespace, zone, count
):
    lakehouse = Lakehouse(namespace)
    write_landing_file(zone, CASH, make_balances(spark, count))
    lakehouse.ingest(CASH, zone)
    daily_counts = {CASH.name: materialize(lakehouse.bronze_days(CASH))}
    with measured(spark) as metrics:
        lakehouse.rebuild_silver([CASH.name], daily_counts)
    assert count <= metrics.rows_read < count + 100
    assert sorted_rows(LoadLog(namespace).table.read(), "rows_written") == [(count,)]


@pytest.mark.parametrize("observed_values", [tallies.MAX_OBSERVED_VALUES, 1])
def test_empty_null_key_and_malformed_loads_are_merged_once(
    spark, namespace, zone, monkeypatch, observed_values
):
    monkeypatch.setattr(tallies, "MAX_OBSERVED_VALUES", observed_values)
    lakehouse = Lakehouse(namespace)
    for amount, keys in enumerate(
        [[], EDGE_CASE_KEYS[-2:], EDGE_CASE_KEYS, EDGE_CASE_KEYS]
    ):
        zone.overwrite(CASH, make_df(spark, CASH.schema, make_cash_rows(keys, amount)))
        lakehouse.run(zone, **BRONZE_TO_SILVER_CONFIG)
    assert sorted_rows(lakehouse.silver().cash, "bas_dd", "cash_amt") == [
        ("", 2),
        ("2026-01-01", 2),
        ("2026-1-1", 2),
    ]
    assert sorted_rows(lakehouse.bronze_days(CASH), "bas_dd", "rows") == [
        ("", 2),
        ("2026-01-01", 4),
        ("2026-1-1", 2),
    ]


def test_pending_bronze_load_is_deduplicated_against_silver(spark, namespace, zone):
    lakehouse = Lakehouse(namespace)
    both_layers = BRONZE_TO_SILVER_CONFIG["layers"]
    for amount, (day, layers) in enumerate(
        [
            ("2026-01-01", both_layers),
            ("2026-01-01", ["bronze"]),
            ("2026-01-02", both_layers),
        ]
    ):
        zone.overwrite(
            CASH, make_df(spark, CASH.schema, make_cash_rows([("a", day)], amount))
        )
        lakehouse.run(zone, [CASH.name], layers)
    assert sorted_rows(lakehouse.silver().cash, "bas_dd", "cash_amt") == [
        ("2026-01-01", 0),
        ("2026-01-02", 2),
    ]


@pytest.mark.parametrize("copies", [0, ROWS // 4])
def test_observed_and_computed_row_counts_match_direct_count_and_detect_skew(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(dealing, "TASK_VALUES", 2000 * len(CASH.columns))
    df = make_balances(spark, ROWS)
    observation = Observation()
    df = df.union(make_balances(spark, 1).join(spark.range(copies)).drop("id"))
    observed_df = materialize(
        tallies.observe_row_counts(df, observation, "bas_dd", CASH.keys)
    )
    expected = (
        silver.count_by_day(observed_df, CASH)
        .sort_by("_group")
        .select(["_group", "rows"])
        .to_pylist()
    )
    for daily_counts in (
        tallies.get_observed_row_counts(spark, observation, "bas_dd"),
        tallies.compute_row_counts(observed_df, "bas_dd", CASH.keys),
    ):
        group_counts = tallies.sum_counts_by_group(daily_counts, BY_DAY.value)
        assert (
            group_counts.sort_by("_group").select(["_group", "rows"]).to_pylist()
            == expected
        )
        assert dealing.is_skewed(observed_df, group_counts) == bool(copies)


@pytest.mark.parametrize(
    "late", ["false", "bas_dd = '2026-01-09' AND customer_id LIKE '%77'"]
)
def test_rerun_does_not_rescan_history_to_fetch_new_rows(spark, namespace, zone, late):
    lakehouse = Lakehouse(namespace)
    df = make_balances(spark, 10 * ROWS, per_day=ROWS)
    in_second_batch = F.expr(f"bas_dd = '2026-01-10' OR {late}")
    write_landing_file(zone, CASH, df.where(~in_second_batch))
    lakehouse.run(zone, **BRONZE_TO_SILVER_CONFIG)
    write_landing_file(zone, CASH, df.where(in_second_batch))
    with measured(spark) as metrics:
        lakehouse.run(zone, **BRONZE_TO_SILVER_CONFIG)
    # Allow four scans: landing, bronze keys, silver row counts and silver keys.
    assert 10 * ROWS <= metrics.rows_read < 4.4 * 10 * ROWS
    assert sorted_rows(
        lakehouse.silver().cash.selectExpr("count(*)", "count(DISTINCT cash_amt)")
    ) == [(10 * ROWS,) * 2]


def test_rerun_merges_new_and_late_rows_regardless_of_date_format(
    spark, namespace, zone
):
    lakehouse = Lakehouse(namespace)
    existing_keys = [*EDGE_CASE_KEYS, ("a", "2026-01-03"), ("b", "2026-01-03")]
    write_landing_file(zone, CASH, make_cash_rows(existing_keys, 1))
    lakehouse.run(zone, **BRONZE_TO_SILVER_CONFIG)
    # Synthetic data: date strings that sort before the standard format, and deliberately invalid UTF-8.
    incoming_keys = [
        ("a", " 2026-01-03"),
        ("a", "2026-01-05"),
        ("a", "2026-01-05"),
        ("a", "2026-1-5"),
        ("a", "언제"),
    ]
    invalid_utf8_df = make_balances(spark, 1).withColumn(
        "bas_dd", F.expr("concat('2026-01-04 ', string(X'80'))")
    )
    write_landing_file(
        zone,
        CASH,
        make_df(spark, CASH.schema, make_cash_rows(incoming_keys, 2)).union(
            invalid_utf8_df
        ),
    )
    lakehouse.run(zone, **BRONZE_TO_SILVER_CONFIG)
    merged, expected = (
        df.selectExpr("customer_id", "hex(bas_dd) AS bas_dd", "cash_amt")
        for df in (lakehouse.silver().cash, silver.to_silver(zone.read(CASH), CASH))
    )
    assert_same_rows(merged, expected)
