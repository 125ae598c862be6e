"""Tests for monthly portfolio performance: shuffle volume, snapshot gaps, edge-case rows and skewed portfolios."""

import pytest
from pyspark.sql import functions as F

from fundlake.operators import gathering, joins
from fundlake.plans.analytics import valuation
from fundlake.sources.specs import HOLDINGS, TRADES
from tests.support.compare import assert_matches_definition, sorted_rows
from tests.support.frames import executed_plan, make_df, write_landing_file
from tests.support.work import measured

ROWS = 40_000


def land_closes(zone, closes):
    records = (dict(zip(("isu_cd", "bas_dd", "tdd_clsprc"), close)) for close in closes)
    write_landing_file(
        zone, TRADES, [tuple(map(record.get, TRADES.columns)) for record in records]
    )


def land_positions(zone, positions):
    write_landing_file(
        zone,
        HOLDINGS,
        [
            (customer, day, None, "local", fund, qty)
            for customer, day, fund, qty in positions
        ],
    )


def test_holdings_are_shuffled_only_once_after_cleaning(spark, zone):
    holdings = spark.range(ROWS).selectExpr(
        "string(id DIV 20) AS customer_id",
        "concat('2026-01-0', id % 4 + 1) AS bas_dd",
        "string(id % 5) AS etf_code",
        "1 AS qty",
    )
    write_landing_file(zone, HOLDINGS, holdings)
    land_closes(
        zone,
        [
            (str(fund), f"2026-01-0{day}", str(day))
            for fund in range(5)
            for day in (1, 4)
        ],
    )
    with measured(spark) as metrics:
        monthly_rows = valuation.portfolio_monthly_performance(
            spark, zone.root
        ).collect()
    assert [row[1:] for row in monthly_rows] == [("2026-01", 15, 0, 3, 4)] * (
        ROWS // 20
    )
    assert ROWS <= metrics.rows_shuffled < 2.15 * ROWS


def test_handles_gaps_duplicates_nulls_and_late_prices(spark, zone):
    # Synthetic data. The second day has no open position but still counts as a snapshot.
    day1 = "2026-01-30"
    day2 = "2026-01-31"
    day3 = "2026-02-01"
    day4 = "2026-02-02"
    reopened = [
        ("a", day1, "x", 1),
        ("a", day1, "x", 2),
        ("a", day2, "x", None),
        ("a", day3, "x", 3),
    ]
    priced_late = [("b", day3, "y", 1), ("b", day4, "y", 1)]
    excluded = [
        ("c", day2, "x", -1),
        ("c", day3, "z", 1),
        (None, day3, "x", 1),
        ("c", None, "x", 1),
    ]
    land_positions(
        zone, [*reopened, *priced_late, *excluded, ("c", "2026-02-03", None, 1)]
    )
    land_closes(
        zone, [("x", day1, "10"), ("x", day2, "20"), ("x", day3, "-"), ("x", day4, "0")]
    )
    land_closes(zone, [("y", day3, "4"), ("y", day4, "5"), (None, day1, "1")])
    assert sorted_rows(valuation.portfolio_monthly_performance(spark, zone.root)) == [
        ("a", "2026-01", 20, -40, 1, 2),
        ("a", "2026-02", 0, 0, 1, 1),
        ("b", "2026-02", 1, 0, 1, 1.25),
    ]


@pytest.mark.parametrize("positions", [[], [("a", "2026-01-01", "x", 1)]])
def test_result_is_empty_with_fewer_than_two_snapshots(spark, zone, positions):
    land_positions(zone, positions)
    land_closes(zone, [("x", "2026-01-01", "10")])
    assert valuation.portfolio_monthly_performance(spark, zone.root).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_splitting_portfolios_across_partitions_preserves_results(
    spark, odd_dir, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(gathering, "TASK_ROWS", 10)
    for module in (gathering, joins):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", broadcast_rows)
    monthly_df = valuation.portfolio_monthly_performance(spark, odd_dir)
    assert "Union" in executed_plan(monthly_df)
    assert_matches_definition(monthly_df, "portfolio_monthly_performance", odd_dir)


def test_partition_size_is_bounded_for_skewed_portfolio(spark, monkeypatch):
    monkeypatch.setattr(gathering, "TASK_ROWS", 2000)
    df = spark.range(ROWS).selectExpr(
        "if(id % 5 = 0, -1, id DIV 10) AS owner", "id % 999 AS item", "1 AS day"
    )
    days = make_df(spark, "day int", [(1,)])
    splits = [
        split.gathered_with(days, ["day"])
        for split in gathering.split_by_owner_skew(df, "owner", "item")
    ]
    partition_sizes = [
        size
        for split in splits
        for _, size in split.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS and max(partition_sizes) < 2500
