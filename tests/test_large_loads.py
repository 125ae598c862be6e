"""Scalability tests for large loads: shuffle volume and the number of rows per task."""

from contextlib import ExitStack
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from fundlake import runtime
from fundlake.operators import dealing, joins, membership
from fundlake.plans.analytics import valuation
from fundlake.plans.lakehouse import reruns, silver, upkeep
from fundlake.plans.lakehouse.bronze import add_ingestion_metadata
from fundlake.plans.lakehouse.layers import Lakehouse
from fundlake.sources import tables
from fundlake.sources.specs import HOLDINGS, TRADES
from fundlake.streaming import summaries
from fundlake.streaming.lakehouse import merge_arrivals, refresh_incrementally
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.frames import executed_plan, write_landing_file
from tests.support.work import measured

ROWS = 40_000


@pytest.fixture
def holdings(spark, zone):
    """Write four days of distinct holdings to the landing zone and read them back."""
    df = spark.range(ROWS).selectExpr(
        "string(id DIV 20) AS customer_id",
        "concat('2026-01-0', id % 4 + 1) AS bas_dd",
        "TIMESTAMP '2026-01-05' AS load_ts",
        "'local' AS source_sys",
        "string(id % 5) AS etf_code",
        "int(id % 7) AS qty",
    )
    write_landing_file(zone, HOLDINGS, df)
    return zone.read(HOLDINGS)


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_rebuild_shuffles_each_row_once(spark, namespace, zone, holdings):
    lakehouse = Lakehouse(namespace)
    lakehouse.ingest(HOLDINGS, zone)
    with measured(spark) as metrics:
        lakehouse.rebuild_silver([HOLDINGS.name])
    assert ROWS <= metrics.rows_shuffled < 1.2 * ROWS
    assert lakehouse.silver().holdings.count() == ROWS


def test_to_silver_by_day_bounds_partition_size(holdings, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_VALUES", 2000 * len(holdings.columns))
    cleaned = silver.to_silver_by_day(holdings, HOLDINGS)
    assert max_partition_rows(cleaned) < 2400
    assert_same_rows(cleaned, silver.to_silver(holdings, HOLDINGS))


def test_hot_keys_are_deduplicated_before_repartitioning(spark, holdings, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_VALUES", 2000 * len(holdings.columns))
    duplicates_df = holdings.withColumns(
        {"customer_id": F.lit("a"), "etf_code": F.lit("x")}
    )
    with measured(spark) as metrics:
        assert [
            row.qty
            for row in silver.to_silver_by_day(duplicates_df, HOLDINGS).collect()
        ] == [6] * 4
    assert 0 < metrics.rows_shuffled < 100


def test_weekly_merges_skip_files_from_other_weeks(spark, zone, holdings):
    with measured(spark) as metrics:
        daily_stats = upkeep.silver_file_compaction(spark, zone.root).collect()
    assert sum(row.row_cnt for row in daily_stats) == ROWS
    assert ROWS <= metrics.rows_read < 10 * ROWS and metrics.rows_shuffled < 1.2 * ROWS


def test_bronze_write_does_not_buffer_rows_in_memory(spark, namespace, zone, holdings):
    lakehouse = Lakehouse(namespace)
    with measured(spark) as metrics:
        assert lakehouse.ingest(HOLDINGS, zone) == ROWS
    assert (metrics.rows_read, metrics.memory) == (ROWS, 0)
    assert_same_rows(
        lakehouse.bronze_table(HOLDINGS).read().select(*holdings.columns), holdings
    )


def test_rerun_shuffles_incoming_rows_and_existing_keys_once(
    spark, namespace, zone, holdings
):
    lakehouse = Lakehouse(namespace)
    with measured(spark) as metrics:
        for _ in range(2):
            lakehouse.run(zone, [HOLDINGS.name], ["bronze", "silver"])
    assert (
        lakehouse.bronze_table(HOLDINGS).read().count(),
        lakehouse.silver().holdings.count(),
    ) == (2 * ROWS, ROWS)
    assert ROWS <= metrics.rows_shuffled < 3.3 * ROWS


def test_merge_writes_new_days_without_second_shuffle(spark, namespace, holdings):
    lakehouse = Lakehouse(namespace)
    lakehouse.merge(
        HOLDINGS, holdings.where("bas_dd = '2026-01-01'").withColumn("qty", F.lit(-1))
    )
    with measured(spark) as metrics:
        assert lakehouse.merge(HOLDINGS, holdings) == ROWS * 3 // 4
    assert ROWS <= metrics.rows_shuffled < 1.5 * ROWS
    assert lakehouse.silver().holdings.where("qty = -1").count() == ROWS // 4


def test_replayed_batch_overwrites_its_partition_without_sorting(
    spark, namespace, holdings
):
    first, second = (
        Lakehouse(namespace).bronze_table(HOLDINGS, f"arrival-{batch_id}")
        for batch_id in (0, 1)
    )
    with measured(spark) as metrics:
        for bronze in (first, second, second):
            bronze.replace_partitions(holdings)
    assert (metrics.rows_read, metrics.memory) == (3 * ROWS, 0)
    assert (second.read().count(), second.read(["arrival-1"]).count()) == (
        2 * ROWS,
        ROWS,
    )


def test_successive_merges_shuffle_incoming_rows_and_existing_keys_once(
    spark, zone, holdings
):
    with measured(spark) as metrics:
        merged = reruns.silver_insert_only_merge(spark, zone.root)
    assert sorted_rows(merged.groupBy("run_no").count()) == [(1, ROWS)]
    assert ROWS <= metrics.rows_shuffled < 5.5 * ROWS


def test_change_detection_bounds_partition_size_for_large_batch(holdings, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_VALUES", 10_000)
    monkeypatch.setattr(summaries, "MAX_BROADCAST_ROWS", 0)
    corrected = holdings.where("etf_code != '0'").withColumn("qty", F.col("qty") + 1)
    changes = summaries.get_changed_holdings(corrected, holdings)
    assert max_partition_rows(changes) < 2000
    assert sorted_rows(
        changes.groupBy(F.expr("qty - previous_qty AS added")).count()
    ) == [(1, ROWS * 4 // 5)]


def test_lookup_join_uses_shuffled_hash_join_when_lookup_fits_in_task_memory(
    holdings, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    join_keys = ["etf_code", "bas_dd"]
    prices = (
        holdings.where("etf_code != '0'")
        .groupBy(*join_keys)
        .agg(F.sum("qty").alias("price"))
    )
    joined = joins.lookup_join(holdings, prices, join_keys, "left")
    assert "ShuffledHashJoin" in executed_plan(joined) and "Sort" not in executed_plan(
        joined
    )
    assert_same_rows(joined, holdings.join(prices, join_keys, "left"))


def test_monthly_performance_cleans_holdings_once_in_bounded_partitions(
    spark, zone, holdings, monkeypatch
):
    closes = [
        {"isu_cd": "0", "bas_dd": f"2026-01-0{day}", "tdd_clsprc": "10"}
        for day in (1, 3)
    ]
    write_landing_file(
        zone, TRADES, [tuple(map(close.get, TRADES.columns)) for close in closes]
    )
    monkeypatch.setattr(
        silver, "to_silver_by_day", to_silver_spy := Mock(wraps=silver.to_silver_by_day)
    )
    monthly_df = valuation.portfolio_monthly_performance(spark, zone.root)
    assert sorted_rows(monthly_df.groupBy("market_gain", "growth_factor").count()) == [
        (0, 1, ROWS // 20)
    ]
    assert [call.args[1] for call in to_silver_spy.call_args_list] == [HOLDINGS]


def test_replayed_load_shuffles_only_key_columns(spark, namespace, holdings):
    lakehouse = Lakehouse(namespace)
    wide_df = holdings.withColumn("source_sys", F.sha2(F.concat(*HOLDINGS.keys), 512))
    lakehouse.merge(HOLDINGS, wide_df)
    with measured(spark) as metrics:
        assert lakehouse.merge(HOLDINGS, wide_df) == 0
    assert 0 < metrics.bytes_shuffled < 50 * ROWS


@pytest.mark.parametrize("arriving", ["true", "customer_id LIKE '%7'"])
@pytest.mark.parametrize("copies", [0, 3000])
def test_merge_is_exact_when_membership_filter_is_saturated(
    spark, namespace, holdings, monkeypatch, arriving, copies
):
    lakehouse = Lakehouse(namespace)
    initial_df = holdings.where("etf_code != '0' AND bas_dd < '2026-01-04'")
    lakehouse.merge(HOLDINGS, initial_df)
    monkeypatch.setattr(membership, "SCREEN_WORDS", 1)
    monkeypatch.setattr(membership, "TASK_KEYS", 2000)
    monkeypatch.setattr(dealing, "TASK_VALUES", 2000 * len(holdings.columns))
    original_df = holdings.where(arriving)
    updated_df = original_df.withColumn("qty", F.col("qty") + 10)
    hot_key_df = original_df.where(
        "customer_id = '7' AND etf_code = '0' AND bas_dd = '2026-01-01'"
    ).join(spark.range(copies))
    inserts_df = updated_df.join(initial_df, list(HOLDINGS.keys), "left_anti")
    assert (
        lakehouse.merge(
            HOLDINGS, original_df.union(updated_df).union(hot_key_df.drop("id"))
        )
        == inserts_df.count()
    )
    assert_same_rows(
        lakehouse.silver().holdings,
        silver.to_silver(initial_df.unionByName(inserts_df), HOLDINGS),
    )


def test_large_bronze_file_is_shuffled_in_small_input_splits(
    spark, namespace, holdings, monkeypatch
):
    monkeypatch.setattr(runtime, "SMALL_SPLIT_BYTES", 128 << 10)
    monkeypatch.setattr(tables, "LOAD_ROW_GROUP_BYTES", 64 << 10)
    lakehouse = Lakehouse(namespace)
    bronze = lakehouse.bronze_table(HOLDINGS)
    bronze.append(
        holdings.withColumn("source_sys", F.md5(F.concat(*HOLDINGS.keys))).coalesce(1)
    )
    with measured(spark) as metrics:
        assert lakehouse.merge(HOLDINGS, bronze.read()) == ROWS
    assert 0 < metrics.rows_per_sender < ROWS / 4
    with runtime.small_splits(spark):
        assert max_partition_rows(bronze.read()) < ROWS / 4


def test_split_size_is_restored_after_last_overlapping_context_exits(spark):
    original_split_size = spark.conf.get(runtime.SPLIT_SETTING)
    first_context = ExitStack()
    first_context.enter_context(runtime.small_splits(spark))
    with pytest.raises(OSError), runtime.small_splits(spark):
        first_context.close()
        assert spark.conf.get(runtime.SPLIT_SETTING) == str(runtime.SMALL_SPLIT_BYTES)
        raise OSError("lost")
    assert spark.conf.get(runtime.SPLIT_SETTING) == original_split_size


def test_small_late_batch_does_not_shuffle_existing_partitions(
    spark, namespace, zone, holdings
):
    lakehouse = Lakehouse(namespace)
    merge_arrivals(lakehouse, zone, HOLDINGS)
    corrections = holdings.where("customer_id = '7'").withColumn("qty", F.lit(-1))
    late_df = corrections.withColumn("customer_id", F.lit("new"))
    with measured(spark) as metrics:
        assert (
            lakehouse.merge(
                HOLDINGS, add_ingestion_metadata(corrections.union(late_df))
            )
            == 20
        )
    assert 0 < metrics.rows_shuffled < ROWS / 100
    assert sorted_rows(
        lakehouse.silver().holdings.where("qty = -1").groupBy("customer_id").count()
    ) == [("new", 20)]


def test_merge_inserts_only_new_keys_across_existing_and_new_days(
    spark, namespace, holdings
):
    lakehouse = Lakehouse(namespace)
    first = holdings.where(
        "etf_code != '0' AND bas_dd <= if(customer_id = '7', '2026-01-03', '2026-01-02')"
    )
    second = holdings.where("bas_dd != '2026-01-02' OR customer_id = '7'").withColumn(
        "qty", F.col("qty") + 10
    )
    inserts_df = second.join(first, list(HOLDINGS.keys), "left_anti")
    assert [lakehouse.merge(HOLDINGS, df) for df in (first, second, second)] == [
        first.count(),
        inserts_df.count(),
        0,
    ]
    assert_same_rows(
        lakehouse.silver().holdings,
        silver.to_silver(first.unionByName(inserts_df), HOLDINGS),
    )


def test_incremental_refresh_records_affected_days_without_rescanning_batch(
    spark, namespace, zone, holdings, monkeypatch
):
    def fake_ingest_arrivals(lakehouse, landing, spec, then):
        if spec is HOLDINGS:
            with measured(spark) as metrics:
                then(add_ingestion_metadata(holdings))
            rows_read.append(metrics.rows_read)

    rows_read = []
    monkeypatch.setattr(
        "fundlake.streaming.lakehouse.ingest_arrivals", fake_ingest_arrivals
    )
    refresh_incrementally(Lakehouse(namespace), zone)
    assert rows_read == [2 * ROWS]
    recorded_days = spark.read.parquet(
        f"{namespace.folder('progress')}/touched_days/{HOLDINGS.name}"
    )
    assert_same_rows(recorded_days, holdings.select("bas_dd").distinct())
