"""Test that streaming jobs match batch results regardless of batching, arrival order, replays or failures."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fundlake.plans.lakehouse.layers import Lakehouse
from fundlake.runtime import CHECKPOINT_SETTING, materialize
from fundlake.sources import files
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import (
    CASH,
    CUSTOMERS,
    HOLDINGS,
    LAKEHOUSE_TABLES,
    PAGES,
    TASK_RUNS,
    TRADES,
)
from fundlake.sources.tables import Table
from fundlake.streaming import documents, summaries
from fundlake.streaming import lakehouse as layers
from tests.support.compare import (
    assert_matches_definition,
    assert_matches_sql,
    sorted_rows,
)
from tests.support.frames import at, executed_plan, make_df, write_landing_file

NUM_DELIVERIES = 3


def remove_last_commit(namespace, job_name):
    """Delete the latest checkpoint commit to simulate a crash after processing, so the last batch is replayed."""
    commits_dir = (
        Path(files.path_without_scheme(namespace.spark, namespace.folder("progress")))
        / job_name
        / "commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def deliver_in_random_batches(zone, data_dir, spec, namespace, job_name, run_job):
    """Write a table to the landing zone in random batches, run the job after each, then replay the last batch."""
    for batch_df in (
        LandingZone(zone.spark, data_dir)
        .read(spec)
        .randomSplit([1.0] * NUM_DELIVERIES, seed=1)
    ):
        write_landing_file(zone, spec, batch_df)
        run_job()
    remove_last_commit(namespace, job_name)
    return run_job()


def test_bronze_ingests_each_file_exactly_once(namespace, zone, odd_dir):
    lakehouse = Lakehouse(namespace)
    run_job = partial(layers.ingest_arrivals, lakehouse, zone, CASH)
    deliver_in_random_batches(zone, odd_dir, CASH, namespace, CASH.name, run_job)
    run_job()
    assert_matches_definition(
        lakehouse.bronze_table(CASH).read().drop("_ingestion_ts"),
        "bronze_cash",
        odd_dir,
    )


def test_single_file_table_can_be_streamed(spark, namespace, odd_dir):
    lakehouse = Lakehouse(namespace)
    layers.ingest_arrivals(lakehouse, LandingZone(spark, odd_dir), CASH)
    assert_matches_definition(
        lakehouse.bronze_table(CASH).read().drop("_ingestion_ts"),
        "bronze_cash",
        odd_dir,
    )


def test_streaming_preserves_date_partition_values(spark, namespace, zone):
    lakehouse = Lakehouse(namespace)
    rows = [("007", f"2026-01-0{day}", None, "local", day) for day in (1, 2)]
    for row in rows:
        zone.replace_days(CASH, make_df(spark, CASH.schema, [row]))
        layers.ingest_arrivals(lakehouse, zone, CASH)
    assert sorted_rows(lakehouse.bronze_table(CASH).read(), *CASH.columns) == rows


def test_silver_deduplicates_source_rows_by_key(spark, namespace, zone, odd_dir):
    lakehouse = Lakehouse(namespace)
    run_job = partial(layers.merge_arrivals, lakehouse, zone, HOLDINGS)
    deliver_in_random_batches(
        zone, odd_dir, HOLDINGS, namespace, HOLDINGS.name, run_job
    )
    silver_df = lakehouse.silver().holdings
    keys_sql = (
        "SELECT DISTINCT customer_id, bas_dd, etf_code FROM customer_etf_portfolio"
    )
    assert_matches_sql(
        silver_df.select(*HOLDINGS.keys),
        f"FROM ({keys_sql}) WHERE COLUMNS(*) IS NOT NULL",
        odd_dir,
    )
    assert (
        silver_df.select(*HOLDINGS.columns)
        .exceptAll(LandingZone(spark, odd_dir).read(HOLDINGS))
        .isEmpty()
    )


def test_deduplication_keeps_latest_row_within_a_batch_and_first_across_batches(
    namespace, zone
):
    lakehouse = Lakehouse(namespace)
    write_landing_file(
        zone,
        CUSTOMERS,
        [("2026-01-01", "a", None, None, None, None, "VIP", None, "local")],
    )
    for versions in ([1, 3, 2], [4]):
        for version in versions:
            write_landing_file(
                zone, CASH, [("a", "2026-01-01", at(1, version), "local", version)]
            )
        layers.refresh_incrementally(lakehouse, zone)
        assert sorted_rows(
            layers.allocation_table(lakehouse).read(), "total_asset"
        ) == [(3,)]


def test_gold_handles_out_of_order_tables_and_dates(spark, namespace, zone, odd_dir):
    lakehouse = Lakehouse(namespace)
    for batch_index in range(NUM_DELIVERIES):
        for table_name, spec in LAKEHOUSE_TABLES.items():
            assigned_batch = F.pmod(
                F.xxhash64(F.lit(table_name), "bas_dd"), F.lit(NUM_DELIVERIES)
            )
            write_landing_file(
                zone,
                spec,
                LandingZone(spark, odd_dir)
                .read(spec)
                .where(assigned_batch == batch_index),
            )
        layers.refresh_incrementally(lakehouse, zone)
    assert_matches_definition(
        layers.allocation_table(lakehouse).read(),
        "gold_asset_allocation_daily",
        odd_dir,
    )


def test_refresh_recovers_from_failure_between_silver_and_gold(
    namespace, zone, monkeypatch
):
    lakehouse = Lakehouse(namespace)
    write_landing_file(
        zone,
        CUSTOMERS,
        [("2026-01-01", "a", None, None, None, None, "VIP", None, "local")],
    )
    write_landing_file(zone, CASH, [("a", "2026-01-01", None, "local", 5)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(layers, "refresh_allocation", lambda *_: 1 / 0)
        layers.refresh_incrementally(lakehouse, zone)
    layers.refresh_incrementally(lakehouse, zone)
    assert sorted_rows(
        layers.allocation_table(lakehouse).read(), "customer_id", "total_asset"
    ) == [("a", 5)]


@pytest.mark.parametrize(
    ("spec", "update", "job", "definition"),
    [
        (TRADES, summaries.update_latest_prices, "latest_price", "latest_prices"),
        (HOLDINGS, summaries.update_holder_counts, "holder_counts", "holder_counts"),
        (TASK_RUNS, summaries.update_task_health, "task_health", "hourly_health"),
    ],
    ids=["prices", "holders", "health"],
)
def test_summaries_match_their_definitions(
    namespace, zone, odd_dir, spec, update, job, definition
):
    table = deliver_in_random_batches(
        zone, odd_dir, spec, namespace, job, partial(update, namespace, zone)
    )
    assert_matches_definition(table.read().drop("batch_id"), definition, odd_dir)


def test_multi_day_corrections_shuffle_only_affected_keys(spark):
    existing_df = spark.range(6000).selectExpr(
        "string(id DIV 60) AS customer_id",
        "string(DATE '2026-01-01' + int(id % 60)) AS bas_dd",
        "timestamp(NULL) AS load_ts",
        "'local' AS source_sys",
        "'x' AS etf_code",
        "1 AS qty",
    )
    corrections_df = materialize(
        existing_df.where("customer_id = '0'").withColumn("qty", F.lit(5))
    )
    changes_df = summaries.get_changed_holdings(
        corrections_df, materialize(existing_df)
    )
    assert "SortMergeJoin" not in executed_plan(
        changes_df
    ) and "BroadcastHashJoin" in executed_plan(changes_df)
    assert (
        sorted_rows(changes_df, "customer_id", "previous_qty", "qty")
        == [("0", 1, 5)] * 60
    )


def test_holder_counts_recover_from_partial_update_and_clean_up_intermediate_results(
    spark, namespace, zone, monkeypatch
):
    def list_intermediate_dirs():
        return set(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*/step-*"))

    dirs_before = list_intermediate_dirs()
    write_landing_file(
        zone,
        HOLDINGS,
        [
            (customer_id, "2026-01-01", at(1, 1), "local", "x", 2)
            for customer_id in "ab"
        ],
    )
    summaries.update_holder_counts(namespace, zone)
    write_landing_file(
        zone, HOLDINGS, [("a", "2026-01-01", at(1, 2), "local", "x", None)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(Table, "replace_partitions", lambda *_: 1 / 0)
        summaries.update_holder_counts(namespace, zone)
    assert sorted_rows(
        summaries.update_holder_counts(namespace, zone).read(),
        "holder_cnt",
        "total_qty",
    ) == [(1, 2)]
    assert list_intermediate_dirs() == dirs_before


def test_index_handles_out_of_order_pages(namespace, zone, odd_dir):
    index = deliver_in_random_batches(
        zone,
        odd_dir,
        PAGES,
        namespace,
        "chunk_index",
        partial(documents.update_index, namespace, zone),
    )
    entries_df = index.entries().drop("source_file", "chunk_text", "sync_no")
    assert_matches_definition(entries_df, "indexed_chunks", odd_dir)


def test_blank_parse_removes_document_and_stale_pages_do_not_restore_it(
    namespace, zone
):
    entry_counts = []
    for page_num, text, parsed_at in [
        (1, "first", at(1, 1)),
        (1, " ", at(2, 1)),
        (2, "late", at(1, 1)),
    ]:
        write_landing_file(
            zone, PAGES, [("a.pdf", "/a.pdf", page_num, text, parsed_at)]
        )
        entry_counts.append(documents.update_index(namespace, zone).entries().count())
    assert entry_counts == [1, 0, 0]
