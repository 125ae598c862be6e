"""Tests for the lakehouse job: load logging, failure recovery, and reports on the stored tables."""

from pathlib import Path

import pytest

from fundlake.plans.analytics.assets import composition
from fundlake.plans.analytics.popularity import most_held, top_held_etfs
from fundlake.plans.lakehouse import gold, silver
from fundlake.plans.lakehouse.bronze import INGESTION_COLUMNS
from fundlake.plans.lakehouse.layers import Lakehouse, run_lakehouse
from fundlake.plans.lakehouse.load_log import LoadLog
from fundlake.plans.lakehouse.reruns import apply_cash_corrections
from fundlake.plans.operations.reports import get_failed_attempts, runs
from fundlake.sources import files
from fundlake.sources.landing import LandingZone, loaded_before
from fundlake.sources.specs import CASH, HOLDINGS, LAKEHOUSE_TABLES
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    sorted_rows,
)
from tests.support.frames import at, executed_plan, make_df, write_landing_file


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    return run_lakehouse(
        spark, "7", odd_dir, str(tmp_path_factory.mktemp("user 7's tables"))
    )


def test_each_user_has_their_own_schemas(spark, loaded):
    views = {
        table.name
        for table in spark.catalog.listTables("sch_user7_gold")
        if not table.isTemporary
    }
    assert views == set(gold.VIEWS)


@pytest.mark.parametrize("spec", LAKEHOUSE_TABLES.values(), ids=LAKEHOUSE_TABLES)
def test_bronze_preserves_raw_rows_and_silver_preserves_ingestion_metadata(
    spark, odd_dir, loaded, spec
):
    assert_same_rows(
        loaded.bronze_table(spec).read().drop(*INGESTION_COLUMNS),
        LandingZone(spark, odd_dir).read(spec),
    )
    metadata_df = (
        loaded.silver_table(spec)
        .read()
        .selectExpr("_bronze_source", "_ingestion_ts IS NOT NULL")
    )
    assert sorted_rows(metadata_df.distinct()) == [("landing", True)]


def test_runs_report_summarizes_load_log(loaded):
    stored_row_count = sum(
        get_table(spec).read().count()
        for spec in LAKEHOUSE_TABLES.values()
        for get_table in (loaded.bronze_table, loaded.silver_table)
    )
    report = runs(LoadLog(loaded.namespace).table.read())
    assert sorted_rows(report, "task_cnt", "rows_written", "run_status") == [
        (13, stored_row_count, "SUCCEEDED")
    ]


def test_reports_run_on_stored_layers(spark, odd_dir, loaded):
    assert_matches_definition(
        composition(loaded.silver()), "asset_composition", odd_dir
    )
    assert_matches_definition(
        most_held(spark, "sch_user7_gold"), "top_held_etfs", odd_dir
    )


def test_master_day_filter_is_pushed_down_to_holdings_scan(spark, odd_dir):
    holdings = silver.Silver.from_landing(spark, odd_dir).on_master_days().holdings
    assert "PushedFilters: [In(bas_dd" in executed_plan(holdings)


def test_price_cleaning_prunes_unused_columns(spark, odd_dir):
    plan = executed_plan(silver.Silver.from_landing(spark, odd_dir).prices)
    assert "tdd_clsprc" in plan and "acc_trdvol" not in plan


def test_results_are_unchanged_when_master_days_exceed_filter_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(silver, "MAX_FILTER_DAYS", 1)
    assert_matches_definition(
        composition(silver.Silver.from_landing(spark, odd_dir)),
        "asset_composition",
        odd_dir,
    )


def test_unknown_tables_and_layers_are_rejected(namespace, zone):
    with pytest.raises(ValueError, match="not a registered table"):
        Lakehouse(namespace).run(zone, tables=["orders"])
    with pytest.raises(ValueError, match="platinum"):
        Lakehouse(namespace).run(zone, layers=["platinum"])


def test_rerun_recovers_from_failed_merge(spark, namespace, zone, monkeypatch):
    lakehouse = Lakehouse(namespace)
    options = {"tables": [CASH.name], "layers": ["bronze", "silver"]}
    write_landing_file(zone, CASH, [("early", "2026-01-01", at(1, 1), "local", 1)])
    lakehouse.run(zone, **options)

    zone.overwrite(
        CASH,
        make_df(
            spark, CASH.schema, [("only in bronze", "2026-01-01", None, "local", 2)]
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Lakehouse, "merge", lambda *_: 1 / 0)
        lakehouse.run(zone, **options)

    zone.overwrite(
        CASH,
        make_df(spark, CASH.schema, [("early", "2026-01-01", at(3, 1), "local", 3)]),
    )
    lakehouse.run(zone, **options)
    assert sorted_rows(lakehouse.silver().cash, "customer_id", "cash_amt") == [
        ("early", 1),
        ("only in bronze", 2),
    ]
    failed = get_failed_attempts(LoadLog(namespace).table.read()).selectExpr(
        "layer", "error_class", "recovered_by > 0"
    )
    assert sorted_rows(failed) == [("silver", "ZeroDivisionError", True)]


def test_silver_reads_only_new_bronze_files(namespace, zone):
    lakehouse = Lakehouse(namespace)
    options = {"tables": [CASH.name], "layers": ["bronze", "silver"]}
    write_landing_file(zone, CASH, [("a", "2026-01-01", None, "local", 1)])
    lakehouse.run(zone, **options)
    (merged_file,) = Path(
        files.path_without_scheme(zone.spark, lakehouse.bronze_table(CASH).path)
    ).rglob("*.parquet")
    # Corrupt the already merged file so that the run fails if it is read again.
    merged_file.write_text("no Parquet")
    write_landing_file(zone, CASH, [("b", "2026-01-02", None, "local", 2)])
    lakehouse.run(zone, **options)
    assert sorted_rows(lakehouse.silver().cash, "customer_id") == [("a",), ("b",)]


@pytest.mark.parametrize("recovery", ["run", "rebuild"])
def test_emptied_silver_is_restored_from_bronze_after_landing_overwrite(
    spark, namespace, zone, recovery
):
    lakehouse = Lakehouse(namespace)
    january = ("a", "2026-01-01", at(1, 1), "local", 1)
    february = ("a", "2026-02-01", at(2, 1), "local", 2)
    for rows in ([january], [february, ("a", "2026-01-01", at(2, 1), "local", 9)]):
        zone.overwrite(CASH, make_df(spark, CASH.schema, rows))
        lakehouse.run(zone, [CASH.name], ["bronze", "silver"])
    table = lakehouse.silver_table(CASH)
    table.delete(make_df(spark, CASH.schema, [january, february]), CASH.keys)
    if recovery == "rebuild":
        lakehouse.rebuild_silver([CASH.name])
    lakehouse.run(zone, [CASH.name], ["silver"])
    assert sorted_rows(table.read(), "cash_amt", "_bronze_source") == [
        (2, "landing"),
        (9, "landing"),
    ]
    log_entries = (
        LoadLog(namespace)
        .table.read()
        .where("layer = 'silver'")
        .orderBy("start_ts")
        .collect()
    )
    assert [entry.rows_written for entry in log_entries] == [
        1,
        1,
        2,
        *[0] * (recovery == "rebuild"),
    ]


def test_allocation_view_broadcasts_small_fund_lookup(loaded):
    plan = executed_plan(loaded.view(gold.ALLOCATION_VIEW))
    assert (
        "BroadcastHashJoin [etf_code" in plan
        and "hashpartitioning(etf_code" not in plan
    )


def test_top_held_etfs_does_not_scan_trades(spark, odd_dir):
    assert not [
        path
        for path in top_held_etfs(spark, odd_dir).inputFiles()
        if "etf_trades" in path
    ]


def test_portfolio_uses_skew_join_for_hot_fund_when_broadcast_is_disabled(
    spark, odd_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "8k")
    skewed_df = session.range(30_000, numPartitions=6).selectExpr(
        "string(id) AS customer_id",
        "'2026-01-01' AS bas_dd",
        "if(id < 0, '', 'hot') AS etf_code",
        "1D AS qty",
    )
    source = silver.Silver.from_landing(session, odd_dir)
    view = gold.build_portfolio(
        silver.Silver(
            lambda spec, days: (
                skewed_df if spec is HOLDINGS else source.read(spec, days)
            )
        )
    )
    view.collect()
    assert "SortMergeJoin(skew=true) [etf_code" in executed_plan(view)


def test_missing_landing_directory_does_not_block_other_tables(namespace, zone):
    write_landing_file(zone, CASH, [("a", "2026-01-01", None, "local", 1)])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Lakehouse(namespace).run(zone, tables=[HOLDINGS.name, CASH.name])
    assert Lakehouse(namespace).silver().cash.count() == 1


def test_cash_correction_upsert_is_idempotent(spark, namespace, odd_dir):
    landing_df = LandingZone(spark, odd_dir).read(CASH)
    table = Lakehouse(namespace).silver_table(CASH)
    first_batch = landing_df.where(loaded_before(at(3, 1)))
    second_batch = landing_df.where(~loaded_before(at(3, 1)))
    for batch in (first_batch, first_batch, second_batch, first_batch, second_batch):
        apply_cash_corrections(table, batch)
    assert_matches_definition(
        table.read().drop("source_sys"), "cash_correction_upsert", odd_dir
    )
