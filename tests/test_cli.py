"""CLI tests. Each command may start with an empty catalog and only the files written by earlier commands."""

import json
from datetime import date

import pytest

from fundlake.cli import main
from fundlake.plans.dashboard import REPORTS
from fundlake.plans.lakehouse.layers import Lakehouse
from fundlake.sources.catalog import Namespace
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import MARKET_RESPONSES, TRADES
from tests.support.compare import assert_matches_definition, sorted_rows
from tests.support.frames import at, write_landing_file
from tests.support.odd_tables import write_table


def run(spark, *args):
    """Drop the CLI's tables and views to simulate a new Spark application, then run a command.

    All tables are external, so dropping them preserves their data files.
    """
    for schema in spark.catalog.listDatabases("sch_usercli*"):
        views = [
            row.viewName
            for row in spark.sql(f"SHOW VIEWS IN {schema.name}")
            .where("NOT isTemporary")
            .collect()
        ]
        for row in (
            spark.sql(f"SHOW TABLES IN {schema.name}")
            .where("NOT isTemporary")
            .collect()
        ):
            spark.sql(
                f"DROP {'VIEW' if row.tableName in views else 'TABLE'} {schema.name}.{row.tableName}"
            )
    main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def storage(spark, odd_dir, tmp_path_factory):
    """Return the storage directory of a lakehouse after a failed load followed by a successful one."""
    storage_dir = tmp_path_factory.mktemp("storage")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run(
            spark,
            "load",
            "--landing",
            storage_dir / "nowhere",
            "--storage",
            storage_dir,
            "--user",
            "cli",
        )
    run(spark, "load", "--landing", odd_dir, "--storage", storage_dir, "--user", "cli")
    return storage_dir


def test_report_command_reads_loaded_tables(spark, storage, odd_dir, tmp_path):
    run(
        spark,
        "report",
        "most-held",
        "--storage",
        storage,
        "--user",
        "cli",
        "--output",
        tmp_path / "out",
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "out")), "top_held_etfs", odd_dir
    )


def test_sql_command_queries_gold_views(spark, storage, odd_dir, tmp_path):
    query = "SELECT * FROM sch_usercli_gold.vw_customer_asset_allocation_daily"
    run(
        spark,
        "sql",
        query,
        "--storage",
        storage,
        "--user",
        "cli",
        "--output",
        tmp_path / "out",
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "out")),
        "gold_asset_allocation_daily",
        odd_dir,
    )


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_returns_rows_from_stored_tables(spark, storage, name):
    lakehouse = Lakehouse(Namespace(spark, str(storage), "cli")).attach()
    assert REPORTS[name](lakehouse).collect()


def test_backfill_date_range_can_be_extended(spark, tmp_path, capsys):
    body = json.dumps({"OutBlock_1": [{"ISU_CD": "007", "TDD_CLSPRC": "10"}]})
    write_table(tmp_path, MARKET_RESPONSES, [(1, "20260201", 1, at(2, 1), 200, body)])
    zone = LandingZone(spark, str(tmp_path / "landing"))
    for day in (date(2026, 1, 31), date(2026, 2, 1)):
        run(
            spark,
            "backfill",
            "--responses",
            tmp_path,
            "--landing",
            zone.root,
            "--start",
            day,
            "--end",
            day,
        )
        assert capsys.readouterr().out == f"Loaded 1 days, {day} to {day}\n"
    assert sorted_rows(zone.read(TRADES).groupBy("bas_dd").count()) == [
        ("2026-01-31", 20),
        ("2026-02-01", 1),
    ]


def test_stream_resumes_and_small_files_can_be_compacted(spark, zone, tmp_path, capsys):
    storage_args = "--storage", tmp_path, "--user", "cli_stream"
    for i in range(4):
        record = dict.fromkeys(TRADES.columns) | {
            "bas_dd": "2026-01-02",
            "isu_cd": str(i),
        }
        write_landing_file(zone, TRADES, [tuple(record.values())])
        run(spark, "stream", "lakehouse", "--landing", zone.root, *storage_args)
    run(spark, "compact", *storage_args)
    assert "etf_trades: rewrote 1 days" in capsys.readouterr().out
    trades = Lakehouse(Namespace(spark, str(tmp_path), "cli_stream")).silver().trades
    assert sorted_rows(trades.groupBy("_metadata.file_path").count(), "count") == [(4,)]


def test_ask_command_uses_latest_indexed_documents(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    storage_args = ("--storage", tmp_path / "tables", "--user", "cli_search")
    input_dir.mkdir()
    # The document and question are synthetic test data.
    for text in ("Leverage doubles the risk.", "\fLeverage triples the risk."):
        (input_dir / "007_notice.pdf").write_text(text)
        run(spark, "documents", input_dir, *storage_args)
    run(
        spark,
        "ask",
        "What does leverage do?",
        *storage_args,
        "--output",
        tmp_path / "out",
    )
    answers = spark.read.parquet(str(tmp_path / "out"))
    assert sorted_rows(answers, "answer", "sources.page_num") == [
        ("Leverage triples the risk. [1]", [2])
    ]
