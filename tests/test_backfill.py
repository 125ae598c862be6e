import json
from datetime import date

import pytest

from fundlake.plans.landing.backfill import CheckpointLog, backfill_market, run_backfill
from fundlake.plans.landing.market import FALLBACK_CODES
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import FUNDS, MARKET_PROBLEMS, MARKET_RESPONSES, TRADES
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.frames import at, make_df

JAN_30, JAN_31, FEB_1, FEB_2, FEB_3 = (
    date.fromordinal(date(2026, 1, 30).toordinal() + n) for n in range(5)
)


class RecordingLoader:
    def __init__(self):
        self.calls = []

    def __call__(self, start_date, end_date):
        return self

    def load_month(self, month_start):
        self.calls.append(month_start)
        return 3

    def load_days(self, days):
        self.calls.append(list(days))


@pytest.fixture
def journal(spark, tmp_path):
    return CheckpointLog(spark, str(tmp_path / "journal"))


@pytest.fixture
def responses(spark):
    body = json.dumps(
        {"OutBlock_1": [{"ISU_CD": f"00{i}", "TDD_CLSPRC": "10"} for i in range(12)]}
    )
    return make_df(
        spark, MARKET_RESPONSES.schema, [(1, "20260201", 1, at(2, 1), 200, body)]
    )


def test_monthly_load_runs_before_daily_loads(journal):
    loader = RecordingLoader()
    assert run_backfill(journal, JAN_30, FEB_3, loader, days_per_write=2) == [
        JAN_30,
        JAN_31,
        FEB_1,
        FEB_2,
        FEB_3,
    ]
    assert loader.calls == [[JAN_30, JAN_31], FEB_1, [FEB_1, FEB_2], [FEB_3]]
    assert sorted_rows(journal.recorded_days().dropna()) == [("2026-02-01", 1, 3, 3)]


def test_cursor_overrides_start_date_and_end_date_only_advances(journal):
    loader = RecordingLoader()
    assert run_backfill(
        journal, JAN_30, FEB_2, loader, should_stop=lambda day: day == JAN_31
    ) == [JAN_30]
    assert (journal.latest().cursor, journal.latest().running) == (JAN_31, True)
    assert run_backfill(journal, JAN_30, JAN_31, loader) == [JAN_31, FEB_1, FEB_2]
    assert run_backfill(journal, JAN_30, FEB_3, loader) == [FEB_3]
    assert (journal.latest().day_counter, journal.latest().running) == (5, False)


def test_rerunning_completed_backfill_is_noop(journal):
    run_backfill(journal, JAN_30, JAN_31, RecordingLoader())
    previous_checkpoint = journal.latest()
    loader = RecordingLoader()
    assert run_backfill(journal, JAN_30, JAN_31, loader) == []
    assert (loader.calls, journal.latest()) == ([], previous_checkpoint)


def test_days_without_responses_use_fallback_codes(responses, zone):
    backfill_market(responses, zone, FEB_1, FEB_2)
    fallback_trades = zone.read(TRADES).where(
        "source_sys = 'local_fallback' AND load_ts IS NOT NULL"
    )
    assert sorted_rows(fallback_trades, "bas_dd_api", "isu_cd") == [
        ("20260202", code) for code in FALLBACK_CODES
    ]
    assert zone.read(FUNDS).count() == 12


def test_resumed_backfill_matches_uninterrupted_run(spark, responses, zone):
    uninterrupted_zone = LandingZone.scratch(spark)
    backfill_market(responses, uninterrupted_zone, FEB_1, FEB_2)
    backfill_market(responses, zone, FEB_1, FEB_2, should_stop=lambda day: day == FEB_2)
    assert backfill_market(responses, zone, FEB_1, FEB_2) == [FEB_2]
    for spec in (TRADES, FUNDS):
        assert_same_rows(
            zone.read(spec).drop("load_ts"),
            uninterrupted_zone.read(spec).drop("load_ts"),
        )


def test_failed_calls_are_reported_once_across_reruns(spark, responses, zone):
    bad_responses = [
        (2, "20260201", 2, at(2, 1), 503, ""),
        (3, "20260202", 1, at(2, 2), 200, '{"OutBlock_1": [01]}'),
    ]
    responses = responses.union(make_df(spark, MARKET_RESPONSES.schema, bad_responses))
    backfill_market(responses, zone, FEB_1, FEB_2, should_stop=lambda day: day == FEB_2)
    backfill_market(responses, zone, FEB_1, FEB_2)
    assert sorted_rows(zone.read(MARKET_PROBLEMS), "response_id", "problem") == [
        (2, "failed call"),
        (3, "malformed body"),
    ]


def test_backfill_preserves_numeric_literals_and_evolves_schema(spark, responses, zone):
    record = r"""{"ISU_CD": "x", "ISU_CD": "a \"1\\", "NAV": 1.50, "FLUC_RT": -1e3, "LOAD_TS": "no",
        "note": "first", "NOTE": "", "A.b `c`": {"n": [1]}, "GONE": null}"""
    new_responses = make_df(
        spark,
        MARKET_RESPONSES.schema,
        [(2, "20260202", 1, at(2, 2), 200, f'{{"OutBlock_1": [{record}]}}')],
    )
    backfill_market(responses, zone, FEB_1, FEB_1)
    initial_files = zone.read(TRADES).inputFiles()
    backfill_market(new_responses, zone, FEB_1, FEB_2)
    trades = zone.read_widened(TRADES)
    assert trades.columns == [*TRADES.columns, "a.b `c`", "gone", "note"]
    assert {row[-3:] for row in trades.collect()} == {
        (None, None, None),
        ('{"n":[1]}', None, ""),
    }
    assert sorted_rows(trades.where("note = ''"), "isu_cd", "nav", "fluc_rt") == [
        ('a "1\\', "1.50", "-1e3")
    ]
    assert set(initial_files) < set(trades.inputFiles())
