"""Checkpointed date-range backfills that resume where an interrupted run left off."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.plans.landing.market import MarketLoader
from fundlake.runtime import removing_steps
from fundlake.sources import files
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import MARKET_RESPONSES, TRADES

log = logging.getLogger(__name__)

ONE_DAY = timedelta(days=1)
DAYS_PER_WRITE = 7


class BackfillLoader(Protocol):
    """Loader interface for backfills. Both methods must overwrite any earlier output for the same days."""

    def load_month(self, first: date) -> int: ...

    def load_days(self, days: Sequence[date]) -> None: ...


@dataclass(frozen=True)
class BackfillState:
    """The state of a backfill. ``cursor`` is the next day to load, ``bas_dd`` the day just checkpointed."""

    cursor: date
    end: date
    entry_no: int = 0
    run_no: int = 0
    day_counter: int = 0
    running: bool = False
    bas_dd: str | None = None
    master_rows: int | None = None


@dataclass(frozen=True)
class CheckpointLog:
    """Backfill states as numbered files. The log is append-only, so an interruption cannot leave a partial entry."""

    spark: SparkSession
    folder: str

    def latest(self) -> BackfillState | None:
        """Return the latest checkpoint, or None if the log is empty."""
        path = files.last_glob_match(self.spark, f"{self.folder}/*.json")
        if path is None:
            return None
        entry = json.loads(files.read_text(self.spark, path))
        return BackfillState(
            **entry
            | {name: date.fromisoformat(entry[name]) for name in ("cursor", "end")}
        )

    def advance(self, state: BackfillState, **changes) -> BackfillState:
        """Write and return the checkpoint that follows ``state``, with ``changes`` applied."""
        base_state = replace(
            state, entry_no=state.entry_no + 1, bas_dd=None, master_rows=None
        )
        next_state = replace(base_state, **changes)
        path = f"{self.folder}/{next_state.entry_no:09d}.json"
        files.write_text_atomically(
            self.spark, path, json.dumps(asdict(next_state), default=str)
        )
        return next_state

    def recorded_days(self) -> DataFrame:
        """Return each checkpointed day with its run number, day counter and number of master rows written."""
        schema = "bas_dd string, run_no int, day_counter int, master_rows bigint"
        return self.spark.read.json(self.folder, schema).where("bas_dd IS NOT NULL")


def _stretches(first: date, last: date, batch_size: int) -> Iterator[list[date]]:
    """Yield batches of at most ``batch_size`` consecutive days, always splitting at month boundaries."""
    batch: list[date] = []
    for ordinal in range(first.toordinal(), last.toordinal() + 1):
        day = date.fromordinal(ordinal)
        if batch and (day.day == 1 or len(batch) == batch_size):
            yield batch
            batch = []
        batch.append(day)
    yield batch


def run_backfill(
    checkpoint_log: CheckpointLog,
    start: date,
    end: date,
    loader_factory: Callable[[date, date], BackfillLoader],
    days_per_write: int = DAYS_PER_WRITE,
    should_stop: Callable[[date], bool] = lambda day: False,
) -> list[date]:
    """Load every day from the cursor to the end date, and return the days checkpointed by this run.

    A stored cursor overrides ``start``, and the stored end date can only be extended. Days are batched into one
    Spark write, then checkpointed individually; a day that was written but not checkpointed is rewritten on resume.
    ``should_stop`` is called before each day is checkpointed, so that a run can exit early at a deadline.
    """
    state = checkpoint_log.latest() or BackfillState(start, end)
    end = max(end, state.end)
    completed_days: list[date] = []
    if state.cursor <= end:
        state = checkpoint_log.advance(
            state, end=end, run_no=state.run_no + 1, running=True
        )
        loader = loader_factory(state.cursor, end)
        for days in _stretches(state.cursor, end, days_per_write):
            master_row_counts = {
                day: loader.load_month(day) for day in days if day.day == 1
            }
            loader.load_days(days)
            for day in days:
                if should_stop(day):
                    log.info(
                        "backfill stopped before recording %s, after %d days",
                        day,
                        len(completed_days),
                    )
                    return completed_days
                state = checkpoint_log.advance(
                    state,
                    cursor=day + ONE_DAY,
                    day_counter=state.day_counter + 1,
                    bas_dd=str(day),
                    master_rows=master_row_counts.get(day),
                )
                completed_days.append(day)
    if state.running:
        checkpoint_log.advance(state, running=False)
    log.info("backfill is complete up to %s, after %d days", end, len(completed_days))
    return completed_days


def market_checkpoint_log(zone: LandingZone) -> CheckpointLog:
    """Return the checkpoint log for the backfill of a landing zone's market tables."""
    return CheckpointLog(zone.spark, f"{zone.root}/backfills/market")


def market_loader(
    responses: DataFrame, zone: LandingZone, first: date, last: date
) -> MarketLoader:
    """Create a loader that parses only the responses in a date range, and record the failed or malformed ones."""
    in_date_range = F.col("bas_dd_api").between(f"{first:%Y%m%d}", f"{last:%Y%m%d}")
    loader = MarketLoader(responses.where(in_date_range), zone, keep_new_fields=True)
    loader.report_problems()
    return loader


def backfill_market(
    responses: DataFrame, zone: LandingZone, start: date, end: date, **options
) -> list[date]:
    """Backfill a zone's trades and fund master from stored responses, passing ``options`` to ``run_backfill``."""
    with removing_steps(zone.spark):
        return run_backfill(
            market_checkpoint_log(zone),
            start,
            end,
            partial(market_loader, responses, zone),
            **options,
        )


class BackfillRequest(NamedTuple):
    """One run in a recovery scenario: the requested date range and an optional day on which to interrupt it."""

    start: date
    end: date
    stop_on: date | None = None

    def stops(self, day: date) -> bool:
        return day == self.stop_on


# An interrupted run, a resumed run, an extended end date, and a range that is already loaded.
RECOVERY_SCENARIO = (
    BackfillRequest(date(2026, 1, 1), date(2026, 2, 28), stop_on=date(2026, 1, 21)),
    BackfillRequest(date(2026, 1, 1), date(2026, 2, 28)),
    BackfillRequest(date(2026, 3, 5), date(2026, 3, 7)),
    BackfillRequest(date(2026, 1, 1), date(2026, 2, 15)),
)


def landing_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[BackfillRequest] = RECOVERY_SCENARIO,
) -> DataFrame:
    """Backfill an empty zone in several runs that share a cursor, and report row counts per checkpointed day."""
    responses = LandingZone(spark, data_dir).read(MARKET_RESPONSES)
    zone = LandingZone.scratch(spark)
    for request in requests:
        backfill_market(
            responses, zone, request.start, request.end, should_stop=request.stops
        )
    trade_counts = (
        zone.read(TRADES).groupBy("bas_dd").agg(F.count("*").alias("trade_rows"))
    )
    daily_stats = (
        market_checkpoint_log(zone).recorded_days().join(trade_counts, "bas_dd", "left")
    )
    return daily_stats.select(
        "bas_dd", "run_no", "day_counter", "trade_rows", "master_rows"
    )
