"""Market feed ingestion into the landing zone: daily trades and the monthly fund master."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.days import iso_to_compact_date
from fundlake.operators.balancing import spread
from fundlake.operators.dedup import get_earliest_rows
from fundlake.operators.joins import lookup_join
from fundlake.runtime import literal_rows, materialize
from fundlake.sources import feed
from fundlake.sources.landing import LandingZone, add_load_metadata
from fundlake.sources.specs import FUNDS, MARKET_PROBLEMS, MARKET_RESPONSES, TRADES

log = logging.getLogger(__name__)

# source_sys values for feed rows, and for the placeholder funds written on days with no feed data.
FEED_SOURCE = "krx_api"
FALLBACK_SOURCE = "local_fallback"
FALLBACK_CODES = tuple(f"ETF{number:04d}" for number in range(1, 21))


class MarketLoader:
    """Writes stored feed responses to a landing zone.

    Response bodies are parsed once and reused across loads. Only one flag per calendar day is collected to the
    driver. With ``keep_new_fields``, new feed fields are added to the trades table as string columns.
    """

    def __init__(
        self,
        responses: DataFrame,
        zone: LandingZone,
        fallback_codes: Sequence[str] = FALLBACK_CODES,
        keep_new_fields: bool = False,
    ):
        self.parsed = materialize(
            feed.parse_responses(spread(responses), keep_new_fields)
        )
        self.keep_new_fields = keep_new_fields
        self.answered = dict(feed.summarize_requested_days(self.parsed).collect())
        self.zone = zone
        self.fallback_codes = list(fallback_codes)

    def report_problems(self) -> None:
        """Append failed and malformed responses to the zone's problems table, skipping those already recorded."""
        failed_responses = feed.get_failed_responses(self.parsed)
        if self.zone.has(MARKET_PROBLEMS):
            failed_responses = failed_responses.join(
                self.zone.read(MARKET_PROBLEMS), "response_id", "left_anti"
            )
        failed_responses.write.save(
            self.zone.path(MARKET_PROBLEMS), self.zone.file_format, "append"
        )

    def requested_firsts(self) -> list[date]:
        """Return the month-start dates requested from the feed, in ascending order."""
        return sorted(
            date.fromisoformat(day) for day in self.answered if day.endswith("-01")
        )

    def load_days(self, days: Sequence[date] | None = None) -> None:
        """Overwrite the trades partitions for the given days (default: all requested days). Duplicates are kept."""
        trades = self._records(days).withColumn(
            "bas_dd_api", iso_to_compact_date(F.col("bas_dd"))
        )
        self.zone.replace_days(
            TRADES, trades, feed.new_columns(trades) if self.keep_new_fields else ()
        )

    def load_month(self, first: date) -> int:
        """Overwrite the fund master with each fund's first record on the given day, and return the fund count."""
        records = self._records([first]).select(*FUNDS.columns, "page_no", "record_no")
        master = get_earliest_rows(records, FUNDS.keys, ["page_no", "record_no"])
        return self.zone.overwrite(FUNDS, master.select(*FUNDS.columns))

    def _records(self, days: Sequence[date] | None) -> DataFrame:
        """Return the records for the given days. Days with no data get the fallback codes, with null attributes."""
        target_days = (
            list(self.answered) if days is None else [str(day) for day in days]
        )
        responses = (
            self.parsed
            if days is None
            else self.parsed.where(F.col("bas_dd").isin(target_days))
        )
        missing_days = sorted(day for day in target_days if not self.answered.get(day))
        if missing_days:
            log.info(
                "The feed gave no records for %s; landing the fallback codes",
                ", ".join(missing_days),
            )
        placeholders = [
            {"bas_dd": day, "codes": self.fallback_codes} for day in missing_days
        ]
        fallback_df = literal_rows(
            self.zone.spark, placeholders, "bas_dd string, codes array<string>"
        )
        fallback_df = fallback_df.selectExpr("bas_dd", "explode(codes) AS isu_cd")
        return add_load_metadata(feed.records(responses), FEED_SOURCE).unionByName(
            add_load_metadata(fallback_df, FALLBACK_SOURCE), allowMissingColumns=True
        )


def _scratch_loader(spark: SparkSession, data_dir: str, **options) -> MarketLoader:
    loader = MarketLoader(
        LandingZone(spark, data_dir).read(MARKET_RESPONSES),
        LandingZone.scratch(spark),
        **options,
    )
    loader.report_problems()
    return loader


def land_etf_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed responses into the day-partitioned trades table, and return it without ``load_ts``."""
    loader = _scratch_loader(spark, data_dir)
    loader.load_days()
    return loader.zone.read_or_empty(TRADES).drop("load_ts")


def land_etf_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fund master for each requested month-start date, and return all resulting snapshots."""
    loader = _scratch_loader(spark, data_dir)
    history_zone = LandingZone.scratch(spark)
    for month_start in loader.requested_firsts():
        loader.load_month(month_start)
        history_zone.append_days(FUNDS, loader.zone.read(FUNDS))
    return history_zone.read_or_empty(FUNDS).drop("load_ts")


def feed_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first day and then the rest with schema evolution, and count the non-null values in new columns."""
    loader = _scratch_loader(spark, data_dir, keep_new_fields=True)
    days = sorted(map(date.fromisoformat, loader.answered))
    for batch in (days[:1], days[1:]):
        loader.load_days(batch)
    trades = (
        loader.zone.read_widened(TRADES) if days else loader.zone.read_or_empty(TRADES)
    )
    new_columns = trades.columns[len(TRADES.columns) :]
    field_map = F.create_map(
        *(expr for name in new_columns for expr in (F.lit(name), F.col("row")[name]))
    )
    map_entries = F.explode(field_map.cast("map<string, string>")).alias(
        "column_name", "field_value"
    )
    unpivoted_df = trades.select(F.struct("*").alias("row")).select(
        "row.bas_dd", "row.isu_cd", map_entries
    )
    return (
        unpivoted_df.where("field_value IS NOT NULL")
        .groupBy(*unpivoted_df.columns)
        .agg(F.count("*").alias("row_cnt"))
    )


def market_feed_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed or malformed feed responses, and whether another request for the same page succeeded."""
    responses = LandingZone(spark, data_dir).read(MARKET_RESPONSES)
    parsed_df = materialize(feed.parse_responses(spread(responses)).drop("records"))
    page_keys = ["bas_dd_api", "page_no"]
    page_status = parsed_df.groupBy(*page_keys).agg(
        F.bool_or(F.isnull("problem")).alias("recovered")
    )
    failed_responses = feed.get_failed_responses(parsed_df)
    return lookup_join(failed_responses, page_status, page_keys).select(
        *failed_responses.columns, "recovered"
    )
