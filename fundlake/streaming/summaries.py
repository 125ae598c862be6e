"""Summary tables that stay exact under late, duplicate or corrected input.

Late rows must always be counted, so none of these jobs uses a watermark.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import to_number
from fundlake.operators.balancing import has_at_most_rows
from fundlake.operators.dealing import repartition_balanced, repartition_and_reduce
from fundlake.operators.dedup import get_latest_rows
from fundlake.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from fundlake.plans.operations.reports import hourly_health
from fundlake.runtime import literal_rows, materialize
from fundlake.sources.catalog import Namespace
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import HOLDINGS, TASK_RUNS, TRADES
from fundlake.sources.tables import BY_DAY, Partitioning, Table, hash_partitioning
from fundlake.streaming.runner import BatchHandler, process_available

FUND_DAY_KEYS = ["bas_dd", "etf_code"]
HOLDER_COUNT_SCHEMA = "bas_dd string, etf_code string, holder_cnt bigint, total_qty bigint, batch_id bigint"


def latest_prices(trades: DataFrame) -> DataFrame:
    """Return each fund's latest closing price, ignoring rows without a price (e.g. non-trading days)."""
    prices = trades.select(
        "isu_cd", "bas_dd", "load_ts", to_number("tdd_clsprc").alias("tdd_clsprc")
    )
    valid_prices = prices.dropna(subset=["isu_cd", "bas_dd", "tdd_clsprc"])
    return get_latest_rows(valid_prices, ["isu_cd"], ["bas_dd", "load_ts"])


def _latest_before_and_after(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )


def get_changed_holdings(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows that become the latest version of their key, with the ``previous_qty`` they replace.

    For a small batch, existing rows are first filtered to the incoming keys to keep the shuffle small. A large batch
    is compared against all existing rows, in tasks of bounded size.
    """
    keys = list(HOLDINGS.keys)
    version = F.struct("load_ts", "source_sys", "qty")
    if has_at_most_rows(incoming, MAX_BROADCAST_ROWS):
        existing = materialize(
            lookup_join(existing, incoming.select(*keys).distinct(), keys)
        )
    existing_versions = existing.select(*keys, version.alias("before"))
    combined = existing_versions.unionByName(
        incoming.select(*keys, version.alias("after")), allowMissingColumns=True
    )
    return (
        repartition_and_reduce(combined, BY_DAY.value, keys, _latest_before_and_after)
        .where("before IS NULL OR after > before")
        .select(*keys, "after.*", F.col("before.qty").alias("previous_qty"))
    )


def _apply_count_deltas(
    changes: DataFrame, counts: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch's deltas to the counts, skipping rows that already have its ``batch_id``."""
    deltas = changes.groupBy(*FUND_DAY_KEYS).agg(
        F.expr("count_if(qty > 0) - count_if(previous_qty > 0) AS holders"),
        F.expr("sum(greatest(qty, 0) - greatest(previous_qty, 0)) AS units"),
    )
    needs_update = f"holders IS NOT NULL AND batch_id IS DISTINCT FROM {batch_id}"
    return counts.join(deltas, FUND_DAY_KEYS, "full").selectExpr(
        *FUND_DAY_KEYS,
        f"zeroifnull(holder_cnt) + if({needs_update}, holders, 0) AS holder_cnt",
        f"zeroifnull(total_qty) + if({needs_update}, units, 0) AS total_qty",
        f"if({needs_update}, {batch_id}, batch_id) AS batch_id",
    )


def _by_utc_day(timestamp_col: str) -> Partitioning:
    return Partitioning(
        "_day",
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))",
    )


def _make_summary_handler(
    history: Table, summary: Table, aggregate: Callable[[DataFrame], DataFrame]
) -> BatchHandler:
    """Build a handler that appends each batch to a day-partitioned history and re-aggregates the affected days.

    The history table replaces streaming state that would retain every key indefinitely. ``aggregate`` must
    ignore duplicate rows, which also makes replaying a batch safe.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        affected_partitions = history.append(batch).partitions
        summary.replace_partitions(aggregate(history.read(affected_partitions)))

    return process_batch


def update_latest_prices(namespace: Namespace, landing: LandingZone) -> Table:
    """Upsert changed prices into the latest-price table. The streaming state holds one row per fund."""
    table = namespace.table(
        "gold", "etf_latest_price", hash_partitioning("isu_cd", namespace.buckets)
    )
    prices = latest_prices(landing.stream(TRADES))
    table.ensure(prices)
    process_available(
        prices,
        namespace,
        "latest_price",
        lambda rows, _: table.upsert(rows, ["isu_cd"]),
        "update",
    )
    return table


def update_holder_counts(namespace: Namespace, landing: LandingZone) -> Table:
    """Incrementally update the daily holder counts, with corrections superseding earlier versions.

    Replays are idempotent: a batch is compared only with the versions that earlier batches stored for its keys, so it
    yields the same deltas, and each count records the last batch applied to it, so no delta is applied twice.
    """
    versions = namespace.table("bronze", "holding_versions", BY_DAY)
    counts = namespace.table("gold", "etf_holder_counts", BY_DAY)
    versions.ensure(
        literal_rows(namespace.spark, [], f"{HOLDINGS.schema}, batch_id bigint")
    )
    counts.ensure(literal_rows(namespace.spark, [], HOLDER_COUNT_SCHEMA))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.dropna(subset=list(HOLDINGS.keys))
        existing = versions.read(versions.partitions_of(incoming)).where(
            F.col("batch_id") < batch_id
        )
        changes = materialize(get_changed_holdings(incoming, existing))
        by_day = repartition_balanced(changes, BY_DAY.value, HOLDINGS.keys)
        affected_partitions = (
            versions.ungathered()
            .append(by_day.withColumn("batch_id", F.lit(batch_id)))
            .partitions
        )
        counts.replace_partitions(
            _apply_count_deltas(changes, counts.read(affected_partitions), batch_id)
        )

    process_available(
        landing.stream(HOLDINGS), namespace, "holder_counts", process_batch
    )
    return counts


def update_task_health(namespace: Namespace, landing: LandingZone) -> Table:
    """Update the hourly counts of loads, failures and rows written."""
    history = namespace.table("operations", "arrived_attempts", _by_utc_day("start_ts"))
    health = namespace.table("operations", "task_health", _by_utc_day("window_start"))
    attempts = landing.stream(TASK_RUNS).select(
        "task_run_id", "start_ts", "layer", "status", "rows_written"
    )
    process_available(
        attempts,
        namespace,
        "task_health",
        _make_summary_handler(history, health, hourly_health),
    )
    return health
