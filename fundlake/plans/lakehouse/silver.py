"""Silver layer: deduplication, type casting and access to the silver tables used by reports."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.numbers import to_number_sql
from fundlake.operators.dealing import count_groups
from fundlake.runtime import collect_distinct_values, materialize
from fundlake.sources import specs
from fundlake.sources.landing import (
    VERSION_ORDER,
    LandingZone,
    get_latest_records,
    drop_null_keys,
)
from fundlake.sources.specs import TableSpec
from fundlake.sources.tables import BY_DAY, Table, DedupSpec

# Above this many days an IN filter is not worthwhile; the joins drop non-matching rows instead.
MAX_FILTER_DAYS = 1000


def _cast_column_sql(spec: TableSpec, name: str) -> str:
    target_type = spec.silver_types.get(name)
    if target_type is None:
        expr = name
    elif (spec.columns[name], target_type) == ("string", "double"):
        expr = to_number_sql(name)
    else:
        expr = f"try_cast({name} AS {target_type})"
    return f"{expr} AS {spec.silver_names.get(name, name)}"


def _cast_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.selectExpr(
        *(
            _cast_column_sql(spec, name)
            for name in rows.columns
            if name not in spec.silver_omits
        )
    )


def _dedup_spec(spec: TableSpec) -> DedupSpec:
    return DedupSpec(VERSION_ORDER, partial(_cast_columns, spec=spec))


def to_silver(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean landing or bronze rows: drop null keys, keep the latest row per key, then cast and rename columns.

    Casting comes last so that ties are broken on raw values and superseded rows are never parsed.
    """
    return _cast_columns(get_latest_records(rows, spec), spec)


def to_silver_by_day(
    rows: DataFrame, spec: TableSpec, counted: pa.Table | None = None
) -> DataFrame:
    """Return the ``to_silver`` rows ready for writing, in bounded-size partitions that each span few days."""
    return _dedup_spec(spec).winners(
        drop_null_keys(rows, spec), spec.keys, BY_DAY.value, counted=counted
    )


def count_by_day(rows: DataFrame, spec: TableSpec) -> pa.Table:
    """Precompute the per-day ``count_groups`` result used by a merge, for callers that also need the counts."""
    return count_groups(drop_null_keys(rows, spec), BY_DAY.value, spec.keys)


def merge_into_silver(
    table: Table, rows: DataFrame, spec: TableSpec, counted: pa.Table | None = None
) -> int:
    """Insert the ``to_silver`` rows with new keys, shuffling them once, and return the inserted row count."""
    return table.insert_missing(
        drop_null_keys(rows, spec),
        spec.keys,
        versions=_dedup_spec(spec),
        counted=counted,
    ).rows


def filter_by_days(rows: DataFrame, days: Sequence[str] | None) -> DataFrame:
    """Filter to the given business days (all if None). Spark pushes the filter past the cleaning to the scan."""
    return rows if days is None else rows.where(F.col("bas_dd").isin(list(days)))


@dataclass(frozen=True)
class Silver:
    """The five silver tables, whether stored (``Lakehouse.silver``) or cleaned on the fly from landing."""

    read: Callable[[TableSpec, Sequence[str] | None], DataFrame]
    days: Sequence[str] | None = None

    @classmethod
    def from_landing(
        cls, spark: SparkSession, landing_dir: str, reused: Collection[TableSpec] = ()
    ) -> "Silver":
        """Build the silver DataFrames that an initial load from landing would produce, without creating tables.

        The ``reused`` tables, which a report scans several times, are materialized once in the shared directory.
        """
        landing = LandingZone(spark, landing_dir)

        def read(spec: TableSpec, days: Sequence[str] | None) -> DataFrame:
            rows = filter_by_days(landing.read(spec), days)
            return (
                materialize(to_silver_by_day(rows, spec))
                if spec in reused
                else to_silver(rows, spec)
            )

        return cls(read)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read(specs.CUSTOMERS, self.days)

    @cached_property
    def cash(self) -> DataFrame:
        return self.read(specs.CASH, self.days)

    @cached_property
    def holdings(self) -> DataFrame:
        return self.read(specs.HOLDINGS, self.days)

    @cached_property
    def funds(self) -> DataFrame:
        return self.read(specs.FUNDS, self.days)

    @cached_property
    def trades(self) -> DataFrame:
        return self.read(specs.TRADES, self.days)

    def trades_through(self, column: str) -> DataFrame:
        """Return trades for a report that uses no column after ``column``, so that cleaning can prune the rest."""
        return self.read(specs.TRADES.through(column), self.days)

    @cached_property
    def prices(self) -> DataFrame:
        """The non-null closing prices: ``etf_code``, ``bas_dd`` and ``price``."""
        closing_prices = self.trades_through("tdd_clsprc").where(
            "tdd_clsprc IS NOT NULL"
        )
        return closing_prices.selectExpr(
            "isu_cd AS etf_code", "bas_dd", "tdd_clsprc AS price"
        )

    def on_master_days(self) -> "Silver":
        """Filter all tables to the customer master's snapshot dates, for reports that join to it by day.

        The master is monthly and the other tables daily, so this drops about 29 of 30 rows before the shuffle.
        """
        return replace(
            self,
            days=collect_distinct_values(self.customers, "bas_dd", MAX_FILTER_DAYS),
        )

    def on_latest_master_day(self) -> "Silver":
        """Filter all tables to the customer master's latest snapshot date."""
        return replace(self, days=[self.customers.agg(F.max("bas_dd")).first()[0]])
