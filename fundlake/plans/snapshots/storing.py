"""Helpers for writing derived snapshots."""

from pyspark.sql import DataFrame

from fundlake.runtime import materialize
from fundlake.sources.landing import LandingZone, add_load_metadata
from fundlake.sources.specs import TableSpec

SNAPSHOT_SOURCE = "local"


def store_day(zone: LandingZone, spec: TableSpec, snapshot: DataFrame) -> None:
    """Write a snapshot with load metadata, overwriting existing data for its date."""
    zone.replace_days(spec, add_load_metadata(snapshot, SNAPSHOT_SOURCE))


def store_in_scratch(spec: TableSpec, snapshot: DataFrame) -> DataFrame:
    """Write a snapshot to a new scratch zone and return it, including diagnostic columns not in the table schema."""
    snapshot = materialize(snapshot)
    store_day(LandingZone.scratch(snapshot.sparkSession), spec, snapshot)
    return snapshot
