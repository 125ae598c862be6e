"""Helpers for building small test inputs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundlake.runtime import literal_rows
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import TableSpec


def at(month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in 2026."""
    return datetime(2026, month, day, hour, minute, tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    column_names = StructType.fromDDL(schema).names
    return literal_rows(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def write_landing_file(
    zone: LandingZone, spec: TableSpec, rows: DataFrame | Sequence[tuple]
) -> None:
    """Append the rows as a single file to the table's landing directory."""
    rows = (
        rows if isinstance(rows, DataFrame) else make_df(zone.spark, spec.schema, rows)
    )
    rows.coalesce(1).write.save(zone.path(spec), zone.file_format, "append")


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
