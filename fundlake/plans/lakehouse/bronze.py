"""Bronze layer: raw landing rows with ingestion timestamp and source metadata."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.stacking import stack

INGESTION_COLUMNS = ("_ingestion_ts", "_bronze_source")
DEFAULT_SOURCE = "landing"

LOAD_COLUMN = "_load"
BATCH_PREFIX = "batch-"


def batch_load_id(started_at: datetime) -> str:
    """Return the load ID for a batch run. These IDs sort chronologically."""
    return f"{BATCH_PREFIX}{started_at.astimezone(UTC):%Y%m%dT%H%M%S.%f}"


def stream_load_id(batch_id: int) -> str:
    """Return the load ID for a streaming micro-batch. A batch retried after a failure gets the same ID."""
    return f"arrival-{batch_id}"


def loads_since(since: datetime) -> Column:
    """Return a filter for loads that may have started at or after ``since``. Only batch loads can be pruned by ID."""
    load_id = F.col(LOAD_COLUMN)
    return ~load_id.startswith(BATCH_PREFIX) | (load_id >= batch_load_id(since))


def add_ingestion_metadata(df: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Add the ingestion timestamp and source columns."""
    return df.withColumns(
        dict(zip(INGESTION_COLUMNS, (F.current_timestamp(), F.lit(source))))
    )


def summarize_ingestion(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null ingestion timestamp count and latest load time per table, day and source."""
    metadata_by_table = {
        name: df.select("bas_dd", "load_ts", *INGESTION_COLUMNS)
        for name, df in tables.items()
    }
    return (
        stack(metadata_by_table, "table_name")
        .groupBy("table_name", "bas_dd", F.col("_bronze_source").alias("bronze_source"))
        .agg(
            F.count("*").alias("row_cnt"),
            F.count("_ingestion_ts").alias("stamped_cnt"),
            F.max("load_ts").alias("last_load_ts"),
        )
        .select(
            "table_name",
            "bas_dd",
            "row_cnt",
            "stamped_cnt",
            "bronze_source",
            "last_load_ts",
        )
    )
