"""Watermarks for bronze-to-silver merges. They are stored in the silver table's directory and deleted with it."""

import json
from datetime import UTC, datetime

from fundlake.sources import files
from fundlake.sources.tables import Table


def set_merge_watermark(table: Table, until: datetime) -> None:
    """Record that all bronze rows ingested before ``until`` are merged, along with the table's size in bytes."""
    watermark = {
        "until": until.isoformat(),
        "bytes": files.total_bytes(table.spark, table.path),
    }
    files.write_text_atomically(
        table.spark,
        f"{table.path}/_merged/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
        json.dumps(watermark),
    )


def get_merge_watermark(table: Table) -> datetime | None:
    """Return the latest watermark, or None if there is none or the table has since shrunk and may have lost rows."""
    path = files.last_glob_match(table.spark, f"{table.path}/_merged/[0-9]*")
    if path is None:
        return None
    watermark = json.loads(files.read_text(table.spark, path))
    is_valid = files.total_bytes(table.spark, table.path) >= watermark["bytes"]
    return datetime.fromisoformat(watermark["until"]) if is_valid else None
