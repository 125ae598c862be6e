"""Audit log of table loads. It shares the scheduler log's schema, so the operations reports can read both."""

import logging
import secrets
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from fundlake.runtime import literal_rows
from fundlake.sources.catalog import Namespace
from fundlake.sources.specs import TASK_RUNS

log = logging.getLogger(__name__)


class LoadLog:
    """Buffer one run's load records and flush them in a single write when the ``with`` block exits, even on failure."""

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        self.table = namespace.table("operations", TASK_RUNS.name)
        self.run_id = secrets.randbits(63)
        self._entries: list[dict] = []

    def __enter__(self) -> "LoadLog":
        return self

    def __exit__(self, *_) -> None:
        self.table.append(self._rows().coalesce(1))

    def record(
        self, layer: str, table_name: str, load_fn: Callable[[], int | None]
    ) -> None:
        """Run ``load_fn``, which returns the number of rows written, and record its duration and status."""
        entry = {
            "task_run_id": secrets.randbits(63),
            "run_id": self.run_id,
            "usernumber": self.namespace.usernumber,
            "layer": layer,
            "table_name": table_name,
            "attempt": 1,
            "start_ts": datetime.now(UTC),
            "status": "CANCELED",
            "rows_written": None,
        }
        try:
            entry.update(rows_written=load_fn(), status="SUCCEEDED")
        except Exception as error:
            entry.update(
                status="FAILED",
                failure={"error_class": type(error).__name__, "message": str(error)},
            )
            raise
        finally:
            self._entries.append({**entry, "end_ts": datetime.now(UTC)})
            log.info(
                "%s %s: %s, %d rows written",
                layer,
                table_name,
                entry["status"],
                entry["rows_written"] or 0,
            )

    def _rows(self) -> DataFrame:
        return literal_rows(self.namespace.spark, self._entries, TASK_RUNS.schema)
