"""Default dates for replay jobs, which load a table's history in two batches to demonstrate rerun behaviour."""

from datetime import UTC, date, datetime

DEFAULT_CUTOFF = datetime(2026, 3, 1, tzinfo=UTC)
DEFAULT_RUN_DATE = date(2026, 3, 2)
