"""Reducing Python worker memory usage between batches."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and each would otherwise hold its peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
