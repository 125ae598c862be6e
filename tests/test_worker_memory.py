"""Test the peak memory used to process one batch in a Python worker."""

import tracemalloc

import numpy as np
import pyarrow as pa

from fundlake.operators import chunking, codebook
from fundlake.operators.matrices import unit_rows


def measure_peak_memory(func, *args):
    """Call `func` and return its result and the peak bytes allocated by Python and NumPy during the call."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_chunking_does_not_materialize_entire_batch_as_python_strings():
    pages = pa.array(
        [[f"page {page_num} " + "word " * 100] for page_num in range(5000)]
    )
    chunks, peak_bytes = measure_peak_memory(
        chunking._split_batch, pages, chunking.pack_paragraphs, chunking.DEFAULT_SIZES
    )
    assert chunks == pages and peak_bytes < pages.nbytes / 5


def test_nearest_centroid_search_does_not_copy_entire_matrix():
    vectors = unit_rows(np.random.default_rng(0).normal(size=(30_000, 64)))
    nearest, peak_bytes = measure_peak_memory(
        codebook._find_nearest_centres, vectors, vectors[:40], 1
    )
    assert (
        nearest[:, 0] == (vectors @ vectors[:40].T).argmax(axis=1)
    ).all() and peak_bytes < vectors.nbytes / 4
