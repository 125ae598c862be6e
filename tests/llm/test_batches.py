"""Tests for batched text processing."""

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc

from fundlake.llm import batches


def test_map_texts_releases_memory_after_each_batch(spark, monkeypatch):
    monkeypatch.setattr(batches, "release_memory", mock_release_memory := Mock())
    monkeypatch.setattr(batches.F, "arrow_udf", mock_arrow_udf := Mock())
    batches.map_texts(pc.utf8_length, "int", "text", limit=2)
    process_batch = mock_arrow_udf.call_args.args[0]
    assert process_batch(pa.array(["one", "", "three"])).to_pylist() == [3, 0, 5]
    assert mock_release_memory.call_count == 1
