"""Tests for the shared corpus helpers and the CLI."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.llm.__main__ import main
from fundlake.llm.batches import slice_by_size, split_words
from fundlake.llm.corpus import find_duplicate_groups, with_offsets
from fundlake.llm.pieces import decode_pieces, encode_pieces
from fundlake.runtime import CHECKPOINT_SETTING
from tests.support.compare import sorted_rows


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\v\f\r\x1c\x85\xa0\0aé"), min_size=1))
def test_split_words_splits_only_on_ascii_whitespace(texts):
    word_ids, vocabulary = split_words(pa.array(texts))
    actual = [
        [word.encode() for word in vocabulary.take(word_ids.row(i)).to_pylist()]
        for i in range(len(texts))
    ]
    assert actual == [text.encode().split() for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_each_row_once_and_exceed_limit_by_at_most_one_row(sizes):
    chunks = [sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, int), 20)]
    assert sum(chunks, []) == sizes and all(sum(chunk[:-1]) < 20 for chunk in chunks)


def test_skewed_group_is_spread_across_partitions(spark, many_tasks):
    df = spark.range(9000).selectExpr(
        "id", "CASE WHEN id < 8000 THEN -1 WHEN id < 8002 THEN -2 ELSE id END AS key"
    )
    groups = (
        find_duplicate_groups(df, ["key"], least=F.min("id"))
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert dict(groups.groupby(["least", "members"]).size()) == {
        (0, 8000): 8000,
        (8000, 2): 2,
    }
    assert groups.task.value_counts().max() < 0.3 * len(groups)


def test_offsets_accumulate_across_range_partitions_of_large_group(spark, many_tasks):
    df = spark.range(3000).selectExpr("id", "id < 2900 AS large", "id % 7 AS size")
    expected = [
        offset
        for ids in (range(2899), range(2900, 2999))
        for offset in accumulate([0, *(n % 7 for n in ids)])
    ]
    assert sorted_rows(
        with_offsets(df, F.col("size"), ["id"], ["large"]), "id", "offset"
    ) == list(enumerate(expected))


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert sorted_rows(decode_pieces(encode_pieces(docs)), "text") == [
        ("a\N{REPLACEMENT CHARACTER}b",)
    ]


def test_cli_writes_output_and_cleans_up_checkpoints(spark, corpus_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/step-*"))
    main(
        [
            "exact_duplicates",
            "--data",
            corpus_dir,
            "--output",
            str(tmp_path / "groups"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "groups")).where("NOT kept").count() > 0
    assert set(checkpoint_dir.glob("*/step-*")) == existing_checkpoints
