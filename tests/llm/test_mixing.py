"""Tests for weighted source mixing."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.llm import jobs
from fundlake.llm.corpus import read_table
from fundlake.llm.mixing import (
    MixConfig,
    mix_sources,
    permute_index,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.frames import executed_plan, make_df

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig(round_robin_weights(1, 2, 3), block_words=8, shard_blocks=32)


def edge_case_rows():
    """Build rows that include a dominant, a tiny and an empty source. Each word encodes its doc id and position."""
    rng = random.Random(4)
    sources = ["hot"] * 150 + ["Z"] * 30 + ["é"] * 30 + [None] * 30
    doc_specs = [(source, rng.randrange(80)) for source in sources] + [
        ("tiny", 3),
        ("hot", 5000),
        ("", 0),
    ]
    rows = [
        (i, "\n ".join(f"{i}:{n}" for n in range(size)), source)
        for i, (source, size) in enumerate(doc_specs)
    ]
    return [*rows, (-1, None, "Z")]


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: 1 + i % 3 for i, name in enumerate(names)}, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in weights
            if weights[name] * words_per_weight > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        capped, weights = capped | over_cap, {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def assert_meets_targets(usage, rows):
    usage_by_id = {row.doc_id: row for row in usage.collect()}
    sizes = Counter()
    sampled_sizes = Counter()
    assert len(usage_by_id) == len(rows)
    for doc_id, text, source in rows:
        assert usage_by_id[doc_id].size == len((text or "").encode().split())
        sizes[source] += usage_by_id[doc_id].size
        sampled_sizes[source] += usage_by_id[doc_id].taken
    targets = expected_targets(sizes)
    for doc_id, _, source in rows:
        row, passes = usage_by_id[doc_id], targets[source] / max(sizes[source], 1)
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert np.floor(passes) * row.size <= row.taken <= np.ceil(passes) * row.size
    assert all(abs(sampled_sizes[source] - targets[source]) <= 0.5 for source in sizes)


@pytest.fixture(scope="module")
def mix(spark):
    rows = [*edge_case_rows(), edge_case_rows()[0], (None, "no id", "hot")]
    return mix_sources(with_clashing_columns(make_df(spark, SCHEMA, rows)), RECIPE)


def test_job_meets_targets_without_python_udfs(spark, corpus_dir):
    usage = jobs.source_mix(spark, corpus_dir)
    assert_meets_targets(
        usage,
        sorted_rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text", "source"
        ),
    )
    assert not re.search("Python|Pandas|Arrow|RDD", executed_plan(usage))


def test_edge_case_sources_meet_targets(mix):
    assert_meets_targets(mix.usage(), edge_case_rows())


def test_blocks_documents_and_usage_are_consistent(mix):
    blocks = mix.blocks().collect()
    documents = mix.documents()
    block_word_counts = Counter(word for block in blocks for word in block.tokens)
    assert block_word_counts == Counter(
        word for row in documents.collect() for word in row.text.split()
    )
    words_per_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }
    assert documents.dtypes == mix.docs.dtypes

    partial_block_counts = Counter(
        block.source for block in blocks if len(block.tokens) != RECIPE.block_words
    )
    assert max(partial_block_counts.values()) <= RECIPE.max_passes
    assert all(
        block.tokens
        == sorted(block.tokens, key=lambda word: [*map(int, word.split(":"))])
        for block in blocks
    )
    assert sorted(
        block.shard * RECIPE.shard_blocks + block.slot for block in blocks
    ) == list(range(len(blocks)))

    hot_blocks_per_shard = np.bincount(
        [block.shard for block in blocks if block.source == "hot"]
    )[:-1]
    hot_fraction = hot_blocks_per_shard.mean() / RECIPE.shard_blocks
    assert (
        0.5
        < hot_blocks_per_shard.var()
        / (RECIPE.shard_blocks * hot_fraction * (1 - hot_fraction))
        < 1.7
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, many_tasks):
    assert_same_rows(
        mix_sources(
            make_df(spark, SCHEMA, edge_case_rows()[::-1]).repartition(5), RECIPE
        ).usage(),
        mix.usage(),
    )


def test_named_weights_exclude_unlisted_sources_and_respect_max_passes(spark):
    docs = make_df(
        spark, SCHEMA, [(1, " a  b ", "x"), (2, "c d e f g h i j", "y"), (3, "k", None)]
    )
    mixed = mix_sources(
        docs, MixConfig(weights_by_name({"x": 1}), max_passes=2)
    ).documents()
    assert sorted_rows(mixed) == [(1, " a  b ", "x")] * 2


def test_permutations_are_bijective_for_every_size_and_differ_by_key(spark):
    indexes = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS at"
    )
    rows = indexes.select(
        "*", *(permute_index(F.col("at"), F.col("size"), F.lit(key)) for key in (1, 2))
    ).collect()
    assert {(size, permuted) for size, _, permuted, _ in rows} == {
        (size, index) for size, index, _, _ in rows
    }
    assert (
        np.mean(
            [
                permuted_a in (index, permuted_b)
                for _, index, permuted_a, permuted_b in rows
            ]
        )
        < 0.1
    )


def test_empty_input_returns_empty_mix(spark):
    empty_mix = mix_sources(make_df(spark, SCHEMA, []), RECIPE)
    assert (
        empty_mix.usage().collect()
        == empty_mix.blocks().collect()
        == empty_mix.documents().collect()
        == []
    )
