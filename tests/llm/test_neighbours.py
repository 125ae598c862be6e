"""Tests comparing nearest-neighbour search with a brute-force reference."""

import math

import numpy as np
import pytest

from fundlake.llm import jobs
from fundlake.llm.corpus import read_table
from fundlake.llm.neighbours import VantageIndex
from fundlake.llm.vantage import VantageTree
from fundlake.operators.matrices import unit_rows
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import sorted_rows
from tests.support.frames import make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(vectors: dict, query_ids) -> list[tuple]:
    unit_vecs = {
        key: np.array(vector) / math.hypot(*vector) for key, vector in vectors.items()
    }
    hits = []
    for query_id in sorted(query_ids):
        candidates = [
            key
            for key in unit_vecs
            if key != query_id and len(unit_vecs[key]) == len(unit_vecs[query_id])
        ]
        top_k = sorted(
            (-math.fsum(unit_vecs[query_id] * unit_vecs[key]), key)
            for key in candidates
        )[:5]
        hits += [
            (query_id, rank, key, pytest.approx(-score, abs=1e-12))
            for rank, (score, key) in enumerate(top_k, 1)
        ]
    return hits


def test_job_matches_brute_force(spark, corpus_dir):
    vectors = dict(
        read_table(spark, corpus_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force(vectors, [key for key in vectors if key % 50 == 0])
    assert sorted_rows(jobs.nearest_vectors(spark, corpus_dir)) == expected


@pytest.mark.parametrize("dimensions", [3, 8, 32])
def test_relaxation_of_one_is_exact_and_higher_values_reduce_comparisons(dimensions):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(30, dimensions))[
        rng.integers(30, size=6000)
    ] + rng.normal(0, 0.2, (6000, dimensions))
    ids = np.arange(6000)
    query_ids = np.arange(0, 6000, 20)
    exact_ids = np.argsort(-unit_rows(vectors[query_ids]) @ unit_rows(vectors).T)[
        :, 1:6
    ]
    tree = VantageTree.build(ids, vectors, 64)
    strict, relaxed = (
        tree.search(vectors[query_ids], query_ids, 5, relaxation)
        for relaxation in (1, 1.5)
    )
    assert (strict.ids == exact_ids).all()
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_ids, relaxed.ids)
            ]
        )
        >= 0.95
    )
    assert relaxed.compared.mean() < strict.compared.mean() < 0.6 * len(ids)


def test_handles_edge_case_vectors_and_ties_across_shards_and_blocks(spark):
    rng = np.random.default_rng(6)
    valid = {
        key: [1.0, 2.0, 3.0] if key % 3 == 0 else rng.normal(size=3).tolist()
        for key in range(-20, 280)
    }
    valid |= {
        500: [1e300, 3e300, -2e300],
        501: [1e-300, 0.0, 0.0],
        600: [1.0, 0.0],
        601: [-1.0, 0.0],
        700: [1.0],
    }
    invalid = [
        None,
        [],
        [0.0, 0.0, -0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 800),
        (1, valid[1]),
        (None, [1.0, 1.0, 1.0]),
    ]
    vectors = with_clashing_columns(make_df(spark, SCHEMA, rows))
    index = VantageIndex.build(vectors, shard_numbers=300, least_shards=1, leaf_rows=4)
    assert index.shards == 4
    assert sorted_rows(
        index.search(vectors, relaxation=1, block_numbers=400)
    ) == brute_force(valid, valid)
    assert sorted_rows(index.search(vectors.where("vec_id = 700"), skip_own=False)) == [
        (700, 1, 700, 1.0)
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert VantageIndex.build(empty_df).search(empty_df).collect() == []
