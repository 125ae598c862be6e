"""Tests for similarity sketches, connected components and near-duplicate detection."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm import jobs, near_dedup
from fundlake.llm.batches import Ragged, sizes_to_offsets, mix64
from fundlake.llm.components import connected_components
from fundlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from fundlake.llm.shingles import (
    EMPTY_BIN,
    compute_fast_sketches,
    hashed_shingles,
    numbered_shingles,
)
from tests.llm.corpora import make_documents, with_clashing_columns, words
from tests.support.compare import assert_matches_definition, sorted_rows
from tests.support.frames import make_df

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "a",
    "A",
    "a b",
    " a\tB ",
    "a b c d e",
    "é",
    "É",
    "a a a a a a a",
    "a a a a a",
    "a\xa0b",
]


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def reference_components(nodes, edges):
    component = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component[src] != component[dst]
    ]:
        for src, dst in unmerged_edges:
            component[src] = component[dst] = min(component[src], component[dst])
    return component


def brute_force(texts, width):
    sets = [shingles(text, width) for text in texts]
    pairs = combinations([i for i, shingle_set in enumerate(sets) if shingle_set], 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    component = reference_components(range(len(texts)), edges)
    return [
        (i, len(shingle_set), component[i], component[i] == i)
        for i, shingle_set in enumerate(sets)
    ]


def as_sets(*sets):
    return Ragged(
        mix64(np.concatenate(sets).astype(np.uint64)),
        sizes_to_offsets([len(values) for values in sets]),
    )


@pytest.mark.parametrize("shingled", [hashed_shingles, numbered_shingles])
def test_shingle_set_sizes_and_intersections_match_reference(shingled):
    sets = shingled(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:], 4)
    for a, text_a in enumerate(EDGE_CASE_TEXTS):
        for b, text_b in enumerate(EDGE_CASE_TEXTS):
            assert len(np.intersect1d(sets.row(a), sets.row(b))) == len(
                shingles(text_a, 4) & shingles(text_b, 4)
            )


def test_sketches_fill_every_bin_and_are_independent_of_batching():
    sets = [np.arange(size) for size in (1, 2, 30, 5000)]
    sketches = compute_fast_sketches(as_sets(*sets, np.arange(0)), 200, 1)
    assert (sketches[:-1] != EMPTY_BIN).all() and (sketches[-1] == EMPTY_BIN).all()
    assert all(
        (compute_fast_sketches(as_sets(values), 200, 1) == row).all()
        for values, row in zip(sets, sketches)
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_sketches_estimate_jaccard_at_least_as_precisely_as_minhash(size):
    pair = as_sets(np.arange(size), np.arange(size) + size // 9)
    estimates = [
        np.equal(*compute_fast_sketches(pair, 200, seed)).mean() for seed in range(100)
    ]
    assert abs(np.mean(estimates) - 0.8) < 0.01
    assert np.std(estimates) < 1.2 * (0.8 * 0.2 / 200) ** 0.5


def test_connected_components_of_path_star_and_random_graphs(spark, many_tasks):
    rng = random.Random(1)
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(999, leaf) for leaf in range(500, 700)]
        + [(7, 7), (2, 1)]
    )
    edges += [(rng.randrange(-200, -100), rng.randrange(-200, -100)) for _ in range(60)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_df(spark, "one bigint, other int", [*edges, (3, None)])
    )
    assert sorted_rows(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_connected_components_with_node_edges_in_separate_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    edges = session.range(4, numPartitions=4).selectExpr("id", "9 AS hub")
    assert sorted_rows(connected_components(edges)) == [(1, 0), (2, 0), (3, 0), (9, 0)]


def test_job_matches_definition(spark, corpus_dir):
    assert_matches_definition(
        jobs.near_duplicates(spark, corpus_dir), "near_duplicates", corpus_dir
    )


def test_components_match_brute_force_with_large_lsh_buckets(
    spark, many_tasks, monkeypatch
):
    """Single-row LSH bands put dissimilar texts in the same buckets, so most edges require tiled comparison."""
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 3000)
    rng = random.Random(2)
    base = words(rng, 100)
    prefix = words(rng, 300)
    sequence = words(rng, 400)
    long_doc = words(rng, 60_000)
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        " ".join(long_doc[:-5000]),
        " ".join(long_doc[:30_000]),
    ]
    for _ in range(60):
        edited = base.copy()
        for i in rng.sample(range(0, 100, 9), rng.randint(2, 5)):
            edited[i] = rng.choice("xy")
        texts.append(" ".join(edited))
    for _ in range(25):
        suffix = words(rng, rng.randint(20, 70))
        texts += [" ".join(prefix + suffix), " ".join(prefix + suffix[:-10])]
    texts += [" ".join(sequence[start : start + 94]) for start in range(0, 200, 10)] + [
        " ".join(sequence[201:295])
    ]
    texts += [texts[20]] * 70
    rng.shuffle(texts)
    actual = near_duplicate_components(
        make_documents(spark, texts), SimilarityConfig(bands=12, rows=1)
    )
    assert sorted_rows(actual) == brute_force(texts, 5)


def test_drop_near_duplicates_preserves_schema_and_deduplicates_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "c"),
        (3, "d"),
        (4, "c"),
        (None, "e"),
        (5, None),
        (6, ""),
    ]
    docs = with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_rows(deduplicated, "doc_id", "text") == [
        (1, "a b"),
        (3, "d"),
        (4, "c"),
        (5, None),
        (6, ""),
    ]


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_components(make_documents(spark, [])).collect() == []
