"""Test the broadcast and tiled similarity search strategies against a brute-force reference."""

import random

import numpy as np
import pytest

from fundlake.operators import similarity
from fundlake.operators.similarity import Limits, SearchSpec, find_most_similar
from tests.support.compare import sorted_rows
from tests.support.frames import executed_plan, make_df

LIMITS_BY_STRATEGY = {
    "broadcast": Limits(),
    "tiles": Limits(broadcast_rows=3, tile_queries=4, tile_items=25),
}
SEARCHES = {
    "plain": SearchSpec("query", "item", 4),
    "within": SearchSpec("query", "item", 4, within="label"),
    "differ_in": SearchSpec("query", "item", 4, differ_in="label"),
    "one_per": SearchSpec("query", "item", 3, one_per="label"),
    "more than there are": SearchSpec("query", "item", 500),
}


def _rows(rng, count, labels):
    """Generate (id, label, vector) rows. Every third row has the same vector, which produces tied scores."""
    vectors = (
        [rng.gauss(0, 1) for _ in range(4)] if i % 3 else [1.0, 2.0, 0.0, 0.0]
        for i in range(count)
    )
    return [(str(i), rng.choice(labels), vector) for i, vector in enumerate(vectors)]


def _brute_force_search(queries, items, spec):
    for query_id, query_label, query_vector in sorted(queries):
        hits = []
        for item_id, item_label, item_vector in items:
            if not (
                spec.within
                and query_label != item_label
                or spec.differ_in
                and query_label == item_label
            ):
                score = round(
                    np.dot(query_vector, item_vector)
                    / np.linalg.norm(query_vector)
                    / np.linalg.norm(item_vector),
                    6,
                )
                hits.append((-score, item_label if spec.one_per else item_id, item_id))
        best_by_group = {
            group: (score, group, item_id)
            for score, group, item_id in sorted(hits, reverse=True)
        }
        for rank, (score, _, item_id) in enumerate(
            sorted(best_by_group.values())[: spec.k], start=1
        ):
            yield query_id, rank, item_id, -score


def _make_dataframes(spark, queries, items):
    schema_suffix = "string, label string, embedding array<double>"
    return make_df(spark, f"query {schema_suffix}", queries), make_df(
        spark, f"item {schema_suffix}", items
    )


@pytest.mark.parametrize("way", LIMITS_BY_STRATEGY)
@pytest.mark.parametrize("kind", SEARCHES)
def test_search_matches_brute_force(spark, monkeypatch, way, kind):
    monkeypatch.setattr(similarity, "SCORES_AT_ONCE", 60)
    rng = random.Random(6)
    queries = _rows(rng, 12, "aabcz")
    items = _rows(rng, 150, "aaaabcdef")
    hits = find_most_similar(
        *_make_dataframes(spark, queries, items),
        SEARCHES[kind],
        LIMITS_BY_STRATEGY[way],
    )
    assert ("CoGroups" in executed_plan(hits)) == (way == "tiles")
    assert sorted_rows(hits, "query", "hit_rank", "item", "score") == list(
        _brute_force_search(queries, items, SEARCHES[kind])
    )


@pytest.mark.parametrize("way", LIMITS_BY_STRATEGY)
def test_empty_queries_or_items_return_no_hits(spark, way):
    rows = _rows(random.Random(7), 9, "a")
    for queries, items in ((rows, []), ([], rows)):
        assert (
            find_most_similar(
                *_make_dataframes(spark, queries, items),
                SEARCHES["plain"],
                LIMITS_BY_STRATEGY[way],
            ).count()
            == 0
        )


def test_opposite_vectors_are_returned_with_negative_score(spark):
    hits = find_most_similar(
        *_make_dataframes(spark, [("q", "a", [1.0, 1.0])], [("i", "a", [-3.0, -3.0])]),
        SEARCHES["plain"],
    )
    assert sorted_rows(hits, "item", "score") == [("i", -1.0)]
