"""Tests that compare the generic operators with brute-force Python implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.functions.draws import uniform
from fundlake.operators import balancing, joins
from fundlake.operators.asof import asof_join
from fundlake.operators.changes import build_change_feed, pair_consecutive_snapshots
from fundlake.operators.clustering import fit_centres
from fundlake.operators.cooccurrence import MAX_HEAVY_MEMBERS, top_cooccurring_items
from fundlake.operators.dedup import get_earliest_rows, get_latest_rows
from fundlake.operators.embedding import embed
from fundlake.operators.ranking import exact_quantile, top_k_unowned, number_rows, top_k
from fundlake.operators.sampling import sample_per_member
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.frames import executed_plan, make_df


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_deduplication_keeps_one_whole_row_per_key(spark):
    rows = [
        (9, "a", None),
        (1, "a", 2),
        (None, "a", 3),
        (4, "b", 1),
        (5, "b", 1),
        (None, None, None),
    ]
    df = make_df(spark, "value int, key string, version int", rows)
    assert set(sorted_rows(get_latest_rows(df, ["key"], ["version"]))) == {
        rows[2],
        rows[4],
        rows[5],
    }
    assert set(sorted_rows(get_earliest_rows(df, ["key"], ["version"]))) == {
        rows[0],
        rows[3],
        rows[5],
    }


def test_hot_keys_are_reduced_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    assert (
        "partial_max"
        in executed_plan(get_latest_rows(df, ["key"])).split("Exchange")[-1]
    )
    assert (
        "WindowGroupLimit"
        in executed_plan(top_k(df, ["key"], ["id"], 5, "rank")).split("Exchange")[-1]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "exceeded", [0, 1, 2], ids=["estimated small", "measured small", "large"]
)
def test_lookup_join_matches_plain_join(spark, monkeypatch, exceeded, how):
    for limit in ["ESTIMATED_BROADCAST_BYTES", "MAX_BROADCAST_ROWS"][:exceeded]:
        monkeypatch.setattr(joins, limit, 0)
    rng = random.Random(8)
    rows = [
        (rng.randrange(50), rng.choice(["hot"] * 4 + ["cold", "unknown", None]))
        for _ in range(300)
    ]
    left = make_df(spark, "value int, key string", rows)
    lookup = make_df(
        spark,
        "key string, name string",
        [("hot", "a"), ("hot", "b"), ("cold", None), (None, "c")],
    )
    joined = joins.lookup_join(left, lookup, ["key"], how)
    assert ("_salt" in executed_plan(joined)) == (exceeded == 2)
    assert_same_rows(joined, left.join(lookup, "key", how))
    assert joins.lookup_join(left.limit(0), lookup, ["key"], how).isEmpty()


def test_large_lookup_is_salted_despite_small_compressed_size(spark, tmp_path):
    join_keys = ["fund", "day"]
    path = str(tmp_path / "lookup")
    spark.range(joins.MAX_BROADCAST_ROWS + 1).selectExpr(
        "id DIV 100 AS fund", "id % 100 AS day"
    ).write.parquet(path)
    lookup = spark.read.parquet(path)
    assert balancing.estimate_size_bytes(lookup) < joins.ESTIMATED_BROADCAST_BYTES
    joined = joins.lookup_join(
        make_df(spark, "fund bigint, day bigint", [(7, 7), (7, 100)]), lookup, join_keys
    )
    assert "_salt" in executed_plan(joined) and sorted_rows(joined) == [(7, 7)]


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salting_distributes_hot_key_across_partitions(
    spark, many_ranges, nothing_is_small, hot_key
):
    df = spark.range(90_000).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")
    joined = joins.lookup_join(
        df, spark.range(90_000).selectExpr("id AS key", "-id AS name"), ["key"], "left"
    )
    row_counts = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(row_counts) == 90_000
        and len(row_counts) > 3
        and max(row_counts) < 1.1 * min(row_counts)
    )


def test_medium_write_balances_skewed_day_across_tasks_with_few_files(spark):
    df = spark.range(900_000).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS day")
    clustered = balancing.cluster_for_write(df, "day")
    files = (
        clustered.groupBy(F.spark_partition_id().alias("task"), "day")
        .count()
        .toPandas()
    )
    cores = balancing.core_count(df)
    assert (
        files.groupby("task")["count"].sum().max() < 1.5 * 900_000 / cores
        and len(files) < 50 + cores
    )


def test_cluster_for_write_avoids_range_sampling_of_model_output(spark, monkeypatch):
    monkeypatch.setattr(balancing, "SINGLE_TASK_BYTES", 0)
    texts = spark.range(1000).selectExpr("string(id) AS text", "id % 3 AS bucket")
    assert "rangepartitioning" in executed_plan(
        balancing.cluster_for_write(texts, "bucket")
    )
    assert "REBALANCE" in executed_plan(
        balancing.cluster_for_write(embed(texts), "bucket")
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_ranges):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), value)
        for value in rng.sample(range(900), 500)
    ]
    df = make_df(spark, "key string, value int", rows)
    expected = []
    for key in (None, "cold", "hot"):
        values = sorted(
            (value for row_key, value in rows if row_key == key), reverse=True
        )
        expected += [
            (key, position, value, len(values))
            for position, value in enumerate(values, start=1)
        ]
    assert (
        sorted_rows(
            number_rows(df, [F.desc("value")], ["key"]),
            "key",
            "position",
            "value",
            "group_size",
        )
        == expected
    )
    global_ranking = sorted_rows(number_rows(df, ["value"]), "position", "value")
    assert global_ranking == list(
        enumerate(sorted(value for _, value in rows), start=1)
    )


def test_quantiles_are_exact_and_interpolated(spark, many_ranges):
    rng = random.Random(2)
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    groups = {
        size: [rng.choice([0.0, rng.random()]) for _ in range(size)]
        for size in (1, 2, 7, 200)
    }
    rows = [
        (size, value, index)
        for size, values in groups.items()
        for index, value in enumerate(values)
    ]
    numbered = number_rows(
        make_df(spark, "size int, value double, at int", rows),
        ["value", "at"],
        ["size"],
    )
    for size, *actual in (
        numbered.groupBy("size")
        .agg(*(exact_quantile("value", p) for p in probabilities))
        .collect()
    ):
        assert actual == pytest.approx(np.quantile(groups[size], probabilities))


def test_top_k_unowned_finds_items_at_any_rank(spark):
    ranking = number_rows(spark.range(40).toDF("item"), ["item"])
    owned = [("most", item) for item in range(38)] + [
        ("gaps", 0),
        ("gaps", 2),
        ("gaps", 99),
    ]
    members = make_df(spark, "member string", [("most",), ("gaps",), ("none",)])
    actual = top_k_unowned(
        members,
        make_df(spark, "member string, item long", owned),
        ranking,
        "member",
        "item",
        3,
    )
    expected = {"gaps": [1, 3, 4], "most": [38, 39], "none": [0, 1, 2]}
    assert sorted_rows(actual, "member", "pick", "item") == [
        (member, rank, item)
        for member, items in expected.items()
        for rank, item in enumerate(items, start=1)
    ]


@pytest.mark.parametrize("in_periods", [False, True])
@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row(spark, forward, strict, in_periods):
    rng = random.Random(3)
    left = [(row_id, rng.choice("abc"), rng.randrange(60)) for row_id in range(150)]
    right = [
        (key, time, rng.choice([None, time]))
        for key in "abd"
        for time in rng.sample(range(60), 9)
    ]

    def find_nearest_value(key, time):
        gaps = [
            ((ts - time) * (1 if forward else -1), value)
            for right_key, ts, value in right
            if right_key == key
        ]
        return min((gap for gap in gaps if gap[0] >= strict), default=(0, None))[1]

    joined = asof_join(
        make_df(spark, "row int, key string, time int", left),
        make_df(spark, "key string, time int, value int", right),
        ["key"],
        "time",
        forward=forward,
        strict=strict,
        period=F.expr("time DIV 5") if in_periods else None,
    )
    assert sorted_rows(joined) == [
        (row_id, key, time, find_nearest_value(key, time)) for row_id, key, time in left
    ]


def test_change_feed_contains_only_inserted_and_deleted_keys(spark):
    old = make_df(spark, "id string, text string", [("kept", "k"), ("gone", "g")])
    new = make_df(spark, "id string, text string", [("kept", "k"), ("fresh", "f")])
    assert sorted_rows(build_change_feed(old, new, "id")) == [
        ("fresh", "f", "insert"),
        ("gone", "g", "delete"),
    ]


def test_consecutive_snapshot_pairs_include_added_and_removed_keys(spark):
    rng, days = random.Random(4), [1, 2, 5, 6, 9]
    values = {
        (key, day): rng.randrange(3)
        for key in range(30)
        for day in days
        if rng.random() < 0.5
    }
    df = make_df(
        spark,
        "key int, day int, value int",
        [(*key_and_day, value) for key_and_day, value in values.items()],
    )
    expected = [
        (key, day, prev_day, values.get((key, prev_day)), values.get((key, day)))
        for key in range(30)
        for prev_day, day in pairwise(days)
        if (key, prev_day) in values or (key, day) in values
    ]
    paired = pair_consecutive_snapshots(df, ["key"], "day")
    assert (
        sorted_rows(paired, "key", "day", "prev_day", "before.value", "after.value")
        == expected
    )


def _count_sampled_item_sets(spark, members, wanted, owned_items):
    population = spark.range(members).withColumn("wanted", F.lit(wanted))
    owned = population.select("id", F.explode(F.lit(owned_items)).alias("item"))
    candidates = make_df(spark, "item string", [(item,) for item in "abcdefga"])
    samples = sample_per_member(
        population,
        candidates,
        "id",
        "item",
        "wanted",
        lambda draw_index: uniform(1, "test", "id", draw_index),
        owned,
    )
    return Counter(map(tuple, samples.toPandas().groupby("id")["item"].apply(sorted)))


def test_every_subset_of_unowned_items_is_equally_likely(spark):
    subset_counts = _count_sampled_item_sets(
        spark, members=10_000, wanted=2, owned_items=["a", "d", "unknown"]
    )
    assert set(subset_counts) == set(combinations("bcefg", 2))
    assert all(abs(count - 1000) < 5 * 30 for count in subset_counts.values())


def test_sampling_stops_when_candidates_are_exhausted(spark):
    assert _count_sampled_item_sets(
        spark, members=20, wanted=9, owned_items=list("abdeg")
    ) == {("c", "f"): 20}
    assert (
        _count_sampled_item_sets(
            spark, members=20, wanted=9, owned_items=list("abcdefg")
        )
        == {}
    )


def assert_exact_partners(spark, baskets, k, *tiling_args):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in sorted(set().union(*baskets)):
        partners = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == item
        )
        expected += [
            (item, rank, partner, -count)
            for rank, (count, partner) in enumerate(partners[:k], start=1)
        ]
    pairs = make_df(
        spark,
        "member int, item string",
        [(m, i) for m, basket in enumerate(baskets) for i in basket],
    )
    actual = top_cooccurring_items(pairs, "member", "item", k, *tiling_args)
    assert (
        sorted_rows(actual, "item", "partner_rank", "partner", "shared_cnt") == expected
    )


@pytest.mark.parametrize("tile_work", [20, 100, 10**6])
@pytest.mark.parametrize("block_items", [7, 512])
def test_top_cooccurring_items_are_exact_for_any_tile_size(
    spark, block_items, tile_work
):
    rng = random.Random(5)
    items = [f"item {index}" for index in range(30)]
    baskets = [{items[4], *rng.sample(items, rng.randrange(4))} for _ in range(200)]
    assert_exact_partners(
        spark, [*baskets, set(items), {"alone"}], 4, block_items, tile_work
    )


@pytest.mark.parametrize("giants", [3, MAX_HEAVY_MEMBERS + 2])
def test_top_cooccurring_items_are_exact_when_large_baskets_dominate(spark, giants):
    rng = random.Random(9)
    items = [f"item {index}" for index in range(120)]
    baskets = [{items[77], *rng.sample(items, 2)} for _ in range(40)]
    baskets += [
        set(rng.sample(items, 80 if index < 3 else 11)) for index in range(giants)
    ]
    assert_exact_partners(spark, baskets, 3, 10, 50)


def test_centroids_are_weighted_means_of_cluster_points(spark):
    points = make_df(
        spark,
        "p array<double>",
        [([x, 0.0],) for x in (0.0, 0.0, 0.0, 4.0, 100.0, 102.0)],
    )
    assert sorted(fit_centres(points, "p", 2, seed=1).tolist()) == [[1, 0], [101, 0]]
    assert fit_centres(points, "p", 9, seed=1)[:, 0].tolist() == [0, 4, 100, 102]
