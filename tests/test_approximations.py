"""Validate sketches, approximate search and ML models against exact results and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundlake.operators import codebook
from fundlake.plans.analytics import estimates
from fundlake.plans.documents.chunks import chunk_pages
from fundlake.plans.lakehouse.silver import Silver
from fundlake.plans.models import grades, recommender, segments
from fundlake.plans.profiles import GENERAL_GRADE, GRADES
from fundlake.plans.search import cells, retrieval
from fundlake.plans.search import index as synced_index
from fundlake.runtime import materialize
from fundlake.sources.specs import CUSTOMERS
from tests.support.compare import assert_same_rows, sorted_rows, sql_frame
from tests.support.frames import make_df
from tests.support.work import measured

CHUNK_SCHEMA = "chunk_id string, source_path string, embedding array<double>"


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path of a dataset with enough customers for meaningful holdout metrics."""
    return f"{data_root}/sf0.1"


def test_holder_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts = sql_frame(
        data_dir,
        """SELECT left(bas_dd, 7) AS bas_month, etf_code, count(DISTINCT customer_id) AS holders
        FROM customer_etf_portfolio
        WHERE qty > 0 AND customer_id IS NOT NULL AND bas_dd IS NOT NULL AND etf_code IS NOT NULL
        GROUP BY CUBE (bas_month, etf_code)""",
    )
    rows = (
        estimates.approx_holder_counts(spark, data_dir)
        .toPandas()
        .merge(exact_counts, how="outer", validate="1:1")
    )
    assert ((rows.holder_est - rows.holders).abs() <= 0.05 * rows.holders).all()


def test_large_holder_estimates_ignore_duplicates_and_partitioning(spark):
    holdings = spark.range(200_000).selectExpr(
        "string(id) AS customer_id",
        "'2026-01-01' AS bas_dd",
        "string(id % 2) AS etf_code",
        "1 AS qty",
    )
    baseline = estimates.holder_estimates(holdings)
    assert_same_rows(
        estimates.holder_estimates(holdings.union(holdings).repartition(3)), baseline
    )
    for row in baseline.collect():
        assert row.holder_est == pytest.approx(
            100_000 if row.etf_code else 200_000, rel=0.05
        )


def test_cash_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    balances = (
        sql_frame(data_dir, "FROM {{current_cash}} WHERE cash_amt IS NOT NULL")
        .groupby("bas_dd")
        .cash_amt
    )
    rows = estimates.approx_cash_quantiles(spark, data_dir).collect()
    assert {row.bas_dd: row.customer_cnt for row in rows} == dict(balances.size())
    for row in rows:
        sorted_balances = np.sort(balances.get_group(row.bas_dd))
        for column, quantile in {
            "p25": 0.25,
            "p50": 0.5,
            "p75": 0.75,
            "p99": 0.99,
        }.items():
            ranks = np.flatnonzero(sorted_balances == row[column]) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_balances)).min()
                <= 0.001 * len(sorted_balances) + 1
            )


def assert_recall(hits, scores, query_col, item_col, min_recall):
    """Assert that hit counts, ranks and scores are correct and that recall@5 is at least ``min_recall``."""
    rows = hits.toPandas().merge(
        scores,
        on=[query_col, item_col],
        how="left",
        suffixes=("", "_true"),
        validate="1:1",
    )
    np.testing.assert_allclose(rows.score, rows.score_true, atol=1e-9)
    assert dict(rows.groupby(query_col).size()) == dict(
        scores.groupby(query_col).size().clip(upper=5)
    )
    rows = rows.sort_values(["score", item_col], ascending=[False, True])
    assert (rows.groupby(query_col).cumcount() + 1 == rows.hit_rank).all()
    top_k_threshold = scores.groupby(query_col).score.apply(
        lambda query_scores: query_scores.nlargest(5).min()
    )
    assert (
        rows.score >= rows[query_col].map(top_k_threshold) - 1e-6
    ).mean() >= min_recall


def related_scores(chunks):
    unit_vectors = np.stack(chunks.embedding)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    left, right = np.nonzero(
        chunks.source_path.to_numpy()[:, None] != chunks.source_path.to_numpy()
    )
    ids = chunks.chunk_id.to_numpy()
    scores = (unit_vectors @ unit_vectors.T).round(6)
    return pd.DataFrame(
        {
            "chunk_id": ids[left],
            "related_chunk_id": ids[right],
            "score": scores[left, right],
        }
    )


def test_approximate_search_meets_recall_target(spark, data_dir):
    scores = sql_frame(
        data_dir, "SELECT question_id, chunk_id, score FROM {{question_chunk_scores}}"
    )
    assert_recall(
        cells.approx_question_topk(spark, data_dir),
        scores,
        "question_id",
        "chunk_id",
        0.9,
    )


def test_related_chunks_meet_cross_document_recall_target(spark, data_dir):
    scores = related_scores(sql_frame(data_dir, "FROM {{usable_chunks}}"))
    assert_recall(
        cells.approx_related_chunks(spark, data_dir),
        scores,
        "chunk_id",
        "related_chunk_id",
        0.9,
    )


def test_related_chunks_are_complete_with_skewed_document_sizes(spark, namespace):
    rng = np.random.default_rng(1)
    rows = [(f"big {n}", "/big", (rng.normal(size=8) + 3).tolist()) for n in range(400)]
    rows += [
        (f"small {n}", f"/small {n}", (rng.normal(size=8) - 3).tolist())
        for n in range(3)
    ]
    chunks = make_df(spark, CHUNK_SCHEMA, rows)
    cells.CellIndex.open(namespace).build(chunks)
    related = cells.CellIndex.open(namespace).related()
    assert_recall(
        related, related_scores(chunks.toPandas()), "chunk_id", "related_chunk_id", 0.9
    )


def test_index_trained_in_shards_prunes_most_candidates(
    spark, namespace, large_dir, monkeypatch
):
    monkeypatch.setattr(codebook, "SHARD_POINTS", 100)
    chunks = sql_frame(large_dir, "FROM {{usable_chunks}}")
    index = cells.CellIndex.open(namespace).build(
        retrieval.load_chunks(spark, large_dir, "source_path")
    )
    trained_codebook = cells.load_codebook(index.members)
    assert (
        trained_codebook.size
        == trained_codebook.cells.groupBy().sum("weight").first()[0]
        == len(chunks)
    )

    hits = materialize(index.search(retrieval.load_questions(spark, large_dir)))
    scores = sql_frame(
        large_dir, "SELECT question_id, chunk_id, score FROM {{question_chunk_scores}}"
    )
    assert_recall(hits, scores, "question_id", "chunk_id", 0.95)
    for results, max_fraction in ((hits, 0.35), (index.related(), 0.2)):
        assert results.groupBy().avg("compared_cnt").first()[0] < max_fraction * len(
            chunks
        )


def test_synced_index_meets_recall_target_scanning_under_half_of_chunks(
    spark, large_dir
):
    hits = synced_index.synced_index_search(spark, large_dir)
    for sync_no, chunk_definition in enumerate(
        ["chunks_before_cutoff", "pdf_chunk_table"], start=1
    ):
        scores = sql_frame(
            large_dir,
            """WITH asked AS (
                WITH to_embed AS (SELECT question_id, question AS chunk_text FROM search_questions)
                FROM {{hashed_vectors}} WHERE list_max(embedding) > 0
            ), passages AS (WITH to_embed AS {{CHUNKS}} FROM {{hashed_vectors}})
            SELECT question_id, chunk_id, round(list_cosine_similarity(asked.embedding, passages.embedding), 6) AS score
            FROM asked, passages""".replace("CHUNKS", chunk_definition),
        )
        sync_hits = hits.where(f"sync_no = {sync_no}")
        assert_recall(sync_hits, scores, "question_id", "chunk_id", 0.9)
        assert (
            sync_hits.groupBy().avg("compared_cnt").first()[0]
            < scores.chunk_id.nunique() / 2
        )


def assert_exact_top_k(hits, scores, query_col, item_col):
    top_k = (
        scores.sort_values(["score", item_col], ascending=[False, True])
        .groupby(query_col)
        .head(5)
    )
    assert set(sorted_rows(hits, query_col, item_col)) == set(
        zip(top_k[query_col], top_k[item_col])
    ) and hits.count() == len(top_k)


@pytest.mark.parametrize(("dimensions", "effort"), [(4, 1), (48, cells.RELATED_EFFORT)])
def test_search_finds_neighbors_beyond_nearest_cells(
    spark, namespace, dimensions, effort
):
    vectors = np.random.default_rng(2).normal(size=(1000, dimensions))
    chunks = make_df(
        spark,
        CHUNK_SCHEMA,
        [(f"c{n}", f"/{n}", vector.tolist()) for n, vector in enumerate(vectors)],
    )
    index = cells.CellIndex.open(namespace).build(chunks)
    scores = related_scores(chunks.toPandas())
    assert_exact_top_k(
        index.related(effort=effort), scores, "chunk_id", "related_chunk_id"
    )
    hits = index.search(
        chunks.selectExpr("chunk_id AS question_id", "embedding"), k=6, effort=effort
    )
    neighbors = hits.where("hit_rank > 1").selectExpr(
        "question_id AS chunk_id", "chunk_id AS related_chunk_id"
    )
    assert_exact_top_k(neighbors, scores, "chunk_id", "related_chunk_id")


def test_related_chunks_are_not_shuffled_once_per_cell(spark, namespace):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(10, 32)), 100, axis=0) + rng.normal(
        scale=0.1, size=(1000, 32)
    )
    chunks = make_df(
        spark,
        CHUNK_SCHEMA,
        [(f"c{n}", f"/{n // 3}", vector.tolist()) for n, vector in enumerate(vectors)],
    )
    index = cells.CellIndex.open(namespace).build(chunks)
    with measured(spark) as metrics:
        related = materialize(index.related())
    assert_exact_top_k(
        related, related_scores(chunks.toPandas()), "chunk_id", "related_chunk_id"
    )
    assert 0 < metrics.rows_shuffled < 40 * len(vectors)


def test_search_without_radii_expands_until_recall_target_is_met(spark):
    vectors = np.random.default_rng(3).normal(size=(4300, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    chunks = make_df(
        spark,
        "chunk_id long, embedding array<double>",
        list(enumerate(vectors[300:].tolist())),
    )
    questions = make_df(
        spark,
        "question_id long, embedding array<double>",
        list(enumerate(vectors[:300].tolist())),
    )
    trained_codebook = codebook.Codebook.train(chunks, "chunk_id")
    members = materialize(
        chunks.join(trained_codebook.place(chunks, "chunk_id"), "chunk_id")
    )
    hits, _ = cells.search_cells(
        questions, trained_codebook, lambda regions: members, 5, cells.QUESTION_EFFORT
    )
    scores = (
        pd.DataFrame((vectors[:300] @ vectors[300:].T).round(6))
        .stack()
        .rename_axis(["question_id", "chunk_id"])
    )
    assert_recall(
        hits, scores.reset_index(name="score"), "question_id", "chunk_id", 0.9
    )


def test_sync_is_incremental_and_search_excludes_deleted_chunks(spark, namespace):
    index = synced_index.VectorIndex.open(namespace)
    pages = spark.range(400).selectExpr(
        "'a.pdf' AS source_file",
        "string(id DIV 10) AS source_path",
        "id AS page_num",
        "concat('t', id % 8) AS text",
    )
    updated_pages = pages.withColumn(
        "text", F.expr("if(page_num % 8 = 0, 'another word', text)")
    )
    question = make_df(spark, "question_id bigint, question string", [(1, "t0")])

    def get_hit_texts():
        return [hit.chunk_text for hit in index.search(question, effort=1).collect()]

    index.sync(chunk_pages(pages))
    initial_files = set(index.table.read().inputFiles())
    index.sync(chunk_pages(updated_pages))
    assert initial_files < set(index.table.read().inputFiles())
    assert (index.table.read().count(), index.markers.read().count()) == (450, 50)
    assert len(texts := get_hit_texts()) == 5 and "t0" not in texts
    index.sync(chunk_pages(pages))
    assert get_hit_texts() == ["t0"] * 5
    assert sorted_rows(index.entries().groupBy("sync_no").count()) == [
        (1, 350),
        (3, 50),
    ]
    index.sync(chunk_pages(pages.where("page_num < 2")))
    assert (
        index.table.read().count(),
        index.markers.read().count(),
        sorted(get_hit_texts()),
    ) == (2, 0, ["t0", "t1"])


@pytest.mark.parametrize("size", [0, 1])
def test_index_handles_zero_or_one_chunk(spark, namespace, size):
    chunks = make_df(spark, CHUNK_SCHEMA, [("a", "/a", [1.0, 0.0])][:size])
    index = cells.CellIndex.open(namespace).build(chunks)
    stable_cells = cells.build_stable_cells(namespace, chunks, 16)
    questions = make_df(
        spark, "question_id long, embedding array<double>", [(1, [1.0, 1.0])]
    )
    assert (
        index.search(questions).count(),
        stable_cells.count(),
        index.related().count(),
    ) == (size, size, 0)


def assert_stable(points, labels):
    """Assert that the clustering has converged and return each point's distance to its assigned centroid.

    At least 98% of points must be assigned to their nearest centroid, and identical points must share a cluster.
    """
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    centroids = np.stack(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).mean() >= 0.98
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    return assigned_distances


def test_index_cells_converge(spark, data_dir):
    chunks = sql_frame(data_dir, "SELECT chunk_id, embedding FROM {{usable_chunks}}")
    rows = (
        cells.vector_index_cells(spark, data_dir)
        .toPandas()
        .merge(chunks, how="outer", validate="1:1")
    )
    vectors = np.stack(rows.embedding)
    distances = assert_stable(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        rows.cell_id.to_numpy(),
    )
    np.testing.assert_allclose(rows.distance, distances, atol=1e-9)
    assert set(rows.cell_id) == set(range(16))


def test_investor_segments_converge(spark, data_dir):
    expected = sql_frame(
        data_dir,
        """SELECT customer_id, 2026 - birth_year AS age, ln(1 + greatest(total_asset, 0)) AS log_asset,
            least(greatest(etf_eval_amt / nullif(total_asset, 0), 0), 1) AS etf_share
        FROM {{customer_assets}}
        QUALIFY bas_dd = max(bas_dd) OVER () AND age IS NOT NULL
        ORDER BY customer_id""",
    )
    rows = segments.investor_segments(spark, data_dir).orderBy("customer_id").toPandas()
    pd.testing.assert_frame_equal(rows.drop(columns="segment_id"), expected)
    points = rows[list(segments.FEATURES)].to_numpy()
    assert_stable(
        (points - points.mean(axis=0)) / points.std(axis=0), rows.segment_id.to_numpy()
    )
    assert set(rows.segment_id) == set(range(5))


def test_saved_segment_model_assigns_new_customers(spark, namespace):
    schema = "age int, log_asset double, etf_share double"
    table = namespace.table("models", "segments")
    train_df = make_df(spark, schema, [(age, 1.0, 0.5) for age in (20, 21, 22, 70, 71)])
    segments.SegmentModel.fit(train_df, segments=2).save(table)
    assignments = segments.SegmentModel.load(table).assign(
        make_df(spark, schema, [(30, 9.0, 0.0), (60, 9.0, 0.0)])
    )
    assert sorted_rows(assignments, "age", "segment_id") == [(30, 0), (60, 1)]


def test_segment_model_handles_empty_input(spark):
    empty_df = make_df(spark, "age int, log_asset double, etf_share double", [])
    assert segments.SegmentModel.fit(empty_df).assign(empty_df).count() == 0


def first_purchases(data_dir):
    pairs = sql_frame(
        data_dir,
        """SELECT customer_id, etf_code, min(bas_dd) < '2026-03-01' AS known
        FROM {{current_holdings}} WHERE qty > 0 GROUP BY ALL""",
    )
    return pairs[pairs.known], pairs[~pairs.known]


def test_recommendations_are_complete_ranked_and_exclude_held_funds(spark, data_dir):
    train_df, _ = first_purchases(data_dir)
    rows = (
        recommender.etf_recommender(spark, data_dir).toPandas().sort_values("rec_rank")
    )
    expected_counts = (
        train_df.etf_code.nunique() - train_df.groupby("customer_id").size()
    ).clip(upper=10)
    assert dict(rows.groupby("customer_id").etf_code.nunique()) == dict(
        expected_counts[expected_counts > 0]
    )
    assert rows.merge(train_df).empty and set(rows.etf_code) <= set(train_df.etf_code)
    assert (rows.groupby("customer_id").cumcount() + 1 == rows.rec_rank).all()
    assert (
        np.isfinite(rows.score).all()
        and not (rows.groupby("customer_id").score.diff() > 0).any()
    )


def test_recommender_outperforms_popularity_baseline(spark, large_dir):
    train_df, test_df = first_purchases(large_dir)
    holder_counts = (
        train_df.groupby("etf_code").size().sort_values(ascending=False, kind="stable")
    )
    baseline_rows = [
        (customer_id, code)
        for customer_id, held_codes in train_df.groupby("customer_id").etf_code
        for code in holder_counts.index[~holder_counts.index.isin(held_codes)][:10]
    ]
    baseline = pd.DataFrame(baseline_rows, columns=["customer_id", "etf_code"])
    assert len(
        recommender.etf_recommender(spark, large_dir).toPandas().merge(test_df)
    ) > len(baseline.merge(test_df))


def test_grade_model_outperforms_majority_class_baseline(spark, large_dir):
    rows = grades.customer_grade_model(spark, large_dir).toPandas()
    labeled_df = rows[rows.customer_grade.isin(GRADES)]
    accuracy = (labeled_df.customer_grade == labeled_df.predicted_grade).mean()
    assert (
        accuracy >= labeled_df.customer_grade.value_counts(normalize=True).max() + 0.1
    )


def _predictions(spark, data_dir, grade_sql):
    silver = Silver.from_landing(spark, data_dir)

    def read(spec, days):
        df = silver.read(spec, days)
        select_exprs = ["* EXCEPT (customer_grade)", f"{grade_sql} AS customer_grade"]
        return df.selectExpr(*select_exprs) if spec is CUSTOMERS else df

    return dict(
        sorted_rows(
            grades.predict_latest_grades(Silver(read)), "customer_id", "predicted_grade"
        )
    )


def test_latest_grades_do_not_leak_into_model(spark, odd_dir):
    latest_customers = sql_frame(
        odd_dir, "FROM {{current_customers}} QUALIFY bas_dd = max(bas_dd) OVER ()"
    )
    predictions = _predictions(spark, odd_dir, "customer_grade")
    assert set(predictions) == set(latest_customers.customer_id) and set(
        predictions.values()
    ) <= set(GRADES)
    assert (
        _predictions(
            spark, odd_dir, "if(bas_dd = '2026-03-01', 'VVIP', customer_grade)"
        )
        == predictions
    )


def test_grade_defaults_to_general_without_valid_labels(spark, odd_dir):
    assert set(_predictions(spark, odd_dir, "'unknown'").values()) == {GENERAL_GRADE}
