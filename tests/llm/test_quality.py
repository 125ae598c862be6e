"""Tests for the positive-unlabelled quality classifier."""

import random
import zlib

import numpy as np
import pytest

from fundlake.llm import jobs
from fundlake.llm.corpus import read_table
from fundlake.llm.quality import (
    estimate_prior,
    non_negative_risk_gradient,
    score_quality,
)
from fundlake.llm.training import sigmoid
from tests.llm.corpora import make_documents, random_prose, words
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.frames import make_df


def corrupted_text(rng: random.Random) -> str:
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(rng, rng.randint(50, 200))
    variants = [
        " ".join(tokens).upper(),
        " ".join(tokens[:3] * 40),
        "\n".join(tokens),
        " ".join(map(str, range(99))),
    ]
    return rng.choice(variants)


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels = read_table(spark, corpus_dir, "labels")
    scores = jobs.quality_scores(spark, corpus_dir)
    rows = scores.join(labels, "doc_id", "left").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )

    flipped = labels.join(scores, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scores)


def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark):
    rng = random.Random(7)
    texts = [
        random_prose(rng, rng.randint(50, 200)) if i % 5 < 3 else corrupted_text(rng)
        for i in range(2000)
    ]
    docs = make_documents(spark, [*texts, None, "", random_prose(rng, 200_000)])
    trusted = docs.where("doc_id % 5 < 3 AND doc_id < 1000")
    scores, model = score_quality(
        docs.union(docs), trusted.union(trusted), max_trusted=400, shard_rows=700
    )
    score_by_id = dict(scores.collect())
    assert model.prior == pytest.approx(0.6, abs=0.05)
    assert (
        np.mean([(score_by_id[i] >= 0.7) == (i % 5 < 3) for i in range(1000, 2000)])
        >= 0.98
    )
    assert (
        scores.count() == 2003
        and score_by_id[2000] == score_by_id[2001]
        and 0 <= score_by_id[2002] <= 1
    )
    assert dict(
        docs.select("doc_id", model.score_text("text")).collect()
    ) == pytest.approx(score_by_id)


@pytest.mark.parametrize("prior", [0.3, 0.95])
def test_non_negative_risk_gradient_matches_finite_differences(prior):
    rng = np.random.default_rng(8)
    positive = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.ones(3)

    def objective(w):
        negative_risk = (
            sigmoid(unlabelled @ w).mean() - prior * sigmoid(positive @ w).mean()
        )
        return (
            prior * sigmoid(-positive @ w).mean() + negative_risk
            if negative_risk >= 0
            else -negative_risk
        )

    expected = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert non_negative_risk_gradient(
        positive, unlabelled, weights, prior
    ) == pytest.approx(expected, abs=1e-7)


def test_prior_is_estimated_from_score_bins_above_negatives():
    assert estimate_prior(
        np.array([0, 1000, 9000]), np.array([2000, 1700, 6300])
    ) == pytest.approx(0.7)


def test_skips_training_without_trusted_documents_or_with_empty_corpus(spark):
    unmatched_ids = make_df(spark, "doc_id bigint", [(None,), (9,)])
    scores, model = score_quality(make_documents(spark, ["a", None]), unmatched_ids)
    assert (sorted_rows(scores), model) == ([(0, 0.5), (1, 0.5)], None)
    assert score_quality(make_documents(spark, []), unmatched_ids)[0].collect() == []
