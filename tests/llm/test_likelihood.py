"""Tests for the masked language model and pseudo-likelihood scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fundlake.llm import jobs, likelihood
from fundlake.llm.batches import Ragged
from fundlake.llm.corpus import read_table
from fundlake.llm.likelihood import TrainingConfig, pseudo_likelihood
from fundlake.llm.window_net import CONTEXT_OFFSETS, NUM_SYMBOLS, WindowNet
from tests.llm.corpora import make_documents, words
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df


def random_net() -> WindowNet:
    rng = np.random.default_rng(10)
    return WindowNet(
        *(
            rng.normal(0, 0.3, layer.shape)
            for layer in WindowNet.unigram(np.ones(NUM_SYMBOLS), 0)
        )
    )


def as_documents(rows: np.ndarray) -> Ragged:
    return Ragged(
        rows.ravel().astype(np.uint16), np.arange(len(rows) + 1) * rows.shape[1]
    )


def markov_chain(rng: random.Random) -> list[str]:
    """Generate a sequence in which each word is determined by the previous one."""
    start = rng.randrange(40)
    return [f"w{(start + 7 * step) % 40}" for step in range(50)]


def test_masked_symbol_probabilities_sum_to_one_and_depend_only_on_context_window():
    net = random_net()
    rows = np.tile([1, 2, 3, 0, 4, 5, 6], (NUM_SYMBOLS, 1))
    rows[:, 3] = np.arange(NUM_SYMBOLS)
    assert np.exp(
        net.log_probabilities(as_documents(rows))[3::7]
    ).sum() == pytest.approx(1)
    perturbed = net.log_probabilities(
        as_documents(np.vstack([rows[0], rows[0] + 9 * np.eye(7)]))
    )[3::7]
    assert list(~np.isclose(perturbed[1:], perturbed[0])) == [
        False,
        True,
        True,
        True,
        True,
        True,
        False,
    ]
    batched, single = (
        net.log_probabilities(as_documents(batch)) for batch in (rows[:2], rows[1:2])
    )
    assert batched[7:] == pytest.approx(single)


def test_gradients_match_finite_differences():
    net, rng = random_net(), np.random.default_rng(11)
    rows = rng.integers(NUM_SYMBOLS, size=(60, 5))
    rows[:, 2].sort()
    for i, gradient in enumerate(
        net.gradients(rows[:, 2 + CONTEXT_OFFSETS], rows[:, 2])
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        perturbed = (
            net._replace(**{net._fields[i]: net[i] + sign * step}) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -model.log_probabilities(as_documents(rows))[2::5].sum()
            for model in perturbed
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_unseen_fluent_text_has_much_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(12)
    corpus = make_documents(spark, [" ".join(markov_chain(rng)) for _ in range(300)])
    fluent = markov_chain(rng)
    texts = [
        " ".join(fluent),
        " ".join(rng.sample(fluent, 50)),
        "never seen",
        None,
        " ",
        " ".join(fluent[:40] * 9000),
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [*enumerate(texts), (0, texts[0]), (None, texts[0].upper())],
    )
    scores = pseudo_likelihood(docs, corpus, TrainingConfig(shard_words=2500))
    rows = scores.orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [50, 50, 50, 50, 2, 0, 0, 360_000]
    assert [row.log_likelihood for row in rows[:2]] == pytest.approx(
        [rows[2].log_likelihood] * 2, rel=1e-4
    )
    assert (
        rows[0].pseudo_perplexity < 2
        and rows[7].pseudo_perplexity < 2
        and rows[3].pseudo_perplexity > 40
    )
    assert math.isfinite(rows[4].log_likelihood) and rows[5][2:] == rows[6][2:] == (
        0,
        None,
    )
    assert_same_rows(
        pseudo_likelihood(
            docs, corpus.repartition(5), TrainingConfig(shard_words=2500)
        ),
        scores,
    )


def test_untrained_model_matches_unigram_probabilities_for_frequent_and_rare_words(
    spark,
):
    rng = random.Random(13)
    texts = [words(rng, 4000) for _ in range(50)]
    counts = Counter(word for text in texts for word in text)
    assert len(counts) > 2000 > likelihood.NUM_DEDICATED_SYMBOLS
    docs = make_documents(spark, [" ".join(text) for text in texts])
    rows = (
        pseudo_likelihood(docs, training=TrainingConfig(frequent_words=2000, rounds=0))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        sum(math.log(counts[word] / 200_000) for word in text) for text in texts
    ]
    assert [row.log_likelihood for row in rows] == pytest.approx(expected, rel=1e-3)


def test_job_outperforms_unigram_baseline(spark, corpus_dir):
    texts = [
        row.text.lower().split()
        for row in read_table(spark, corpus_dir, "documents").collect()
    ]
    counts = Counter(word for text in texts for word in text)
    rows = jobs.fluency_scores(spark, corpus_dir).collect()
    assert (len(rows), sum(row.n_tokens for row in rows)) == (
        len(texts),
        counts.total(),
    )
    unigram_log_likelihood = sum(
        count * math.log(count / sum(map(len, texts))) for count in counts.values()
    )
    assert unigram_log_likelihood < sum(row.log_likelihood for row in rows) < 0


def test_empty_input_returns_no_scores(spark):
    assert pseudo_likelihood(make_documents(spark, [])).collect() == []
