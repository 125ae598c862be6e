"""A document quality classifier trained with positive-unlabelled (PU) learning.

No negative labels are required. Trusted documents are the positive examples, the corpus is an unlabelled mix of
high- and low-quality text, and the class prior (the positive fraction) is estimated. A linear model on
document-level features then minimises the non-negative PU risk (Kiryo et al., 2017).

The positive set is a bounded sample of the trusted documents. The unlabelled set is the entire corpus: one model
is fitted per shard against the positive sample, and the weights are averaged.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.batches import (
    Ragged,
    view_text_buffer,
    map_texts,
    sizes_to_offsets,
    split_words,
)
from fundlake.llm.corpus import select_id_and_text, deduplicate_by_id
from fundlake.llm.training import Adam, bounded_sample, sigmoid
from fundlake.operators.matrices import from_matrix, to_matrix
from fundlake.runtime import materialize

# Byte classes whose frequencies are used as features. All other bytes, such as non-ASCII, form one extra class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)

# A feature value is an outlier beyond this many standard deviations from the trusted documents' mean.
Z_SCORE_THRESHOLD = 2.0

# Outliers never raise a score. Their weights decay towards this default when the corpus provides no signal.
DEFAULT_WEIGHT = -0.5
WEIGHT_DECAY = 1e-3
TRAINING_STEPS = 300
LEARNING_RATE = 0.1

# Class prior estimation: the histogram bin count, and the error probability used to select the threshold.
PRIOR_BINS = 1000
PRIOR_RISK = 0.1


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute features per text: byte class, word length and repetition ratios, and log-scaled sizes."""
    text_bytes = view_text_buffer(texts)
    num_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    byte_counts = np.bincount(
        text_bytes.owners() * num_classes + byte_to_class.take(text_bytes.values),
        minlength=len(texts) * num_classes,
    )

    words, vocabulary = split_words(texts)
    word_ids = words.values.astype(np.int64)
    prev_word_ids = np.roll(words.values, 1)
    prev_word_ids[words.offsets[:-1][words.sizes > 0]] = len(vocabulary)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    word_counts = [
        words.sum(word_lengths <= 3),
        words.sum(word_lengths >= 12),
        words.sum(
            pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)[word_ids]
        ),
        words.sum(word_ids == prev_word_ids),
        words.sizes - words.distinct().sizes,
        words.sizes
        - Ragged(word_ids * (len(vocabulary) + 1) + prev_word_ids, words.offsets)
        .distinct()
        .sizes,
    ]

    line_lists = pc.split_pattern(texts, "\n")
    lines = Ragged(
        line_lists.flatten().dictionary_encode().indices.to_numpy(),
        sizes_to_offsets(line_lists.value_lengths().to_numpy()),
    )
    safe_num_words = np.maximum(words.sizes, 1)
    return np.column_stack(
        [
            np.sqrt(
                byte_counts.reshape(-1, num_classes)
                / np.maximum(text_bytes.sizes, 1)[:, None]
            ),
            np.sqrt(np.column_stack(word_counts) / safe_num_words[:, None]),
            1 - lines.distinct().sizes / lines.sizes,
            np.log1p(
                np.column_stack(
                    [
                        words.sizes,
                        words.sum(word_lengths) / safe_num_words,
                        words.sizes / lines.sizes,
                    ]
                )
            ),
        ]
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A linear model with an intercept, on each feature's deviation above and below its range in trusted text."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept column and the log-scaled z-score excess in each direction."""
        z_scores = (features - self.centre) / self.spread
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - Z_SCORE_THRESHOLD, 0)
        return np.column_stack([np.ones(len(excess)), np.log1p(excess)])

    def probabilities(self, features: np.ndarray) -> pa.Array:
        """Return a quality score from 0 to 1 for each feature row."""
        return pa.array(sigmoid((self.inputs(features) * self.weights).sum(axis=1)))

    def score_text(self, text: Column | str) -> Column:
        """Score any text column, such as one from a later crawl."""
        return map_texts(
            lambda texts: self.probabilities(text_statistics(texts)), "double", text
        )

    def score_statistics(self, features_col: str) -> Column:
        """Score a column of precomputed features."""
        return F.arrow_udf(
            lambda batch: self.probabilities(to_matrix(batch)), "double"
        )(features_col)


def _minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray], initial_weights: np.ndarray
) -> np.ndarray:
    weights = initial_weights.copy()
    optimiser = Adam([weights])
    for step in range(TRAINING_STEPS):
        decay = WEIGHT_DECAY * np.append(0, weights[1:] - DEFAULT_WEIGHT)
        optimiser.step(
            [gradient_fn(weights) + decay], LEARNING_RATE * (1 - step / TRAINING_STEPS)
        )
        weights[1:] = np.minimum(weights[1:], 0)
    return weights


def _membership_gradient(
    positive: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the positive-vs-unlabelled logistic loss, which ranks by quality without a prior."""
    positive_errors = sigmoid(-positive @ weights)
    unlabelled_errors = sigmoid(unlabelled @ weights)
    return unlabelled_errors @ unlabelled / len(
        unlabelled
    ) - positive_errors @ positive / len(positive)


def non_negative_risk_gradient(
    positive: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of ``prior * R(P, +) + max(0, R(U, -) - prior * R(P, -))`` under the sigmoid loss.

    The second term estimates the negative-class risk without labelled negatives. An estimate below zero indicates
    overfitting, in which case its negated gradient is returned to push it back up.
    """
    positive_scores = sigmoid(positive @ weights)
    unlabelled_scores = sigmoid(unlabelled @ weights)
    positive_score_grad = (
        prior * (positive_scores * (1 - positive_scores)) @ positive / len(positive)
    )
    negative_risk_grad = (
        unlabelled_scores * (1 - unlabelled_scores)
    ) @ unlabelled / len(unlabelled) - positive_score_grad
    if unlabelled_scores.mean() < prior * positive_scores.mean():
        return -negative_risk_grad
    return negative_risk_grad - positive_score_grad


def _fit_on_shards(
    corpus: DataFrame,
    num_shards: int,
    positive: np.ndarray,
    initial_model: QualityModel,
    gradient_fn: Callable[..., np.ndarray],
) -> np.ndarray:
    """Fit each corpus shard from the same initial model and return the averaged weights."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        unlabelled = initial_model.inputs(to_matrix(shard.sort_by("id")["statistics"]))
        weights = _minimise(
            partial(gradient_fn, initial_model.inputs(positive), unlabelled),
            initial_model.weights,
        )
        return pa.table({"position": np.arange(len(weights)), "weight": weights})

    grouped = corpus.withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(num_shards))
    ).groupBy("shard")
    shard_weights = grouped.applyInArrow(fit_shard, "position bigint, weight double")
    # Decimal sums are order-independent, so reruns are bitwise reproducible.
    mean_weights = shard_weights.groupBy("position").agg(
        F.avg(F.col("weight").cast("decimal(24, 12)")).cast("double")
    )
    return np.array([weight for _, weight in sorted(mean_weights.collect())])


def estimate_prior(positive_bins: np.ndarray, corpus_bins: np.ndarray) -> float:
    """Estimate the class prior from ranking score histograms (best-bin estimation, Garg et al., 2021).

    At a threshold that excludes all negatives, the ratio of the corpus tail fraction to the positive tail fraction
    equals the prior; lower thresholds overestimate it. The chosen threshold minimises the ratio's upper confidence bound.
    """
    positive_tail, corpus_tail = (
        np.cumsum(bins[::-1]) / bins.sum() for bins in (positive_bins, corpus_bins)
    )
    margin = sum(
        math.sqrt(math.log(4 / PRIOR_RISK) / (2 * bins.sum()))
        for bins in (positive_bins, corpus_bins)
    )
    positive_tail, corpus_tail = (
        positive_tail[positive_tail > 0],
        corpus_tail[positive_tail > 0],
    )
    best_bin = np.argmin((corpus_tail + margin) / positive_tail)
    return min(float(corpus_tail[best_bin] / positive_tail[best_bin]), 1.0)


def _fit(corpus: DataFrame, positive: np.ndarray, shard_rows: int) -> QualityModel:
    num_shards = math.ceil(corpus.count() / shard_rows)
    make_model = partial(
        QualityModel, positive.mean(axis=0), positive.std(axis=0) + 0.02
    )
    initial_model = make_model(np.zeros(1 + 2 * positive.shape[1]), math.nan)
    ranker = make_model(
        _fit_on_shards(
            corpus, num_shards, positive, initial_model, _membership_gradient
        ),
        math.nan,
    )

    score_bin = F.floor(ranker.score_statistics("statistics") * PRIOR_BINS).alias("bin")
    bins, counts = zip(*corpus.select(score_bin).groupBy("bin").count().collect())
    positive_bins = (ranker.probabilities(positive).to_numpy() * PRIOR_BINS).astype(int)
    prior = estimate_prior(
        np.bincount(positive_bins, None, PRIOR_BINS + 1),
        np.bincount(bins, counts, PRIOR_BINS + 1),
    )
    gradient_fn = partial(non_negative_risk_gradient, prior=prior)
    return make_model(
        _fit_on_shards(corpus, num_shards, positive, ranker, gradient_fn), prior
    )


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_trusted: int = 20_000,
    shard_rows: int = 25_000,
    seed: int = 42,
) -> tuple[DataFrame, QualityModel | None]:
    """Return each document's key and ``score`` from 0 to 1, along with the fitted model.

    ``trusted`` holds the keys of positive examples; at most ``max_trusted`` are collected, with a few dozen features
    each. If none is in ``docs``, the model is None and every score is 0.5. Null text is scored as empty. Rows with a
    null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored.
    The texts are read once and never shuffled.
    """
    texts = select_id_and_text(
        deduplicate_by_id(docs.select(key, text), key, text), key, text
    )
    features = map_texts(
        lambda batch: from_matrix(text_statistics(batch)), "array<float>", "text"
    )
    corpus = materialize(texts.select("id", features.alias("statistics")))
    trusted_features = corpus.join(
        trusted.select(F.col(key).alias("id")), "id", "left_semi"
    )
    sample = bounded_sample(trusted_features, max_trusted, seed).toArrow()
    model = (
        _fit(corpus, to_matrix(sample["statistics"]), shard_rows)
        if len(sample)
        else None
    )
    score = model.score_statistics("statistics") if model else F.lit(0.5)
    return corpus.select(F.col("id").alias(key), score.alias("score")), model
