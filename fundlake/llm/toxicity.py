"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The score depends only on the text. Because the number of training examples varies by language, scores are not
comparable across languages. Each language's threshold is calibrated on labelled documents held out from the
network that scores them.

Null text is scored as an empty string, and a null language is treated as a separate language. Null and duplicate
labels are tolerated, and nothing is rejected unless both classes have labels. Every row is scored, including
duplicates and rows with a null id. Empty input produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.batches import map_texts, valid_text
from fundlake.llm.convnet import ConvNet, Tokens
from fundlake.llm.corpus import broadcast_if_small
from fundlake.llm.training import binary_labels, bounded_sample
from fundlake.operators.joins import lookup_join
from fundlake.runtime import materialize

DEFAULT_THRESHOLD = 0.5

# Thresholds are multiples of 1 / THRESHOLD_STEPS. Moving one from the default to either extreme must eliminate
# MIN_ERROR_REDUCTION errors, so languages with few labels keep the default.
THRESHOLD_STEPS = 100
MIN_ERROR_REDUCTION = 4.0

# One of this many folds is held out when training the network used for threshold calibration.
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the training sample: the number of labelled texts and their total size in bytes."""

    texts: int = 5_000
    text_bytes: int = 16 << 20
    seed: int = 42


def _score(net: ConvNet, text: Column | str) -> Column:
    return map_texts(net.probabilities, "double", text)


def _null_safe_key(language: Column) -> Column:
    """Wrap the language in a struct so that nulls match when it is used as a join key."""
    return F.struct(language.cast("string").alias("code"))


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Sample distinct, untruncated texts with their ``id`` and ``label``.

    Duplicates would make their rare words look predictive. Only the maximum text per id is kept, so the limit
    holds even when ids repeat.
    """
    matched_labels = materialize(labels.join(texts.select("id"), "id", "left_semi"))
    clean, toxic = (
        bounded_sample(
            matched_labels.where(f"label = {label}"), limits.texts, limits.seed
        )
        for label in (0, 1)
    )
    sampled = texts.join(F.broadcast(clean.union(toxic)), "id").where(
        F.octet_length("text") <= limits.text_bytes
    )
    text_per_id = sampled.groupBy("id", "label").agg(
        F.max(valid_text("text")).alias("text")
    )
    deduplicated = text_per_id.groupBy("label", "text").agg(F.min("id").alias("id"))
    candidates = materialize(
        deduplicated.withColumn("draw", F.xxhash64(F.lit(limits.seed), "label", "text"))
    )
    remaining_bytes = [limits.text_bytes] * 2
    hash_cutoffs = [0, 0]
    for sample_hash, label, size in sorted(
        candidates.select("draw", "label", F.octet_length("text")).collect()
    ):
        remaining_bytes[label] -= size
        if remaining_bytes[label] >= 0:
            hash_cutoffs[label] = sample_hash
    return (
        candidates.where(F.col("draw") <= F.lit(hash_cutoffs)[F.col("label")])
        .toArrow()
        .sort_by("draw")
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` that minimises errors per language, given ``language``, ``score`` and ``label``.

    Scores are bucketed first, so each language reduces to a small histogram regardless of its row count.
    """
    bucket_counts = scored.groupBy(
        "language", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step"), "label"
    ).count()
    histograms = bucket_counts.groupBy("language").agg(
        F.collect_list(F.struct("step", "label", "count")).alias("counts")
    )

    def evaluate_threshold(step: Column) -> Column:
        misclassified = F.filter(
            "counts", lambda bucket: (bucket["step"] >= step) != (bucket["label"] == 1)
        )
        errors = F.aggregate(
            misclassified, F.lit(0.0), lambda acc, bucket: acc + bucket["count"]
        )
        threshold = step / THRESHOLD_STEPS
        cost = errors + MIN_ERROR_REDUCTION * F.abs(threshold / DEFAULT_THRESHOLD - 1)
        return F.struct(cost.alias("cost"), threshold.alias("threshold"))

    best = F.array_min(
        F.transform(
            F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)), evaluate_threshold
        )
    )
    return histograms.select("language", best["threshold"].alias("threshold"))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a calibrated ``threshold`` for each ``language`` with labels."""

    net: ConvNet
    thresholds: DataFrame
    text: str
    language: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        key: str = "doc_id",
        text: str = "text",
        language: str = "lang",
        label: str = "toxic",
    ) -> "ToxicityModel":
        """Train on a bounded sample, then calibrate on a held-out fold of it plus all other labelled documents.

        As in cross-validation, thresholds are calibrated with a second network trained without that fold.
        """
        texts = docs.select(
            key, F.coalesce(text, F.lit("")), _null_safe_key(F.col(language))
        ).toDF("id", "text", "language")
        valid_labels = binary_labels(labels, key, label)
        examples = _sample_training_examples(texts, valid_labels, limits)
        tokens = Tokens.of_many(examples["text"])
        targets = examples["label"].to_numpy()
        all_rows = np.arange(len(examples))
        train_rows = all_rows[all_rows % CALIBRATION_FOLDS > 0]
        net, calibration_net = (
            ConvNet.train(tokens, targets, rows, limits.seed)
            for rows in (all_rows, train_rows)
        )

        train_ids = docs.sparkSession.createDataFrame(
            examples.select(["id"]).take(train_rows)
        )
        holdout = texts.join(
            broadcast_if_small(
                valid_labels.join(F.broadcast(train_ids), "id", "left_anti")
            ),
            "id",
        )
        thresholds = calibrate_thresholds(
            holdout.select(
                "language", "label", _score(calibration_net, "text").alias("score")
            )
        )
        return cls(net, materialize(thresholds), text, language)

    def _judged(self, docs: DataFrame) -> DataFrame:
        """Score and classify documents, nesting the input columns in a ``row`` struct to avoid name collisions."""
        rows = docs.select(
            F.struct("*").alias("row"),
            _null_safe_key(F.col(self.language)).alias("language"),
        )
        return (
            lookup_join(rows, self.thresholds, ["language"], "left")
            .withColumn("score", _score(self.net, F.col("row")[self.text]))
            .fillna(DEFAULT_THRESHOLD, "threshold")
            .withColumn("rejected", F.col("score") >= F.col("threshold"))
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the language's ``threshold`` and ``rejected``, replacing any columns with those names."""
        added_cols = ("score", "threshold", "rejected")
        passthrough_cols = [
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in added_cols
        ]
        return self._judged(docs).select(*passthrough_cols, *added_cols)

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the documents that score below their language's threshold, with all columns unchanged."""
        return self._judged(docs).where("NOT rejected").select("row.*")
