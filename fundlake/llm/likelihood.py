"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. A document's score is the sum of these
conditional log probabilities. The network predicts a word's symbol: the most frequent words have dedicated symbols,
while the rest share symbols by frequency bucket and split the bucket's probability by word count. All corpus words
are counted. Frequent words are looked up in memory within each task, and rare words through a join.

The network is trained on all documents. They are hash-partitioned into shards, and each shard is assigned to a round.
Every shard in a round trains a model replica on masked positions, and the replicas' weights are then averaged.

Text is split on ASCII whitespace and lowercased. Null or blank text has no words, so it scores 0 with null
perplexity. Every row is scored, including duplicates and rows with a null id. Other columns are ignored, and empty
input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.batches import (
    Ragged,
    view_text_buffer,
    hash_words,
    map_texts,
    slice_by_size,
    split_words,
    to_struct_array,
    valid_text,
)
from fundlake.llm.window_net import NUM_SYMBOLS, TRAINING_BATCH_SIZE, WindowNet
from fundlake.runtime import materialize

NUM_DEDICATED_SYMBOLS = NUM_SYMBOLS * 7 // 8
RARE_SYMBOL = NUM_SYMBOLS - 1

# Text is processed in slices of this size. Each distinct word is hashed and looked up once per slice.
TEXT_SLICE_BYTES = 8 << 20

# Decimal sums are order-independent, which keeps results deterministic across runs.
EXACT_DECIMAL_TYPE = "decimal(18, 8)"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings.

    Up to ``frequent_words`` words are shipped to the executors. Each shard holds about ``shard_words`` words, of
    which a ``mask_rate`` fraction is masked.
    """

    frequent_words: int = 1 << 18
    rounds: int = 3
    shard_words: int = 2_000_000
    mask_rate: float = 0.15
    least_steps: int = 60
    seed: int = 42


def _tokenize_and_hash(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    words, vocabulary = split_words(texts)
    return words, hash_words(pc.utf8_lower(vocabulary)).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_counts = []
        for text_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), TEXT_SLICE_BYTES
        ):
            words, hashes = _tokenize_and_hash(batch["text"][text_slice])
            slice_counts.append(
                pa.table(
                    {
                        "word": hashes,
                        "count": np.bincount(words.values, minlength=len(hashes)),
                    }
                )
            )
        totals = (
            pa.concat_tables(slice_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).filter(
            pc.field("count") > 0
        ).to_batches()


def _select_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Return the words above the lowest count cutoff that yields at most ``max_words``, most frequent first.

    The cutoff comes from a histogram, since sorting would make every task send its top ``max_words`` to a single task.
    """
    words_by_count = word_counts.groupBy("count").agg(F.count("*").alias("words"))
    histogram = words_by_count.orderBy(F.desc("count")).limit(max_words + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > max_words
    ]
    frequent_words = word_counts.where(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return frequent_words.sort_by([("count", "descending"), ("word", "ascending")])


@dataclass(frozen=True)
class Lexicon:
    """Lookup from frequent word hashes to their symbols and within-symbol log probabilities, plus symbol counts."""

    words: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, rare_count: int) -> "Lexicon":
        """Build a lexicon from frequent words sorted by descending count. Shared symbols cover equal token counts."""
        tail_counts = counts[NUM_DEDICATED_SYMBOLS:]
        buckets = (
            (np.cumsum(tail_counts) - tail_counts)
            / max(tail_counts.sum(), 1)
            * (RARE_SYMBOL - NUM_DEDICATED_SYMBOLS)
        )
        symbols = np.concatenate(
            [
                np.arange(len(counts[:NUM_DEDICATED_SYMBOLS])),
                NUM_DEDICATED_SYMBOLS + buckets,
            ]
        ).astype(np.uint16)
        symbol_counts = np.bincount(
            np.append(symbols, RARE_SYMBOL), np.append(counts, rare_count)
        )
        order = np.argsort(words)
        return cls(
            words[order],
            symbols[order],
            np.log(counts / symbol_counts[symbols])[order],
            symbol_counts,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as ``n_tokens``, ``symbols``, summed frequent-word ``log_shares`` and ``rare`` hashes."""
        words, hashes = _tokenize_and_hash(texts)
        lexicon_indices = (
            pc.index_in(hashes, pa.array(self.words))
            .fill_null(len(self.words))
            .to_numpy()
        )
        symbols = np.append(self.symbols, np.uint16(RARE_SYMBOL))[lexicon_indices][
            words.values
        ]
        rare_positions = np.flatnonzero(symbols == RARE_SYMBOL)
        return to_struct_array(
            n_tokens=words.sizes,
            symbols=Ragged(symbols, words.offsets).to_binary().cast(pa.binary()),
            log_shares=words.sum(
                np.append(self.log_shares, 0)[lexicon_indices][words.values]
            ),
            rare=Ragged(
                hashes[words.values[rare_positions]],
                np.searchsorted(rare_positions, words.offsets),
            ).to_lists(),
        )


def _encode_documents(
    docs: DataFrame, lexicon: Lexicon, key: str, text: str
) -> DataFrame:
    """Encode and materialize all rows, adding a ``serial`` surrogate key to distinguish duplicates."""
    schema = "n_tokens bigint, symbols binary, log_shares double, rare array<bigint>"
    df = docs.select(
        F.col(key).alias("id"),
        map_texts(lexicon.encode, schema, text, limit=TEXT_SLICE_BYTES).alias("row"),
    )
    return materialize(
        df.select("id", "row.*", F.monotonically_increasing_id().alias("serial"))
    )


def _run_averaging_round(
    shards_df: DataFrame, net: WindowNet, training: TrainingConfig
) -> WindowNet:
    def train_shard(shard: pa.Table) -> pa.Table:
        documents = view_text_buffer(
            shard.sort_by("symbols")["symbols"].combine_chunks(), np.uint16
        )
        steps = max(
            math.ceil(training.mask_rate * len(documents.values) / TRAINING_BATCH_SIZE),
            training.least_steps,
        )
        weights = net.trained(
            documents, steps, (training.seed, shard["shard"][0].as_py())
        ).flat()
        return pa.table({"position": np.arange(len(weights)), "weight": weights})

    replica_weights = shards_df.groupBy("shard").applyInArrow(
        train_shard, "position bigint, weight float"
    )
    mean_expr = (
        F.avg(F.col("weight").cast(EXACT_DECIMAL_TYPE)).cast("float").alias("weight")
    )
    mean_weights = (
        replica_weights.groupBy("position").agg(mean_expr).toArrow().sort_by("position")
    )
    return (
        net.with_flat(mean_weights["weight"].to_numpy()) if len(mean_weights) else net
    )


def _train(
    encoded_df: DataFrame, lexicon: Lexicon, training: TrainingConfig
) -> WindowNet:
    net = WindowNet.unigram(lexicon.symbol_counts, training.seed)
    num_shards = max(
        math.ceil(lexicon.symbol_counts.sum() / training.shard_words), training.rounds
    )
    shard_id = F.pmod(F.xxhash64("id", "log_shares"), F.lit(num_shards)).alias("shard")
    shards_df = encoded_df.where("n_tokens > 0").select("symbols", shard_id)
    for round_index in range(training.rounds):
        net = _run_averaging_round(
            shards_df.where(F.col("shard") % training.rounds == round_index),
            net,
            training,
        )
    return net


def pseudo_likelihood(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    training: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``n_tokens``, total ``log_likelihood`` and per-word ``pseudo_perplexity``.

    The model is trained on ``corpus``, which defaults to ``docs``. Out-of-vocabulary words are assigned a count
    of 1.
    """
    train_df = docs if corpus is None else corpus
    partial_counts = train_df.select(valid_text(text).alias("text")).mapInArrow(
        _count_words, "word bigint, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    frequent_words = _select_frequent_words(word_counts, training.frequent_words)
    rare_count = (word_counts.agg(F.sum("count")).first()[0] or 0) - int(
        frequent_words["count"].to_numpy().sum()
    )
    lexicon = Lexicon.of(
        frequent_words["word"].to_numpy(),
        frequent_words["count"].to_numpy(),
        rare_count,
    )
    encoded_df = _encode_documents(docs, lexicon, key, text)
    net = _train(
        encoded_df if corpus is None else _encode_documents(corpus, lexicon, key, text),
        lexicon,
        training,
    )

    def score_symbols(symbols: pa.Array) -> pa.Array:
        chunks = (
            view_text_buffer(symbols[s], np.uint16)
            for s in slice_by_size(pc.binary_length(symbols).to_numpy())
        )
        return pa.array(
            np.concatenate(
                [chunk.sum(net.log_probabilities(chunk)) for chunk in chunks]
            )
        )

    rare_log_prob = F.log(F.coalesce("count", F.lit(1)) / (rare_count + 1)).cast(
        EXACT_DECIMAL_TYPE
    )
    rare_words = encoded_df.select("serial", F.explode("rare").alias("word")).join(
        word_counts, "word", "left"
    )
    rare_scores = rare_words.groupBy("serial").agg(
        F.sum(rare_log_prob).cast("double").alias("rare_shares")
    )
    base_score = (
        F.arrow_udf(score_symbols, "double")("symbols") + F.col("log_shares")
    ).alias("known")
    log_likelihood = F.col("known") + F.coalesce("rare_shares", F.lit(0.0))
    return (
        encoded_df.select("id", "serial", "n_tokens", base_score)
        .join(rare_scores, "serial", "left")
        .select(
            F.col("id").alias(key),
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            F.exp(-F.try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
        )
    )
