"""Mix sources to target weights in fixed-length word blocks, using only DataFrame expressions.

1. Pack each source's documents into consecutive blocks. Only word counts are shuffled; a block is represented
   by the document spans it contains.
2. Split the mix into shards with equal slot counts, and randomly sample each shard's count per source.
3. Number each source's slots across shards and map them to its blocks with a pseudorandom permutation. Each
   epoch (pass over the source) uses a new permutation, so no block repeats until all have been sampled.
4. Join slots to blocks by index.

Words are delimited by ASCII whitespace; null text has no words. A null source is treated as a regular source.
Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns do
not affect sampling, and empty input yields an empty mix. Output is deterministic per seed, regardless of partitioning.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.corpus import deduplicate_by_id, with_offsets
from fundlake.operators.joins import lookup_join
from fundlake.runtime import materialize

SHUFFLE_ROUNDS = 48

# Approximate maximum number of slots that one task explodes and permutes.
SLOTS_PER_TASK = 1_000_000

# Maps a source's name and zero-based index (sorted by code point, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a weight function that assigns the given weights to sources in round-robin order."""
    return lambda _, source_index: F.lit([float(weight) for weight in weights])[
        (source_index % len(weights)).cast("int")
    ]


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to ``default``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
    )
    return lambda name, _: F.coalesce(
        F.try_element_at(weight_map, name), F.lit(float(default))
    )


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``volume`` times the corpus word count, with at most ``max_passes`` epochs per source."""

    weights: WeightFunction
    volume: float = 1.0
    max_passes: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 42


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed permutation of ``0 .. size - 1``, for any size and without a lookup table.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs indexes around a random
    pivot, and swaps each pair based on a hash bit that is the same for both indexes.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _div(dividend + (divisor - 1), divisor)


def _explode_range(count: Column) -> Column:
    """Generate one row per integer in ``0 .. count - 1``, or no rows if ``count`` is 0."""
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def _target_word_count(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate words to sources by weight, redistributing any excess over a source's cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * config.max_passes
    is_capped, prev_capped_count = F.lit(False), -1
    while True:
        total_words, capped_words, uncapped_weight, capped_count = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        allocation = (
            weight * (total_words * config.volume - capped_words) / uncapped_weight
            if uncapped_weight
            else F.lit(0.0)
        )
        if capped_count <= prev_capped_count or not uncapped_weight:
            return (
                F.when(is_capped, cap)
                .otherwise(F.least(allocation, cap))
                .cast("double")
            )
        is_capped = allocation >= cap
        prev_capped_count = capped_count


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's index (``place``), ``source_size``, ``target`` word count and slot ``quota``."""
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    indexed = with_offsets(
        totals, F.lit(1), [F.asc_nulls_last("source")]
    ).withColumnRenamed("offset", "place")
    weight = F.greatest(config.weights(F.col("source"), F.col("place")), F.lit(0.0))
    sources = materialize(indexed.withColumn("weight", weight))
    target_words = F.round("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    quota = _div(target_words, size) * _ceil_div(size, config.block_words) + _ceil_div(
        target_words % size, config.block_words
    )
    return sources.withColumn("target", _target_word_count(sources, config)).withColumn(
        "quota", quota
    )


def _pack_blocks(doc_sizes: DataFrame, block_size: int) -> DataFrame:
    """Return each block's spans: length (``words``), document offset (``start``) and block offset (``position``)."""
    doc_offsets = with_offsets(
        doc_sizes.where("size > 0").select("place", "id", "size"),
        F.col("size"),
        ["id"],
        ["place"],
    )
    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    block_start = F.col("block") * block_size
    span_start = F.greatest(doc_start, block_start)
    return doc_offsets.withColumn(
        "block",
        F.explode(
            F.sequence(_div(doc_start, block_size), _div(doc_end - 1, block_size))
        ),
    ).select(
        "place",
        "block",
        "id",
        (span_start - doc_start).alias("start"),
        (span_start - block_start).alias("position"),
        (F.least(doc_end, block_start + block_size) - span_start).alias("words"),
    )


def _repartition_by_slots(df: DataFrame, num_slots: int, *keys: str) -> DataFrame:
    """Repartition based on the exploded slot count, since Spark would size tasks by the unexploded rows."""
    num_partitions = max(
        num_slots // SLOTS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)


def _sample_shard_counts(
    sources: DataFrame, num_slots: int, config: MixConfig
) -> DataFrame:
    """Sample slot counts per source and shard from a multinomial conditioned on the source quotas.

    Unconditioned draws would miss the targets of small sources and could exceed ``max_passes``. Permuting one row
    per slot across the shards gives the exact conditional distribution without looping over shards.
    """
    quota = F.col("quota")
    shard_size = config.shard_blocks
    runs = with_offsets(sources.select("place", "quota"), quota, ["place"]).withColumn(
        "run", _explode_range(_ceil_div(quota, shard_size))
    )
    run_start = F.col("run") * shard_size
    index_in_run = _explode_range(F.least(quota - run_start, F.lit(shard_size)))
    slot_rows = _repartition_by_slots(runs, num_slots, "place", "run").withColumn(
        "ticket", index_in_run
    )
    slot = permute_index(
        F.col("offset") + run_start + F.col("ticket"),
        F.lit(num_slots),
        F.lit(config.seed),
    )
    return materialize(
        slot_rows.groupBy("place", _div(slot, shard_size).alias("shard")).count()
    )


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each slot a ``shard``, source ``draw`` and ``epoch``, ``block`` and remaining word budget (``room``).

    A source's partial block comes last in every epoch, and its final draw is truncated to the exact word target.
    """
    num_slots = sources.agg(F.sum("quota")).first()[0] or 1
    shard_offsets = with_offsets(
        _sample_shard_counts(sources, num_slots, config),
        F.col("count"),
        ["shard"],
        ["place"],
    )
    allocations = _repartition_by_slots(
        lookup_join(shard_offsets, sources, ["place"]), num_slots, "place", "shard"
    )
    draws = allocations.withColumn("within", _explode_range(F.col("count")))
    block_size = config.block_words
    source_size = F.col("source_size")
    draw = F.col("offset") + F.col("within")
    num_blocks = _ceil_div(source_size, block_size)
    num_full_blocks = _div(source_size, block_size)
    epoch, index = F.col("epoch"), F.col("index")
    permuted_index = permute_index(
        index, num_full_blocks, F.xxhash64(F.lit(config.seed), "place", epoch)
    )
    return draws.withColumns(
        {"draw": draw, "epoch": _div(draw, num_blocks), "index": draw % num_blocks}
    ).select(
        "shard",
        "place",
        "source",
        "draw",
        "epoch",
        F.when(index < num_full_blocks, permuted_index).otherwise(index).alias("block"),
        (
            F.round("target").cast("bigint") - epoch * source_size - index * block_size
        ).alias("room"),
    )


def _map_spans(
    text: Column, pattern: str, spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each span and its words. The text is tokenised only once for all spans."""

    def transform_spans(words: Column) -> Column:
        return F.transform(
            spans,
            lambda span: func(span, F.slice(words, span["start"] + 1, span["words"])),
        )

    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(pattern), 0)), transform_spans
    )[0]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan over ``docs`` that can be read as per-document usage statistics, blocks or documents."""

    docs: DataFrame
    key: str
    text: str
    recipe: MixConfig
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's key, ``size``, ``source_size``, source ``target`` and words sampled (``taken``)."""
        sampled_counts = self.spans.groupBy("id").agg(F.sum("words").alias("taken"))
        return self.sizes.join(sampled_counts, "id", "left").select(
            F.col("id").alias(self.key),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return one training block per ``shard`` and ``slot``, with its ``source`` and ``tokens``."""
        spans = self.spans.groupBy("id").agg(
            F.collect_list(F.struct("*")).alias("spans")
        )
        texts = self.docs.select(
            F.col(self.key).alias("id"), F.col(self.text).alias("text")
        )
        token_spans = _map_spans(
            F.col("text"),
            r"\S+",
            F.col("spans"),
            lambda span, words: span.withField("tokens", words),
        )
        tokens = F.flatten(
            F.sort_array(F.collect_list(F.struct("position", "tokens")))["tokens"]
        )
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(F.lit(self.recipe.seed), "source", "draw")
        )
        return (
            texts.join(spans, "id")
            .select(F.inline(token_spans))
            .repartition("shard")
            .groupBy("shard", "source", "draw")
            .agg(tokens.alias("tokens"))
            .select(
                "shard",
                (F.row_number().over(shard_window) - 1).alias("slot"),
                "source",
                "tokens",
            )
        )

    def documents(self) -> DataFrame:
        """Return documents with their original columns, once per epoch that samples any of their words.

        Only a source's final, partial epoch can sample part of a document; that row contains only the sampled spans.
        """
        epoch_spans = self.spans.groupBy("id", "epoch").agg(
            F.sum("words").alias("taken"),
            F.sort_array(F.collect_list(F.struct("start", "words"))).alias("spans"),
        )
        rows = self.docs.select(F.col(self.key).alias("id"), F.struct("*").alias("row"))
        full_text = F.col("row")[self.text]
        span_texts = _map_spans(
            full_text,
            r"\S+\s*",
            F.col("spans"),
            lambda _, words: F.array_join(words, ""),
        )
        text = F.when(F.col("taken") == F.col("size"), full_text).otherwise(
            F.array_join(span_texts, "")
        )
        sampled_docs = rows.join(
            epoch_spans.join(self.sizes.select("id", "size"), "id"), "id"
        )
        return sampled_docs.select(
            F.col("row").withField(self.text, text).alias("row")
        ).select("row.*")


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Build a mix plan in which each source contributes exactly its target, rounded to whole words."""
    docs = deduplicate_by_id(docs, key, text)
    word_count = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast(
        "bigint"
    )
    word_counts = materialize(
        docs.select(
            F.col(key).alias("id"),
            F.col(source).alias("source"),
            word_count.alias("size"),
        )
    )
    sources = _plan_sources(word_counts, config)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source")
    doc_sizes = lookup_join(
        word_counts.withColumn("source", join_key),
        sources.withColumn("source", join_key),
        ["source"],
    )
    spans = materialize(_assign_slots(sources, config)).join(
        _pack_blocks(doc_sizes, config.block_words), ["place", "block"]
    )
    spans = spans.withColumn(
        "words", F.least("words", F.col("room") - F.col("position"))
    ).where("words > 0")
    return MixPlan(docs, key, text, config, doc_sizes, spans)
