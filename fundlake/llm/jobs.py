"""Jobs that run each corpus operator on its full input table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.corpus import deduplicate_by_id, read_table
from fundlake.llm.exact_dedup import exact_duplicate_groups, normalized_bytes
from fundlake.llm.html_text import extract_main_text
from fundlake.llm.likelihood import pseudo_likelihood
from fundlake.llm.mixing import MixConfig, mix_sources, round_robin_weights
from fundlake.llm.near_dedup import SimilarityConfig, near_duplicate_components
from fundlake.llm.neighbours import VantageIndex
from fundlake.llm.pieces import encode_pieces
from fundlake.llm.quality import score_quality
from fundlake.llm.secret_scan import FIXED_KINDS, find_secrets
from fundlake.llm.toxicity import ToxicityModel

MIX_CONFIG = MixConfig(round_robin_weights(1, 2, 3))

# (num_folds, fold): a label is held out of training when crc32(doc_id) % num_folds == fold.
QUALITY_HOLD_OUT = (4, 2)
TOXICITY_HOLD_OUT = (5, 0)

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# Every Nth vector is used as a nearest-neighbour query.
QUERY_SPACING = 50


def _is_held_out(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _prediction_columns(
    hold_out: tuple[int, int], threshold: float
) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out(*hold_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates by transitively linking documents that share 80% of their four-word shingles."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width=4)
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, plus a digest that other systems can use to identify the text."""
    docs = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
        "text",
    )
    digests_df = docs.select(
        "doc_id", F.sha2(normalized_bytes("text"), 256).alias("text_sha256")
    )
    return exact_duplicate_groups(docs).join(digests_df, "doc_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for ``FIXED_KINDS``, plus all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FIXED_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*FIXED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and report whether its token ids decode back to the original text."""
    encoded_df = encode_pieces(read_table(spark, data_dir, "documents"))
    return encoded_df.select(
        "doc_id", "token_ids", "n_tokens", "n_byte_tokens", "round_trip"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix with round-robin source weights of 1, 2 and 3."""
    return mix_sources(read_table(spark, data_dir, "documents"), MIX_CONFIG).usage()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector, excluding the query vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VantageIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % QUERY_SPACING == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive labels outside the held-out fold."""
    positives = read_table(spark, data_dir, "labels").where(
        (F.col("quality") == 1) & ~_is_held_out(*QUALITY_HOLD_OUT)
    )
    scores, _ = score_quality(read_table(spark, data_dir, "documents"), positives)
    return scores.select(*_prediction_columns(QUALITY_HOLD_OUT, QUALITY_THRESHOLD))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the global (``predicted``) and per-language thresholds."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs,
        read_table(spark, data_dir, "labels").where(~_is_held_out(*TOXICITY_HOLD_OUT)),
    )
    return model.judge(docs).select(
        *_prediction_columns(TOXICITY_HOLD_OUT, TOXICITY_THRESHOLD),
        "threshold",
        "rejected",
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on the full corpus."""
    return pseudo_likelihood(read_table(spark, data_dir, "documents"))
