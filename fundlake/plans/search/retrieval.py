"""Exact passage retrieval for questions with precomputed embeddings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.vectors import is_valid_vector
from fundlake.operators.dedup import get_latest_rows
from fundlake.operators.similarity import SearchSpec, find_most_similar
from fundlake.plans.documents.chunks import read_latest_chunks
from fundlake.runtime import materialize
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import FUNDS, HOLDINGS, QUESTIONS

TOP_K = 5
PASSAGE_COLUMNS = ("source_file", "source_path", "page_num", "chunk_text")

# Dimensionality of the chunk and question embeddings stored in a data directory.
STORED_DIMENSIONS = 64

# File names are prefixed with the fund code.
ETF_CODE_SQL = "substring_index(source_file, '_', 1) AS etf_code"


def filter_valid_embeddings(df: DataFrame, dimensions: int | None = None) -> DataFrame:
    """Keep rows whose ``embedding`` is valid for similarity search."""
    return df.where(is_valid_vector("embedding", dimensions))


def load_chunks(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Load the chunks whose latest embedding is valid, with any additional ``columns``."""
    return filter_valid_embeddings(
        read_latest_chunks(spark, data_dir, *columns, "embedding"), STORED_DIMENSIONS
    )


def load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the questions that have a valid embedding."""
    return filter_valid_embeddings(
        LandingZone(spark, data_dir).read(QUESTIONS), STORED_DIMENSIONS
    )


def _with_etf_code(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr("chunk_id", ETF_CODE_SQL, "embedding")


def top_k_chunks(questions: DataFrame, chunks: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most similar chunks for each question, preserving the chunks' other columns."""
    return find_most_similar(
        questions, chunks, SearchSpec("question_id", "chunk_id", k)
    )


def top_k_chunks_for_holdings(
    questions: DataFrame, chunks: DataFrame, holdings: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` chunks for each question, limited to funds that its customer holds in the snapshot."""
    questions_by_fund = questions.join(
        holdings.where("qty > 0").select("customer_id", "etf_code"), "customer_id"
    )
    return find_most_similar(
        questions_by_fund,
        _with_etf_code(chunks),
        SearchSpec("question_id", "chunk_id", k, within="etf_code"),
    )


def top_k_funds(
    questions: DataFrame, chunks: DataFrame, fund_master: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` funds for each question, with each fund's latest name and best-matching chunk."""
    hits = find_most_similar(
        questions,
        _with_etf_code(chunks),
        SearchSpec("question_id", "chunk_id", k, one_per="etf_code"),
    )
    listings = fund_master.selectExpr(
        "isu_cd AS etf_code", "bas_dd", "load_ts", "isu_nm AS etf_name"
    )
    enriched_hits = hits.join(
        get_latest_rows(listings, ["etf_code"], ["bas_dd", "load_ts"]),
        "etf_code",
        "left",
    )
    return enriched_hits.selectExpr(
        "question_id",
        "hit_rank AS fund_rank",
        "etf_code",
        "etf_name",
        "chunk_id",
        "score",
    )


def retrieve_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top non-empty chunks for each question. Passages are fetched only for the hits."""
    chunks = (
        load_chunks(spark, data_dir, F.expr("chunk_text != '' AS has_text"))
        .where("has_text")
        .drop("has_text")
    )
    hits = materialize(top_k_chunks(load_questions(spark, data_dir), chunks))
    return hits.join(
        read_latest_chunks(spark, data_dir, *PASSAGE_COLUMNS).join(
            hits, "chunk_id", "left_semi"
        ),
        "chunk_id",
    )


def with_hits(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add a ``hits`` array, ordered by rank, to each question. The array is empty if there are no hits."""
    hit_struct = F.struct("hit_rank", "chunk_id", *PASSAGE_COLUMNS)
    grouped_hits = hits.groupBy("question_id").agg(
        F.sort_array(F.collect_list(hit_struct)).alias("hits")
    )
    return questions.join(grouped_hits, "question_id", "left").withColumn(
        "hits", F.coalesce("hits", F.array())
    )


def assemble_contexts(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Concatenate each question's ranked passages, prefixed with file and page. Questions without hits are kept."""
    format_hit_sql = (
        "hit -> concat('[', hit.source_file, ' p.', hit.page_num, '] ', hit.chunk_text)"
    )
    return with_hits(questions, hits).selectExpr(
        "question_id",
        "question",
        "hits.chunk_id AS chunk_ids",
        "bigint(size(array_distinct(hits.source_path))) AS source_cnt",
        rf"array_join(transform(hits, {format_hit_sql}), '\n\n') AS context",
    )


def question_topk_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar chunks for every question using exact search."""
    chunks = load_chunks(spark, data_dir, "source_file", "page_num")
    return top_k_chunks(load_questions(spark, data_dir), chunks)


def question_context_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each question's top passages into the prompt context for a language model."""
    return assemble_contexts(
        LandingZone(spark, data_dir).read(QUESTIONS), retrieve_passages(spark, data_dir)
    )


def question_search_own_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search only the documents of funds that each question's customer holds in the latest snapshot."""
    holdings = LandingZone(spark, data_dir).latest(HOLDINGS)
    chunks = load_chunks(spark, data_dir, "source_file")
    return top_k_chunks_for_holdings(load_questions(spark, data_dir), chunks, holdings)


def question_etf_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three funds whose documents best match each question."""
    chunks = load_chunks(spark, data_dir, "source_file")
    return top_k_funds(
        load_questions(spark, data_dir),
        chunks,
        LandingZone(spark, data_dir).read(FUNDS),
    )
