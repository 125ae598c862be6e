"""Chunk embedding jobs: plan request batches, call the model and unpack stored responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.balancing import split_into_commit_batches, spread
from fundlake.operators.dedup import get_latest_rows
from fundlake.operators.embedding import (
    COMMIT_BYTES,
    DEFAULT_MODEL,
    TEXTS_PER_CALL,
    EmbeddingModel,
    embed,
    table_for_model,
)
from fundlake.operators.ranking import number_rows
from fundlake.plans.documents.chunks import read_latest_chunks
from fundlake.plans.documents.pages import get_latest_pages
from fundlake.plans.documents.store import DOCUMENT_LAYER, DocumentStore
from fundlake.runtime import materialize, removing_steps
from fundlake.sources.catalog import Namespace
from fundlake.sources.hosted_models import Endpoint, HostedEmbeddingModel
from fundlake.sources.landing import LandingZone
from fundlake.sources.model_replies import parse_replies
from fundlake.sources.specs import EMBEDDED_CHUNKS, EMBEDDING_RESPONSES
from fundlake.sources.tables import Table

READING_ORDER = ["source_file", "page_num", "source_path", "chunk_seq"]
CALL_ORDER = ["requested_ts", "batch_id"]


def _assign_batches(df: DataFrame, order_by: list[str], batch_size: int) -> DataFrame:
    batch_no_expr = f"(position - 1) DIV {batch_size} + 1 AS batch_no"
    return number_rows(df, order_by).selectExpr(
        *df.columns, "position AS rn", batch_no_expr
    )


def plan_batches(chunks: DataFrame, batch_size: int = TEXTS_PER_CALL) -> DataFrame:
    """Assign each chunk a row number ``rn`` in reading order and a ``batch_no``, both 1-based."""
    order_by = [*READING_ORDER, "chunk_id"]
    return _assign_batches(chunks.select(*order_by), order_by, batch_size).drop(
        *READING_ORDER
    )


def append_embeddings(
    chunks: DataFrame,
    table: Table,
    model: EmbeddingModel = DEFAULT_MODEL,
    text_column: str | None = "chunk_text",
    commit_bytes: int = COMMIT_BYTES,
    callers: int | None = None,
) -> int:
    """Embed and append the chunks that are not yet in the table, and return the number of rows appended.

    Results are committed in batches sized by ``commit_bytes``, so an interruption loses at most one batch.
    ``callers`` caps the number of tasks calling the model concurrently, to avoid overloading the service.
    """
    if table.ensure(embed(chunks, text_column, model)):
        chunks = table.missing(chunks, ["chunk_id"])
    with removing_steps(table.spark):
        repartitioned_batches = (
            batch.repartition(callers) if callers else spread(batch)
            for batch in split_into_commit_batches(chunks, commit_bytes)
        )
        return sum(
            table.append(embed(batch, text_column, model)).rows
            for batch in repartitioned_batches
        )


def embed_with_endpoint(
    pages: DataFrame, namespace: Namespace, endpoint: Endpoint, **options
) -> DataFrame:
    """Chunk each document's latest parse, embed new chunks with a hosted model, and return all with embeddings.

    ``options`` are forwarded to ``append_embeddings``.
    """
    model = HostedEmbeddingModel(endpoint)
    table = namespace.table(
        DOCUMENT_LAYER, table_for_model(EMBEDDED_CHUNKS.name, model)
    )
    chunks = DocumentStore(namespace).store_chunks(get_latest_pages(pages))
    append_embeddings(
        chunks.withColumn("model", F.lit(model.name)), table, model, **options
    )
    return table.read().join(chunks, "chunk_id", "left_semi")


def unpack_responses(
    responses: DataFrame, vector_table: Table, quarantine_table: Table
) -> None:
    """Append each chunk's vector from its latest valid response, and quarantine the invalid responses.

    A rerun inserts only new rows, such as a vector from a later request. Read the result with ``get_latest_vectors``.
    """
    with removing_steps(vector_table.spark):
        parsed = materialize(parse_replies(spread(responses)))
        quarantine_table.insert_missing(
            parsed.where("reason IS NOT NULL").drop("vectors"), ["batch_id"]
        )
        chunk_vectors = (
            parsed.where("reason IS NULL")
            .select(
                *CALL_ORDER,
                F.posexplode(F.arrays_zip("chunk_ids", "vectors")).alias("at", "pair"),
            )
            .selectExpr(
                "pair.chunk_ids AS chunk_id",
                *CALL_ORDER,
                "at",
                "pair.vectors AS embedding",
            )
            .where("chunk_id IS NOT NULL")
        )
        latest_vectors = get_latest_rows(
            chunk_vectors, ["chunk_id"], [*CALL_ORDER, "at"]
        )
        vector_table.insert_missing(latest_vectors.drop("at"), ["chunk_id", "batch_id"])


def get_latest_vectors(vector_table: Table) -> DataFrame:
    """Return each chunk's vector from the latest valid response unpacked into the table."""
    return get_latest_rows(vector_table.read(), ["chunk_id"], CALL_ORDER).drop(
        "requested_ts"
    )


def plan_retries(responses: DataFrame, batch_size: int = TEXTS_PER_CALL) -> DataFrame:
    """Return the attempt count, last request time and retry ``batch_no`` of each chunk with no valid response.

    Chunks with the fewest failures come first, so a chunk that breaks every request does not keep failing their batch.
    """
    chunk_id = F.explode(F.array_distinct(F.array_compact("chunk_ids"))).alias(
        "chunk_id"
    )
    failed_chunks = (
        parse_replies(spread(responses))
        .select(chunk_id, "requested_ts", "reason")
        .groupBy("chunk_id")
        .agg(
            F.count("*").alias("call_cnt"),
            F.count("reason").alias("invalid_cnt"),
            F.max("requested_ts").alias("last_requested_ts"),
        )
        .where("invalid_cnt = call_cnt")
        .drop("invalid_cnt")
    )
    return _assign_batches(failed_chunks, ["call_cnt", "chunk_id"], batch_size).drop(
        "rn"
    )


def embedding_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all non-empty chunks in reading order and assign them to request batches."""
    chunks = read_latest_chunks(
        spark, data_dir, *READING_ORDER, F.expr("chunk_text != '' AS has_text")
    )
    return plan_batches(chunks.where("has_text"))


def chunk_embed_append(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = DEFAULT_MODEL
) -> DataFrame:
    """Re-embed the text of every chunk into an empty table."""
    table = Namespace.scratch(spark).table(DOCUMENT_LAYER, EMBEDDED_CHUNKS.name)
    append_embeddings(
        read_latest_chunks(
            spark, data_dir, *READING_ORDER, "chunk_text", "chunk_char_len"
        ),
        table,
        model,
    )
    return table.read().select(
        "chunk_id", "source_file", "page_num", "chunk_seq", "embedding"
    )


def embedding_response_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored model responses and match their vectors to the requested chunks."""
    namespace = Namespace.scratch(spark)
    vector_table = namespace.table(DOCUMENT_LAYER, "chunk_vectors")
    responses = LandingZone(spark, data_dir).read(EMBEDDING_RESPONSES)
    unpack_responses(
        responses, vector_table, namespace.table("quarantine", EMBEDDING_RESPONSES.name)
    )
    return get_latest_vectors(vector_table)


def embedding_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan retry batches for the chunks that have no valid stored response."""
    return plan_retries(LandingZone(spark, data_dir).read(EMBEDDING_RESPONSES))
