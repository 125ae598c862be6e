"""Incrementally update the vector index from newly parsed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.chunking import DEFAULT_SIZES, ChunkSizes
from fundlake.operators.embedding import DEFAULT_MODEL, EmbeddingModel, table_for_model
from fundlake.operators.joins import lookup_join
from fundlake.plans.documents.chunks import chunk_pages
from fundlake.plans.documents.store import DOCUMENT_LAYER
from fundlake.plans.search.index import INDEX_TABLE, VectorIndex
from fundlake.runtime import literal_rows, materialize
from fundlake.sources.catalog import Namespace
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import PAGES
from fundlake.sources.tables import hash_partitioning
from fundlake.streaming.runner import process_available

PARSE_KEYS = ["source_path", "parsed_at"]


def update_index(
    namespace: Namespace,
    landing: LandingZone,
    model: EmbeddingModel = DEFAULT_MODEL,
    sizes: ChunkSizes = DEFAULT_SIZES,
) -> VectorIndex:
    """Sync the index for every document that has new pages.

    Pages are chunked independently, so the only state needed is each document's latest parse timestamp. Pages from
    a newer parse replace the document's chunks, even if they are blank. Additional pages from the same parse add
    chunks, and pages from an older parse are ignored. Checkpoints are per index, so a new hosted model reprocesses
    all files.
    """
    index_name = table_for_model(INDEX_TABLE, model)
    index = VectorIndex.open(namespace, model)
    parses_table = namespace.table(
        DOCUMENT_LAYER,
        f"{index_name}_parses",
        hash_partitioning("source_path", namespace.buckets),
    )
    parses_table.ensure(
        literal_rows(namespace.spark, [], "source_path string, parsed_at timestamp")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            batch_df.groupBy("source_path").agg(F.max("parsed_at").alias("parsed_at"))
        )
        existing_df = parses_table.read(
            parses_table.partitions_of(incoming_df)
        ).withColumnRenamed("parsed_at", "known_at")
        latest_existing_df = (
            lookup_join(existing_df, incoming_df, ["source_path"])
            .groupBy(*PARSE_KEYS)
            .agg(F.max("known_at").alias("at"))
        )
        current_df = materialize(
            incoming_df.join(latest_existing_df, PARSE_KEYS, "left").where(
                "at IS NULL OR parsed_at >= at"
            )
        )
        new_parses_df = current_df.where("parsed_at IS DISTINCT FROM at")
        pages_df = lookup_join(
            batch_df, current_df.select(*PARSE_KEYS), PARSE_KEYS
        ).dropDuplicates(list(PAGES.keys))
        index.sync(
            materialize(chunk_pages(pages_df, sizes)),
            batch_id + 1,
            new_parses_df.select("source_path"),
        )
        parses_table.append(new_parses_df)

    process_available(landing.stream(PAGES), namespace, index_name, process_batch)
    return index
