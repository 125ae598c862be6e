"""A persistent inverted-file (IVF) vector index, synced incrementally with the chunk table.

Syncs are append-only: new chunks are assigned to the nearest existing cells, and deleted chunks get a tombstone.
The index is rebuilt only when it has grown severalfold or most entries are tombstoned, so the amortized number of
rows written stays proportional to the number of changed chunks.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.balancing import split_into_commit_batches, spread
from fundlake.operators.changes import build_change_feed
from fundlake.operators.codebook import Codebook
from fundlake.operators.embedding import (
    COMMIT_BYTES,
    DEFAULT_MODEL,
    EmbeddingModel,
    embed,
    table_for_model,
)
from fundlake.operators.joins import lookup_join
from fundlake.plans.documents.pages import get_latest_pages
from fundlake.plans.documents.store import DOCUMENT_LAYER, DocumentStore
from fundlake.plans.replay import DEFAULT_CUTOFF
from fundlake.plans.search import cells
from fundlake.plans.search.retrieval import TOP_K, filter_valid_embeddings
from fundlake.runtime import literal_rows, materialize, removing_steps
from fundlake.sources.catalog import Namespace
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import FILES, PAGES, QUESTIONS
from fundlake.sources.tables import Table

INDEX_TABLE = "chunk_index"
ENTRY_COLUMNS = (
    "chunk_id",
    "source_file",
    "source_path",
    "page_num",
    "chunk_seq",
    "chunk_text",
)

# A tombstone includes the entry's write id, so it does not hide a chunk that is reinserted later.
MARKER_COLUMNS = ["chunk_id", "write_id"]

# Sentinel cell for entries written before centroids are trained, and for invalid embeddings such as zero vectors.
UNASSIGNED_CELL = {"region_id": -1, "cell_id": -1}

# Retrain the centroids when the index exceeds this multiple of the chunk count they were trained on.
RETRAIN_GROWTH_FACTOR = 4


def _assign_cells(entries: DataFrame, codebook: Codebook | None) -> DataFrame:
    if codebook is None:
        return entries.selectExpr(
            "*", "int(NULL) AS region_id", "bigint(NULL) AS cell_id"
        ).fillna(UNASSIGNED_CELL)
    return entries.join(
        codebook.place(filter_valid_embeddings(entries), "chunk_id"), "chunk_id", "left"
    ).fillna(UNASSIGNED_CELL)


@dataclass(frozen=True)
class VectorIndex:
    """Index entries, partitioned by region and stored with their codebook, plus a tombstone table (``markers``)."""

    table: Table
    markers: Table
    model: EmbeddingModel = DEFAULT_MODEL

    @classmethod
    def open(
        cls, namespace: Namespace, model: EmbeddingModel = DEFAULT_MODEL
    ) -> "VectorIndex":
        """Open the index for an embedding model in a namespace's document schema."""
        table_name = table_for_model(INDEX_TABLE, model)
        tombstones = namespace.table(DOCUMENT_LAYER, f"{table_name}_deleted")
        tombstones.ensure(
            literal_rows(namespace.spark, [], "chunk_id string, write_id string")
        )
        return cls(
            namespace.table(DOCUMENT_LAYER, table_name, cells.BY_REGION),
            tombstones,
            model,
        )

    def entries(self) -> DataFrame:
        """Return one row per live ``chunk_id`` with its passage, embedding and the ``sync_no`` that embedded it."""
        return self._live().select(*ENTRY_COLUMNS, "embedding", "sync_no")

    def sync(
        self,
        chunks: DataFrame,
        sync_no: int | None = None,
        changed_paths: DataFrame | None = None,
        commit_bytes: int = COMMIT_BYTES,
    ) -> None:
        """Sync the index to match ``chunks``, embedding only those not yet indexed.

        ``sync_no`` defaults to the highest stored value plus one. If ``changed_paths``, a DataFrame of ``source_path``
        values, is given, deletes are limited to those documents. Changes are detected by comparing only keys with
        the stored entries, so an interrupted sync is safe to rerun.
        """
        chunks = chunks.select(*ENTRY_COLUMNS)
        with removing_steps(self.table.spark):
            if self.table.ensure(_assign_cells(self._embedded(chunks, 1), None)):
                sync_no = (
                    sync_no
                    or self.table.read()
                    .selectExpr("zeroifnull(max(sync_no)) + 1")
                    .first()[0]
                )
                chunks = self._retire_and_find_new(chunks, changed_paths)
            codebook = cells.load_codebook(self.table)
            for batch in (
                []
                if chunks is None
                else split_into_commit_batches(chunks, commit_bytes)
            ):
                entries = self._embedded(spread(batch), sync_no or 1)
                self.table.append(
                    _assign_cells(
                        materialize(entries) if codebook else entries, codebook
                    )
                )
            tombstone_cnt = self.markers.read().count()
            live_cnt = self.table.read().count() - tombstone_cnt
            if tombstone_cnt > live_cnt or live_cnt > RETRAIN_GROWTH_FACTOR * (
                codebook.size if codebook else 0
            ):
                self.reorganise()

    def reorganise(self) -> None:
        """Compact the index by dropping tombstoned entries and retraining the cells. Embeddings are reused."""
        with removing_steps(self.table.spark):
            live_entries = self._live().drop(*UNASSIGNED_CELL)
            codebook = Codebook.train(filter_valid_embeddings(live_entries), "chunk_id")
            cells.store_with_codebook(
                self.table, _assign_cells(live_entries, codebook), codebook
            )
        if not self.markers.read().isEmpty():
            self.markers.overwrite(self.markers.read().limit(0))

    def search(
        self,
        questions: DataFrame,
        k: int = TOP_K,
        effort: float = cells.QUESTION_EFFORT,
        exact: bool = False,
    ) -> DataFrame:
        """Embed each ``question`` with the index's model and return the top ``k`` passages found.

        Scoring reads only ids and vectors (``compared_cnt`` per question); passages are fetched only for the hits.
        """
        queries = filter_valid_embeddings(
            embed(questions.select("question_id", "question"), "question", self.model)
        )
        members = self._live()
        codebook = cells.load_codebook(self.table)
        if exact or codebook is None:
            hits = cells.search_all(queries, filter_valid_embeddings(members), k)
        else:
            hits, members = cells.search_cells(
                queries,
                codebook,
                lambda regions: filter_valid_embeddings(self._live(regions)),
                k,
                effort,
            )
        passages = lookup_join(members.select(*ENTRY_COLUMNS), hits, ["chunk_id"])
        return passages.select(
            "question_id", "hit_rank", *ENTRY_COLUMNS, "score", "compared_cnt"
        )

    def _live(self, regions: Collection | None = None) -> DataFrame:
        tombstones = self.markers.read().withColumn("hidden", F.lit(True))
        flagged_entries = lookup_join(
            self.table.read(regions), tombstones, MARKER_COLUMNS, "left"
        )
        return flagged_entries.where("hidden IS NULL").drop("hidden")

    def _embedded(self, chunks: DataFrame, sync_no: int) -> DataFrame:
        metadata_columns = {
            "sync_no": F.lit(sync_no),
            "write_id": F.lit(uuid.uuid4().hex),
        }
        return embed(chunks, "chunk_text", self.model).withColumns(metadata_columns)

    def _retire_and_find_new(
        self, chunks: DataFrame, changed_paths: DataFrame | None
    ) -> DataFrame | None:
        """Write tombstones for deleted chunks and return the chunks not yet indexed, or None if there are none."""
        stored = self._live().select(*MARKER_COLUMNS, "source_path")
        incoming = chunks.select("chunk_id", "source_path")
        if changed_paths is not None:
            stored = lookup_join(
                stored,
                changed_paths.union(incoming.select("source_path")).distinct(),
                ["source_path"],
            )
        changes = materialize(build_change_feed(stored, incoming, "chunk_id"))
        deletes, inserts = (
            changes.where(F.col("change_type") == change_type)
            for change_type in ("delete", "insert")
        )
        if changed_paths is not None:
            deletes = lookup_join(deletes, changed_paths, ["source_path"])
        if not deletes.isEmpty():
            self.markers.append(deletes)
        return (
            None
            if inserts.isEmpty()
            else lookup_join(chunks, inserts.select("chunk_id"), ["chunk_id"])
        )


def vector_index_sync(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Index the documents as of the cutoff, sync to their latest parses, then sync again to show idempotency."""
    pages = LandingZone(spark, data_dir).read(PAGES)
    namespace = Namespace.scratch(spark)
    store = DocumentStore(namespace)
    index = VectorIndex.open(namespace)
    index.sync(store.store_chunks(get_latest_pages(pages, before=cutoff)), sync_no=1)
    chunks = store.store_chunks(get_latest_pages(pages))
    index.sync(chunks, sync_no=2)
    index.sync(chunks, sync_no=3)
    return index.entries().drop("source_file", "chunk_text")


def synced_index_search(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Sync an index to the cutoff and then to the latest data, running an IVF search for all questions after each."""
    landing = LandingZone(spark, data_dir)
    namespace = Namespace.scratch(spark)
    store = DocumentStore(namespace)
    index = VectorIndex.open(namespace)

    def sync_and_search(sync_no: int, before: datetime | None) -> DataFrame:
        index.sync(
            store.store_chunks(get_latest_pages(landing.read(PAGES), before)), sync_no
        )
        hits = index.search(landing.read(QUESTIONS)).drop(
            "source_file", "chunk_seq", "chunk_text"
        )
        return materialize(hits.select(F.lit(sync_no).alias("sync_no"), "*"))

    return sync_and_search(1, cutoff).union(sync_and_search(2, None))


def search_documents(
    namespace: Namespace,
    documents: DataFrame,
    questions: DataFrame,
    model: EmbeddingModel = DEFAULT_MODEL,
) -> DataFrame:
    """Parse, chunk and index files, then retrieve the top passages for each question using exact search."""
    store = DocumentStore(namespace)
    index = VectorIndex.open(namespace, model)
    index.sync(store.store_chunks(store.store_pages(documents)))
    return index.search(questions, exact=True)


def documents_to_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run document search end to end, from raw files to the top five passages for each question."""
    landing = LandingZone(spark, data_dir)
    hits = search_documents(
        Namespace.scratch(spark), landing.read(FILES), landing.read(QUESTIONS)
    )
    return hits.drop("source_path", "chunk_seq", "compared_cnt")
