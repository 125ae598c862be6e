"""A user's document tables and the jobs that populate them."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.changes import build_change_feed
from fundlake.operators.chunking import DEFAULT_SIZES, ChunkSizes
from fundlake.plans.documents.chunks import chunk_pages, length_summary
from fundlake.plans.documents.pages import (
    get_latest_pages,
    page_lengths,
    page_quality,
    explode_pages,
    parse_outcomes,
)
from fundlake.plans.replay import DEFAULT_CUTOFF
from fundlake.runtime import run_concurrently, removing_steps
from fundlake.sources.catalog import Namespace
from fundlake.sources.documents import PageReader, parse_files, read_folder, read_pdf
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import FILES, PAGES

log = logging.getLogger(__name__)

DOCUMENT_LAYER = "unstructured"
PAGE_TABLE = "pdf_text"
CHUNK_TABLE = "pdf_chunks"
FAILED_FILE_TABLE = "pdf_failed_files"
PREVIEW_CHUNKS = 30


@dataclass(frozen=True)
class DocumentStore:
    """The page, chunk and report tables in a namespace's document schema."""

    namespace: Namespace
    sizes: ChunkSizes = DEFAULT_SIZES

    def overwrite(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Overwrite the given tables concurrently and return their stored contents."""

        def write_table(name: str) -> DataFrame:
            return self.namespace.table(DOCUMENT_LAYER, name).overwrite(tables[name])

        return run_concurrently(self.namespace.spark, write_table, tables)

    def store_pages(
        self, documents: DataFrame, reader: PageReader | None = None
    ) -> DataFrame:
        """Parse documents, overwriting the page table with their pages and the quarantine table with failed files."""
        with removing_steps(self.namespace.spark):
            parsed_files = parse_files(documents, reader)
            parsed_pages = explode_pages(parsed_files).withColumn(
                "parsed_at", F.current_timestamp()
            )
            pages, failed_files = self.overwrite(
                {
                    PAGE_TABLE: parsed_pages,
                    FAILED_FILE_TABLE: get_failed_files(parsed_files),
                }
            )
        if failure_count := failed_files.count():
            log.warning(
                "%d files could not be parsed; %s lists each with its reason",
                failure_count,
                FAILED_FILE_TABLE,
            )
        return pages

    def chunks_of(self, pages: DataFrame) -> DataFrame:
        """Split pages into chunks and add a ``chunked_at`` timestamp."""
        return chunk_pages(pages, self.sizes).withColumn(
            "chunked_at", F.current_timestamp()
        )

    def store_chunks(self, pages: DataFrame) -> DataFrame:
        """Overwrite the chunk table with the chunks of the given pages."""
        return self.overwrite({CHUNK_TABLE: self.chunks_of(pages)})[0]


def get_failed_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with the failure reason."""
    return parsed_files.where("reason IS NOT NULL").select(
        "source_path", "source_file", "reason"
    )


class DocumentRun(NamedTuple):
    """The document job's output tables and a preview of the first chunks in reading order."""

    pages: DataFrame
    chunks: DataFrame
    page_quality: DataFrame
    chunk_lengths: DataFrame
    preview: DataFrame


def store_documents(
    documents: DataFrame,
    namespace: Namespace,
    sizes: ChunkSizes = DEFAULT_SIZES,
    reader: PageReader | None = None,
) -> DocumentRun:
    """Write a page table, a chunk table and a report on each from rows of file path and content."""
    store = DocumentStore(namespace, sizes)
    pages = store.store_pages(documents, reader)
    chunks = store.store_chunks(pages)
    quality_report, length_report = store.overwrite(
        {
            "page_quality": page_quality(page_lengths(pages)),
            "chunk_lengths": length_summary(chunks),
        }
    )
    preview = chunks.orderBy(
        "source_file", "page_num", "chunk_seq", "source_path"
    ).limit(PREVIEW_CHUNKS)
    return DocumentRun(
        pages, chunks, quality_report.orderBy("source_file"), length_report, preview
    )


def run_document_job(
    input_dir: str,
    namespace: Namespace,
    sizes: ChunkSizes = DEFAULT_SIZES,
    reader: PageReader | None = None,
) -> DocumentRun:
    """Run ``store_documents`` on the PDF files in a directory, writing to the namespace's document schema."""
    with removing_steps(namespace.spark):
        return store_documents(
            read_folder(namespace.spark, input_dir), namespace, sizes, reader
        )


def pdf_parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every document into the page table and quarantine unreadable files."""
    store = DocumentStore(Namespace.scratch(spark))
    return store.store_pages(LandingZone(spark, data_dir).read(FILES)).drop("parsed_at")


def pdf_binary_text_extract(
    spark: SparkSession, data_dir: str, reader: PageReader = read_pdf
) -> DataFrame:
    """Extract text from binary documents on the executors, returning one row per page and one per failed file."""
    store = DocumentStore(Namespace.scratch(spark))
    pages = store.store_pages(LandingZone(spark, data_dir).read(FILES), reader)
    failed_files = store.namespace.table(DOCUMENT_LAYER, FAILED_FILE_TABLE).read()
    return pages.unionByName(failed_files, allowMissingColumns=True).selectExpr(
        "source_path",
        "source_file",
        "page_num",
        "text",
        "if(reason IS NULL, 'OK', 'FAIL') AS status",
        "reason",
    )


def pdf_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's parse status and page count, and quarantine the failures."""
    outcomes = parse_outcomes(parse_files(LandingZone(spark, data_dir).read(FILES)))
    DocumentStore(Namespace.scratch(spark)).overwrite(
        {FAILED_FILE_TABLE: get_failed_files(outcomes)}
    )
    return outcomes


def pdf_chunk_table(
    spark: SparkSession, data_dir: str, sizes: ChunkSizes = DEFAULT_SIZES
) -> DataFrame:
    """Build the chunk table from the latest parse of each document."""
    pages = get_latest_pages(LandingZone(spark, data_dir).read(PAGES))
    return (
        DocumentStore(Namespace.scratch(spark), sizes)
        .store_chunks(pages)
        .drop("chunked_at")
    )


def chunk_change_feed(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Write chunk snapshots as of the cutoff and as of now, and a change feed of inserts and deletes between them."""
    pages = LandingZone(spark, data_dir).read(PAGES)
    store = DocumentStore(Namespace.scratch(spark))
    previous_chunks, current_chunks = store.overwrite(
        {
            f"{CHUNK_TABLE}_previous": store.chunks_of(
                get_latest_pages(pages, before=cutoff)
            ),
            CHUNK_TABLE: store.chunks_of(get_latest_pages(pages)),
        }
    )
    changes = build_change_feed(previous_chunks, current_chunks, "chunk_id").select(
        "chunk_id", "change_type", "source_path", "page_num", "chunk_seq", "chunk_text"
    )
    return store.overwrite({f"{CHUNK_TABLE}_changes": changes})[0]
