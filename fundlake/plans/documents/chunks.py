"""Split document text into chunks for embedding and retrieval."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import content_id
from fundlake.operators.balancing import spread
from fundlake.operators.chunking import (
    DEFAULT_SIZES,
    ChunkSizes,
    chunk_texts,
    split_long_texts,
)
from fundlake.operators.dedup import get_latest_rows
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import EMBEDDED_CHUNKS, PLAIN_DOCUMENTS


def chunk_pages(pages: DataFrame, sizes: ChunkSizes = DEFAULT_SIZES) -> DataFrame:
    """Split pages into one row per chunk. The chunk ID changes whenever the chunk's location or text does."""
    page_columns = ["source_file", "source_path", "page_num"]
    return chunk_texts(
        spread(pages.select(*page_columns, "text")), "text", sizes
    ).select(
        content_id("source_path", "page_num", "chunk_seq", "chunk_text").alias(
            "chunk_id"
        ),
        *page_columns,
        "chunk_seq",
        "chunk_text",
        F.length("chunk_text").cast("bigint").alias("chunk_char_len"),
    )


def read_latest_chunks(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read ``chunk_id`` and the given columns from each embedded chunk's latest row. Other columns are pruned."""
    chunk_versions = (
        LandingZone(spark, data_dir)
        .read(EMBEDDED_CHUNKS)
        .select("chunk_id", "chunked_at", *columns)
    )
    return get_latest_rows(chunk_versions, ["chunk_id"], ["chunked_at"]).drop(
        "chunked_at"
    )


def length_summary(chunks: DataFrame) -> DataFrame:
    """Return one row with the count, mean, standard deviation, min, max and exact quartiles of chunk length.

    ``percentile`` keeps a count per distinct value, so its memory use is bounded by the chunk size.
    """
    return chunks.selectExpr("chunk_char_len AS len").selectExpr(
        "count(len) AS chunk_cnt",
        "avg(len) AS mean_len",
        "stddev_samp(len) AS std_len",
        "min(len) AS min_len",
        *(
            f"percentile(len, array(0.25, 0.5, 0.75))[{i}] AS p{pct}_len"
            for i, pct in enumerate((25, 50, 75))
        ),
        "max(len) AS max_len",
    )


def chunk_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lengths of the embedded chunks, to assess the chunking settings."""
    return length_summary(read_latest_chunks(spark, data_dir, "chunk_char_len"))


def long_text_split(
    spark: SparkSession, data_dir: str, sizes: ChunkSizes = DEFAULT_SIZES
) -> DataFrame:
    """Split plain-text documents into overlapping chunks, breaking at word boundaries where possible."""
    chunks = split_long_texts(
        spread(LandingZone(spark, data_dir).read(PLAIN_DOCUMENTS)), "text", sizes
    )
    return chunks.withColumn("piece_len", F.length("piece_text").cast("bigint"))
