"""Extract pages from parsed files, normalise their text and report on parse quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import content_id, normalize, split_paragraphs, strip
from fundlake.operators.balancing import spread
from fundlake.operators.joins import lookup_join
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import PAGES


def explode_pages(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files into one row per page, with a 1-based page number, stripped text and document ID."""
    return parsed_files.select(
        "source_file", "source_path", F.posexplode("pages").alias("at", "text")
    ).select(
        "source_file",
        "source_path",
        F.expr("at + 1L AS page_num"),
        strip("text").alias("text"),
        content_id("source_path").alias("doc_id"),
    )


def parse_outcomes(parsed_files: DataFrame) -> DataFrame:
    """Return each file's parse status: 'OK' with its page count, or 'FAIL' with the reason."""
    return parsed_files.selectExpr(
        "source_path",
        "source_file",
        "if(reason IS NULL, 'OK', 'FAIL') AS status",
        "reason",
        "coalesce(array_size(pages), 0L) AS page_cnt",
    )


def get_latest_pages(pages: DataFrame, before: datetime | None = None) -> DataFrame:
    """Return the deduplicated pages of each file's latest parse, or its latest parse earlier than ``before``.

    Parses are selected using only the key columns. The text is shuffled once, by page, to avoid skew from large files.
    """
    if before is not None:
        pages = pages.where(F.col("parsed_at") < before)
    latest_parses = pages.groupBy("source_path").agg(
        F.max("parsed_at").alias("parsed_at")
    )
    key_columns = list(PAGES.keys)
    latest_keys = lookup_join(
        pages.select(*key_columns).distinct(), latest_parses, latest_parses.columns
    )
    return pages.dropDuplicates(key_columns).join(latest_keys, key_columns, "left_semi")


def page_lengths(pages: DataFrame) -> DataFrame:
    """Replace each page's ``text`` column with the ``length`` of its stripped text."""
    return pages.withColumn("length", F.length(strip("text"))).drop("text")


def page_quality(lengths: DataFrame) -> DataFrame:
    """Return page count, empty page count and mean length per file name. Many empty pages suggest a scanned file."""
    return lengths.groupBy("source_file").agg(
        F.expr("count(*) AS page_cnt"),
        F.expr("count_if(length = 0) AS empty_page_cnt"),
        F.expr("avg(length) AS avg_char_len"),
    )


def _read_all_parses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        LandingZone(spark, data_dir).read(PAGES).select(*PAGES.keys, "text").distinct()
    )


def page_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace and line endings in every page of every parse."""
    cleaned = _read_all_parses(spark, data_dir).select(
        *PAGES.keys, normalize("text").alias("clean_text")
    )
    return cleaned.withColumn("char_len", F.length("clean_text").cast("bigint"))


def page_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every page of every parse into its paragraphs, numbered from 1."""
    explode_expr = F.posexplode(split_paragraphs("text")).alias("at", "paragraph")
    paragraphs = _read_all_parses(spark, data_dir).select(*PAGES.keys, explode_expr)
    return paragraphs.selectExpr(*PAGES.keys, "at + 1L AS para_seq", "paragraph")


def page_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page quality for each file's latest parse, to identify poorly parsed documents."""
    return page_quality(
        get_latest_pages(page_lengths(LandingZone(spark, data_dir).read(PAGES)))
    )
