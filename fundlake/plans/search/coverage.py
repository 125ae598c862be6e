"""Document search coverage of the funds that customers hold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.vectors import is_valid_vector
from fundlake.plans.documents.chunks import read_latest_chunks
from fundlake.plans.search.retrieval import ETF_CODE_SQL, STORED_DIMENSIONS
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import HOLDINGS


def document_coverage(holdings: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count holders, documents, chunks and ``searchable`` chunks for each fund held in a snapshot."""
    holder_counts = (
        holdings.where("qty > 0")
        .groupBy("etf_code")
        .agg(F.count("*").alias("holder_cnt"))
    )
    document_counts = chunks.groupBy(F.expr(ETF_CODE_SQL)).agg(
        F.count_distinct("source_path").alias("document_cnt"),
        F.count("*").alias("chunk_cnt"),
        F.count_if("searchable").alias("searchable_cnt"),
    )
    return holder_counts.join(document_counts, "etf_code", "left").fillna(0)


def fund_document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the searchable passages of every fund held in the latest snapshot, to show which documents are missing."""
    is_searchable = is_valid_vector("embedding", STORED_DIMENSIONS).alias("searchable")
    chunks = read_latest_chunks(
        spark, data_dir, "source_file", "source_path", is_searchable
    )
    return document_coverage(LandingZone(spark, data_dir).latest(HOLDINGS), chunks)
