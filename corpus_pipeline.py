"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve the document schema. Null and empty texts are treated as equal, so one survives deduplication and is then
dropped by source mixing because it has no words. Exact deduplication also drops null and duplicate ids.
Extra columns pass through, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.corpus import read_table
from fundlake.llm.exact_dedup import drop_exact_duplicates
from fundlake.llm.jobs import MIX_CONFIG
from fundlake.llm.mixing import mix_sources
from fundlake.llm.near_dedup import drop_near_duplicates
from fundlake.llm.pieces import encode_pieces
from fundlake.llm.toxicity import ToxicityModel
from fundlake.runtime import materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels table and filter documents using per-language thresholds."""
    return ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")).drop_rejected(
        docs
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences and keeping the first document."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ids."""
    mixed_df = mix_sources(docs, MIX_CONFIG).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids."""
    return encode_pieces(docs).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet in the shared directory.

    Each stage's intermediate files are deleted before the next stage starts.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
