"""Exact deduplication by most-significant-digit radix partitioning. Texts are compared as bytes, never by hash.

Each radix digit is a chunk of bytes. The first pass groups by text length and a short prefix, which separates most
texts without shuffling them. Each later pass splits the remaining groups on a larger chunk. Singleton groups are
dropped, and a group with no bytes left to compare is a set of duplicates.

Texts are equal if they match after collapsing each run of ASCII whitespace to one space. Null text is treated as
empty. Rows with a null id are dropped, and rows sharing an id are reduced to the one with the greatest text. Other
columns are ignored, and empty input produces empty output.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    find_duplicate_groups,
    exclude_ids,
)
from fundlake.runtime import materialize

# Chunks grow so that long texts need few passes, and are capped at a reasonable size for a shuffle key.
INITIAL_CHUNK_BYTES = 64
CHUNK_GROWTH_FACTOR = 16
MAX_CHUNK_BYTES = 1 << 20


def normalized_bytes(text: Column | str) -> Column:
    """Collapse whitespace and return UTF-8 bytes. The regex skips single spaces, by far the most common case."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    ).cast("binary")


def _refine_groups(df: DataFrame) -> DataFrame:
    """Split each ``group`` by ``digit``, drop singletons, and label each new group with its minimum id."""
    subgroups_df = find_duplicate_groups(df, ["group", "digit"], smallest=F.min("id"))
    return subgroups_df.drop("group", "digit").withColumnRenamed("smallest", "group")


def _find_duplicates(texts: DataFrame) -> DataFrame:
    """Return each duplicated text's ``id``, ``group`` (the group's minimum id) and ``members`` (the group size)."""
    text_bytes = normalized_bytes("text").alias("data")
    chunk_size = INITIAL_CHUNK_BYTES
    prefixes_df = texts.select("id", text_bytes).select(
        "id",
        F.length("data").alias("group"),
        F.substring("data", 1, chunk_size).alias("digit"),
    )
    candidates_df = broadcast_if_small(_refine_groups(materialize(prefixes_df)))
    suffix = F.substr(text_bytes, F.lit(chunk_size + 1)).alias("rest")
    pending_df = materialize(
        texts.join(candidates_df, "id").select("id", "group", suffix)
    )
    resolved_dfs = []
    while not resolved_dfs or not pending_df.isEmpty():
        chunk_size = min(chunk_size * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)
        chunk_cols = {
            "digit": F.substring("rest", 1, chunk_size),
            "rest": F.substr("rest", F.lit(chunk_size + 1)),
        }
        df = materialize(
            _refine_groups(pending_df.withColumns(chunk_cols)).withColumn(
                "ended", F.length("rest") == 0
            )
        )
        resolved_dfs.append(df.where("ended").select("id", "group", "members"))
        pending_df = df.where("NOT ended").select("id", "group", "rest")
    return reduce(DataFrame.union, resolved_dfs)


def exact_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each document's key, ``keep_id`` (the minimum key among equal texts), ``group_size`` and ``kept``."""
    texts = select_id_and_text(
        deduplicate_by_id(docs.select(key, text), key, text), key, text
    )
    keep_id = F.coalesce("group", "id")
    return (
        texts.select("id")
        .join(_find_duplicates(texts), "id", "left")
        .select(
            F.col("id").alias(key),
            keep_id.alias("keep_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            (keep_id == F.col("id")).alias("kept"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the minimum key and all its columns unchanged."""
    docs = deduplicate_by_id(docs, key, text)
    return exclude_ids(
        docs,
        key,
        _find_duplicates(select_id_and_text(docs, key, text)).where(
            F.col("id") != F.col("group")
        ),
    )
