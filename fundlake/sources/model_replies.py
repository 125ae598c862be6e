"""Parse vectors from stored embedding model responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import to_number_sql
from fundlake.functions.payloads import HTTP_OK, get_body_field, parse_body

# Response keys that may contain the vectors, in order of precedence.
VECTOR_KEYS = ("predictions", "data", "outputs")


def parse_replies(responses_df: DataFrame) -> DataFrame:
    """Parse each response into ``vectors`` of doubles, setting ``reason`` if validation fails."""
    raw_vectors = F.coalesce(*(get_body_field("reply", key) for key in VECTOR_KEYS))
    reason_sql = f"""
        CASE WHEN http_status IS DISTINCT FROM {HTTP_OK} THEN 'failed call'
             WHEN vectors IS NULL OR exists(vectors, v -> v IS NULL) THEN 'unknown format'
             WHEN size(vectors) != size(chunk_ids) THEN 'size mismatch'
             WHEN exists(flatten(vectors), x -> x IS NULL) THEN 'bad number' END"""
    return (
        responses_df.withColumn("reply", parse_body(responses_df.sparkSession, "body"))
        .withColumn(
            "vectors", F.try_variant_get(raw_vectors, "$", "array<array<string>>")
        )
        .withColumn(
            "vectors",
            F.expr(f"transform(vectors, v -> transform(v, x -> {to_number_sql('x')}))"),
        )
        .withColumn("reason", F.expr(reason_sql))
        .drop("body", "reply")
    )
